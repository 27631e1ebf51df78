"""logpulse: web-server access-log analytics on Apache Spark.

Batch jobs decode JSON log lines into typed records and compute per-user
statistics, per-window page views (DataFrame API and Spark SQL), filtered
extracts with a raw archive, and a family of traffic reports. Streaming jobs
read a log-message stream, take event time from the message attribute, and
emit per-window page views with watermarks, late-data corrections and a
dead-letter path for malformed messages.

Modules:

- ``logpulse.schema``      fixed schemas of log records, messages and outputs
- ``logpulse.functions``   column expressions (JSON acceptance, ISO-8601 time,
                           request paths, epoch-aligned windows)
- ``logpulse.sources``     readers and sinks (tables, text archive, quarantine)
- ``logpulse.operators``   DataFrame -> DataFrame transforms (decode, filters,
                           aggregations, sessions, gaps, sketches, clustering)
- ``logpulse.plans``       end-to-end batch jobs and the named report queries
- ``logpulse.streaming``   Structured Streaming jobs and stream analyses
"""

__version__ = "0.1.0"
