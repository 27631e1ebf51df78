"""End-to-end batch jobs (with sinks) and report queries over an input folder."""
