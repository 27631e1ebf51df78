"""Helpers that lay out small made-up message streams as files, one file per micro-batch."""

from __future__ import annotations

import json
import os
import time
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

ORIGIN = datetime(2024, 1, 1, tzinfo=timezone.utc)


def body(seconds: float, user: str = "a", num_bytes: int = 100, status: int = 200) -> str:
    """A made-up JSON log line whose payload time is ``seconds`` after 2024-01-01."""
    ts = (ORIGIN + timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return json.dumps(
        {
            "user_id": user,
            "ip": "192.0.2.1",
            "lat": 1.5,
            "lng": 2.5,
            "timestamp": ts,
            "http_request": "GET /index.html HTTP/1.0",
            "user_agent": "agent-0",
            "http_response": status,
            "num_bytes": num_bytes,
        }
    )


def message(message_id: str, seconds: float, batch: int, value: str | None = None, attr_rfc3339: bool = False) -> dict:
    """A made-up stream message with attribute time ``seconds`` after 2024-01-01, published in ``batch``."""
    event = ORIGIN + timedelta(seconds=seconds)
    attr = event.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z" if attr_rfc3339 else str(int(event.timestamp() * 1000))
    return {
        "message_id": message_id,
        "publish_time": ORIGIN + timedelta(days=30, hours=batch),
        "timestamp_attr": attr,
        "value": body(seconds) if value is None else value,
    }


def write_batches(folder: str, batches: list[list[dict]], first: int = 0) -> list[str]:
    """Write one Parquet file per batch into ``folder`` with strictly increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema(
        [
            ("message_id", pa.string()),
            ("publish_time", pa.timestamp("us", tz="UTC")),
            ("timestamp_attr", pa.string()),
            ("value", pa.string()),
        ]
    )
    paths = []
    now = time.time()
    for index, rows in enumerate(batches, start=first):
        path = os.path.join(folder, f"batch-{index:05d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        stamp = now - 100_000 + index
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths
