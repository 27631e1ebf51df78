"""Log records without personal data: pseudonyms for users, coarse addresses, places and times."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions.requests import request_path
from logpulse.functions.windows import window_start

_PART = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ADDRESS = rf"\A({_PART}\.{_PART}\.{_PART}\.){_PART}\z"


def pseudonym(text: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of ``text`` in hexadecimal digits: only who has the secret can tell which text a key stands for.

    The query plan holds values derived from the secret, so plans and event
    logs of a run need the same care as the secret itself.
    """
    key = (secret if len(secret) <= 64 else hashlib.sha256(secret).digest()).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def network(ip: Column) -> Column:
    """An IPv4 address with its last part replaced by 0; null for any other text."""
    return F.when(ip.rlike(_ADDRESS), F.concat(F.regexp_extract(ip, _ADDRESS, 1), F.lit("0")))


def without_personal_data(df: DataFrame, ts_col: str, secret: bytes) -> DataFrame:
    """One row per record: pseudonym, network, whole degrees, hour, path, status and size."""
    on_earth = F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)
    return df.select(
        pseudonym(F.col("user_id"), secret).alias("user_key"),
        network(F.col("ip")).alias("network"),
        F.when(on_earth, F.floor("lat")).cast("int").alias("lat"),
        F.when(on_earth, F.floor("lng")).cast("int").alias("lng"),
        window_start(F.col(ts_col), 3600).alias("hour"),
        request_path(F.col("http_request")).alias("path"),
        "http_response",
        "num_bytes",
    )
