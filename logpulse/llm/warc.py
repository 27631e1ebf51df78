"""Web archives (WARC): writing pages as records, and reading back only records that are really there."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.sources.intermediate import fresh_folder, stored

MAGIC = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
#: The digits of base 32 as ``conv`` writes them, and as digests in archives have them.
_CONV_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base 32: 40 hexadecimal digits, five of which make four."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _CONV_DIGITS, _BASE32)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, records_per_file: int = 50_000) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to new files in ``path``.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with
    the largest id is a ``response``; the others are ``revisit`` records, which
    name it and hold the response's headers only. A null ``html`` is an empty
    payload. Control characters and blanks in a ``url`` are dropped. Repeated
    rows are written each, an empty table gives an archive without records,
    and other columns are ignored.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    held = pages.select("page_id", "url", html.alias("html"), base32_sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"))
    known = held.where(F.col("bytes") >= min_revisit_bytes).select("page_id", "digest")
    copied = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = known.join(copied, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).distinct()
    revisits = stored(revisits.select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "refers_to"), "revisits")
    rows = held.join(revisits, F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")

    again = F.col("refers_to").isNotNull()
    name = lambda page_id: F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))
    response = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(BREAK))
    block_bytes = F.octet_length(response) + F.when(again, 0).otherwise(F.col("bytes"))
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("page_id")),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]+", ""),
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(again, F.concat(F.lit("\r\nWARC-Refers-To: "), name(F.col("refers_to")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), block_bytes.cast("string"),
        F.lit(BREAK), response, F.when(again, "").otherwise(F.col("html")),
    )
    rows.select(record.alias("value")).write.option("lineSep", BREAK).option("maxRecordsPerFile", records_per_file).text(path)


def _field(head: Column, name: str) -> Column:
    return F.regexp_extract(head, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1)


def _facts(value: Column) -> list[Column]:
    """What a record says, and the digest of its payload, from the text behind its first line."""
    head, both = F.substring_index(value, BREAK, 1), F.substring_index(value, BREAK, 2)
    block = _field(head, "Content-Length").try_cast("bigint")
    begin = F.octet_length(both) + 4
    size = F.octet_length(head) + 4 + block - begin
    payload = F.substring(value.cast("binary"), begin + 1, F.greatest(size, F.lit(0)).cast("int"))
    again = F.lower(_field(head, "WARC-Type")) == "revisit"
    page = lambda name: F.regexp_extract(_field(head, name), r"^<urn:page:(\d+)>$", 1).try_cast("bigint")
    return [
        page("WARC-Record-ID").alias("page_id"),
        _field(head, "WARC-Target-URI").alias("url"),
        F.lower(_field(head, "WARC-Type")).alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        F.when(again, _field(F.substring_index(both, BREAK, -1), "Content-Length").try_cast("bigint")).otherwise(size).alias("payload_bytes"),
        F.when(again, F.regexp_replace(_field(head, "WARC-Payload-Digest"), "^sha1:", "")).otherwise(base32_sha1(payload)).alias("payload_digest"),
        F.when(~again, payload).alias("payload"),
    ]


def reachable(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which candidates the chain from offset 0 meets, by pointer jumping: each round doubles the steps of a jump."""
    n = len(offsets)
    place = np.searchsorted(offsets, successors)
    jump = np.append(np.where((place < n) & (np.append(offsets, -1)[place] == successors), place, n), n)
    met = np.zeros(n + 1, bool)
    met[0] = n > 0 and offsets[0] == 0
    for _ in range(n.bit_length()):
        met[jump[np.flatnonzero(met)]] = True
        jump = jump[jump]
    return met[:n]


def _chain(file: pd.DataFrame) -> pd.DataFrame:
    """The true records of a file: the number of their first part and of the one after their last."""
    file = file.sort_values(["block", "part"])
    ends = np.cumsum(file["bytes"].to_numpy() + len(MAGIC))
    offsets = ends[:-1] - len(MAGIC)  # each part but the first follows a magic line
    parts = file.iloc[1:]
    successors = offsets + len(MAGIC) + parts["head"].to_numpy() + 4 + parts["content"].to_numpy() + 4
    met = np.flatnonzero(reachable(offsets, successors))
    after = np.append(met[1:], len(parts))
    numbers = parts["part"].to_numpy()
    owner = np.repeat(met, after - met)
    return pd.DataFrame({"part": numbers[met[0] :] if len(met) else numbers[:0], "record": numbers[owner], "parts": np.repeat(after - met, after - met)})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed archives: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and ``payload``.

    Files are read in splits, cut wherever a record's first line occurs. Each
    cut is a candidate with the offset of its successor; only those that a
    chain from the start of the file meets are records. Others lie inside a
    payload, whose parts are then put together again. A file's candidates, a
    few numbers each, pass through one task. How files are split follows the
    cores at hand, so the parts are numbered once and stored with their numbers.

    Length and digest are those of the payload read; a ``revisit`` has no
    payload and gives the ones it was written with. Files that don't begin with
    a record give none.
    """
    source = spark.read.option("lineSep", MAGIC).text(path)
    numbered = source.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("part"))
    folder = fresh_folder(numbered, "archive-parts")
    numbered.write.option("compression", "zstd").parquet(folder)  # as large as the archives, so packed tightly
    parts = spark.read.schema(numbered.schema).parquet(folder)
    head = F.substring_index("value", BREAK, 1)
    content = F.coalesce(_field(head, "Content-Length").try_cast("bigint"), F.lit(-(1 << 40)))
    measured = parts.select("file", "block", "part", F.octet_length("value").cast("long").alias("bytes"), F.octet_length(head).cast("long").alias("head"), content.alias("content"))
    chained = stored(measured.groupBy("file").applyInPandas(_chain, "part long, record long, parts long"), "records")

    # Facts are taken where a part is read, so the join moves no payload that the caller doesn't ask for.
    whole = parts.select("part", *_facts(F.col("value"))).join(chained.where("parts = 1").select("part"), "part").drop("part")
    torn = parts.select("part", "value").join(stored(chained.where("parts > 1").drop("parts"), "torn-records"), "part")
    mended = torn.groupBy("record").agg(F.sort_array(F.collect_list(F.struct("part", "value"))).alias("all"))
    return whole.unionByName(mended.select(F.array_join(F.col("all.value"), MAGIC).alias("value")).select(*_facts(F.col("value"))))
