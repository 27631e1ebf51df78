"""Conversations from messages that quote one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.sources.intermediate import stored

#: Quote marks at the start of a line, each with a blank on either side at most.
MARKS = r"^(?: ?>)+ ?"
#: A line that introduces a quotation.
INTRODUCTION = r"(?i)\b(wrote|schrieb|escribió|a écrit)\s*:\s*$"
#: About so many of a passage's rows are searched together for its latest holder.
PART_ROWS = 1 << 13


def _passages(messages: DataFrame) -> DataFrame:
    """Runs of lines of one quote level without a blank line: ``message_id``, ``level``, ``hash`` and ``length``."""
    lines = messages.select("message_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    marks = F.regexp_extract("line", MARKS, 0)
    lines = lines.select("message_id", "line_no", F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), F.trim(F.regexp_replace("line", MARKS, "")).alias("words"))
    order = Window.partitionBy("message_id").orderBy("line_no")
    begins = (F.col("words") == "") | (F.lag("words", 1, "").over(order) == "") | (F.lag("level", 1, -1).over(order) != F.col("level"))
    runs = lines.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order)).where(F.col("words") != "")
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "words"))), lambda x: x["words"]), " ")
    normal = F.lower(F.regexp_replace(joined, r"\s+", " "))
    passages = runs.groupBy("message_id", "run", "level").agg(normal.alias("passage"))
    return passages.select("message_id", "level", F.xxhash64("passage").alias("hash"), F.length("passage").alias("length"))


def _latest_holders(passages: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Quoted passages with ``source_id``, the latest earlier message that holds the passage as its own text.

    A passage that more than ``part_rows`` rows share is cut into equal ranges
    of ids. Its rows are searched by range, and the ranges by their last
    holders, so it is no single group.
    """
    low, high = F.min("message_id"), F.max("message_id")
    shared = passages.groupBy("hash").agg(F.count("*").alias("rows"), low.alias("low"), high.alias("high")).where(F.col("rows") > part_rows)
    shared = shared.select("hash", "low", ((F.col("high") - F.col("low") + 1) / F.ceil(F.col("rows") / part_rows)).alias("width"))
    part = F.coalesce(F.floor((F.col("message_id") - F.col("low")) / F.col("width")), F.lit(0))
    rows = passages.join(shared, "hash", "left").withColumn("part", part).withColumn("holder", F.when(F.col("level") == 0, F.col("message_id")))
    last = rows.groupBy("hash", "part").agg(F.max("holder").alias("last"))
    before = Window.partitionBy("hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = last.select("hash", "part", F.max("last").over(before).alias("earlier"))
    within = Window.partitionBy("hash", "part").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("near", F.max("holder").over(within)).where("level > 0").join(earlier, ["hash", "part"])
    return found.select("message_id", "level", "length", F.coalesce("near", "earlier").alias("source_id")).where("source_id is not null")


def own_text(text: str = "text"):
    """A message without quoted lines and the lines that introduce them, and without blank lines at its ends."""
    lines = F.split(text, "\n")
    quoted = lambda x: F.coalesce(x.rlike(MARKS), F.lit(False))
    kept = F.transform(F.array(lines), lambda all_lines: F.filter(all_lines, lambda x, i: ~quoted(x) & ~(x.rlike(INTRODUCTION) & quoted(F.get(all_lines, i + 1)))))[0]
    return F.btrim(F.array_join(kept, "\n"), F.lit("\r\n"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Build conversations from ``message_id`` (long, growing with time) and ``text``.

    Quoted passages, at any depth of ``>`` marks, are compared by a hash
    without regard to case, blanks and line ends with what earlier messages
    say themselves. A message replies to the one that holds its least deeply
    quoted passage, of several the longest, then the latest.

    Returns ``conversation_id`` (the id of the first message), ``message_id``,
    ``parent_id`` (null for a first message), ``depth`` (replies since the
    first message) and ``text`` without quotations, sorted so that a
    conversation's messages follow one another and each comes after its parent.
    A quotation whose original isn't in the table links nothing. Null and
    empty texts quote nothing and stay. Of rows with equal ids the one with the
    smallest text counts; rows without an id are left out. An empty table gives
    an empty result; other columns are ignored.
    """
    messages = messages.where("message_id is not null").groupBy("message_id").agg(F.min("text").alias("text"))
    sources = _latest_holders(stored(_passages(messages), "passages"))
    parents = sources.groupBy("message_id").agg(F.min_by("source_id", F.struct("level", -F.col("length"), -F.col("source_id"))).alias("parent_id"))
    linked = stored(messages.join(parents, "message_id", "left").select("message_id", "parent_id", own_text().alias("text")), "messages")

    # A round doubles the replies that a step leads back; messages whose step has met a first one take no further part.
    steps = stored(linked.select("message_id", F.coalesce("parent_id", "message_id").alias("above"), F.col("parent_id").isNotNull().cast("long").alias("depth")), "replies")
    steps, moving = steps.where("depth = 0"), steps.where("depth > 0")
    while not moving.isEmpty():
        further = steps.unionByName(moving).select(F.col("message_id").alias("above"), F.col("above").alias("top"), F.col("depth").alias("more"))
        moved = stored(moving.join(further, "above").select("message_id", F.col("top").alias("above"), (F.col("depth") + F.col("more")).alias("depth"), "more"), "replies")
        steps, moving = steps.unionByName(moved.where("more = 0").drop("more")), moved.where("more > 0").drop("more")
    ordered = linked.join(steps, "message_id").select(F.col("above").alias("conversation_id"), "message_id", "parent_id", "depth", "text")
    return ordered.orderBy("conversation_id", "message_id")
