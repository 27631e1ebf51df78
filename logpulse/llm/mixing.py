"""Mixing sources to target weights: whole numbers of equal blocks by Sainte-Laguë apportionment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.sources.intermediate import stored

WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sources: DataFrame, total_share: float, max_passes: float) -> DataFrame:
    """Add ``target``: ``total_share`` of all ``source_size`` dealt by ``weight``, none above ``max_passes`` times its size.

    In the order of ``limit / weight``, a source is held at its limit if its
    part of what the ones before leave is no smaller; the rest share by weight.
    One row a source passes through one task.
    """
    limit, weight = F.col("source_size") * F.lit(float(max_passes)), F.col("weight")
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(limit / weight, "place").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * F.lit(float(total_share))
    left = total - F.coalesce(F.sum(limit).over(order), F.lit(0.0))
    weights_left = F.sum(weight).over(everything) - F.coalesce(F.sum(weight).over(order), F.lit(0))
    marked = sources.withColumn("_held", limit * weights_left <= left * weight).withColumn("_total", total)
    held = lambda value: F.sum(F.when(F.col("_held"), value).otherwise(0)).over(everything)
    free = F.sum(F.when(F.col("_held"), 0).otherwise(weight)).over(everything)
    return marked.withColumn("target", F.when(F.col("_held"), limit).otherwise((F.col("_total") - held(limit)) * weight / free)).drop("_held", "_total")


def apportion(parties: DataFrame, votes: str, seats: Column, within: list[str]) -> DataFrame:
    """Add ``quota``: the seats that each row wins by the highest quotients votes / 1, 3, 5 ...

    ``seats`` is the number to allot in each group of ``within``, equal on its
    rows. Rounding votes to a slightly high and a slightly low price of a seat
    shows which seats are certain and which are open, two a party on average,
    so only the open ones are listed and ranked. Ties go to the earlier ``place``.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    v, total, n = F.col(votes).cast("double"), F.sum(F.col(votes).cast("double")).over(group), F.count("*").over(group)
    at = lambda number: F.when(total > 0, F.floor(v * number / total + 0.5)).otherwise(0).cast("long")
    bounds = parties.withColumn("_seats", seats.cast("long"))
    bounds = bounds.withColumn("_sure", at(F.greatest(F.col("_seats") - n / 2 - 1, F.lit(0.0)))).withColumn("_most", at(F.col("_seats") + n / 2 + 1))
    bounds = bounds.withColumn("_open", F.col("_seats") - F.sum("_sure").over(group))
    listed = bounds.withColumn("_seat", F.explode_outer(F.when(F.col("_most") > F.col("_sure"), F.sequence("_sure", F.col("_most") - 1))))
    rank = F.row_number().over(group.orderBy((v / (2 * F.col("_seat") + 1)).desc_nulls_last(), "place", "_seat"))
    won = F.sum(F.when(F.col("_seat").isNotNull() & (F.col("_rank") <= F.col("_open")), 1).otherwise(0))
    quotas = listed.withColumn("_rank", rank).groupBy(*parties.columns, "_sure").agg(won.alias("_won"))
    return quotas.withColumn("quota", F.col("_sure") + F.col("_won")).drop("_sure", "_won")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), total_share: float = 1.5, max_passes: int = 2, block_words: int = 64, shard_words: int = 1 << 22, seed: int = 17) -> DataFrame:
    """How many words of each document a mixture of sources takes, and which.

    Sources in code point order, null last, weigh ``weights``, repeating. They
    share ``total_share`` of all words; a source stops at ``max_passes`` times
    its size and the others share what it leaves.

    A source's documents are hashed into shards of about ``shard_words`` words
    and lie there in seeded order, cut into blocks of ``block_words`` words.
    Blocks are allotted to the sources, and a source's to its shards, by
    Sainte-Laguë's highest quotients. A shard takes all its blocks as often as
    its quota allows, and for the rest a run of blocks from a seeded one on, so
    that few documents are cut.

    Returns ``doc_id``, ``source``, ``size`` (words; null text: 0),
    ``source_size``, ``target``, ``passes`` (times that the whole document is
    taken), the further word ranges [``from_word``, ``to_word``) and
    [``from_word_2``, ``to_word_2``), null if empty, and ``taken``, the words of
    all these. Equal documents come out equal in number, reruns agree. An empty
    table gives an empty result; other columns are ignored.
    """
    sized = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    targets = capped_targets(sources.withColumn("place", place).withColumn("weight", weight), total_share, max_passes)
    seats = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words)
    targets = apportion(targets, "target", seats, []).withColumnRenamed("quota", "source_quota")
    targets = stored(targets.withColumn("shards", F.ceil(F.greatest("source_size", F.lit(1)) / shard_words)), "targets")

    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    known = targets.select("source", "source_size", "target", "shards")
    dealt = sized.join(known, same_source(sized, known)).drop(known["source"])
    dealt = dealt.withColumn("order", F.xxhash64("doc_id", F.lit(seed))).withColumn("shard", F.pmod(F.xxhash64("order"), "shards"))

    shard_sizes = dealt.groupBy("source", "shard").agg(F.sum("size").alias("shard_size")).withColumnRenamed("source", "_source")
    shards = shard_sizes.join(targets.select("source", "source_quota"), F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    shards = apportion(shards.withColumn("place", F.col("shard")), "shard_size", F.col("source_quota"), ["source"])
    wanted = F.least(F.col("quota") * block_words, F.col("shard_size") * max_passes)
    blocks = F.greatest(F.ceil(F.col("shard_size") / block_words), F.lit(1))
    passes = F.when(F.col("shard_size") > 0, F.floor(wanted / F.col("shard_size"))).otherwise(0)
    shards = shards.withColumn("passes", passes).withColumn("rest", wanted - F.col("passes") * F.col("shard_size"))
    shards = shards.withColumn("first", F.pmod(F.xxhash64("source", "shard", F.lit(seed)), blocks) * block_words)
    shards = shards.select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size", "passes", "rest", "first")

    in_shard = Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    lying = dealt.withColumn("end", F.sum("size").over(in_shard)).withColumn("start", F.col("end") - F.col("size"))
    lying = lying.join(shards, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))

    def cut(start: Column, end: Column) -> Column:
        """The document's own words within a run of its shard's words."""
        a, b = F.greatest(start, F.col("start")), F.least(end, F.col("end"))
        return F.when(a < b, F.struct((a - F.col("start")).alias("a"), (b - F.col("start")).alias("b")))

    run_end = F.col("first") + F.col("rest")
    ranged = lying.withColumn("one", cut(F.col("first"), F.least(run_end, "shard_size"))).withColumn("two", cut(F.lit(0), run_end - F.col("shard_size")))
    length = lambda name: F.coalesce(F.col(name)["b"] - F.col(name)["a"], F.lit(0))
    return ranged.select(
        "doc_id", "source", "size", "source_size", "target", "passes",
        F.col("one.a").alias("from_word"), F.col("one.b").alias("to_word"), F.col("two.a").alias("from_word_2"), F.col("two.b").alias("to_word_2"),
        (F.col("passes") * F.col("size") + length("one") + length("two")).alias("taken"),
    )


def take_words(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """The mixture's text: a row of ``docs`` for each pass over a document, and one for each further range of its words.

    A cut text keeps the white space between its words. Documents without a
    word are in no block and stay out; so do rows with a null ``doc_id``.
    """
    whole = F.transform(F.sequence(F.lit(1), F.col("passes")), lambda _: F.struct(F.lit(0).cast("long").alias("a"), F.col("size").alias("b")))
    whole = F.when(F.col("passes") > 0, whole).otherwise(F.array().cast("array<struct<a:bigint,b:bigint>>"))
    ranges = [F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in (("from_word", "to_word"), ("from_word_2", "to_word_2"))]
    taken = mixture.where("taken > 0").dropDuplicates(["doc_id"]).select(
        F.col("doc_id").alias("_doc_id"), F.col("size").alias("_size"), F.filter(F.concat(whole, F.array(*ranges)), lambda r: r["a"] < r["b"]).alias("_ranges")
    )
    rows = docs.join(taken, F.col("doc_id") == F.col("_doc_id")).withColumn("_range", F.explode("_ranges"))
    a, b = F.col("_range.a"), F.col("_range.b")
    spaced = F.regexp_extract_all("text", F.lit(rf"({WORD}[\x20\x09-\x0D]*)"), F.lit(1))
    part = F.array_join(F.slice(spaced, a.cast("int") + 1, (b - a).cast("int")), "")
    return rows.withColumn("text", F.when((a == 0) & (b == F.col("_size")), F.col("text")).otherwise(part)).select(*docs.columns)
