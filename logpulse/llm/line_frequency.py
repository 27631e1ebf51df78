"""Quality rules: lines that many documents of a host share, and documents with little else."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.sources.intermediate import stored

WHITE_SPACE = " \t\n\r\x0b\x0c"
WORD = r"[^\x20\x09-\x0D]+"
#: Words in the windows whose repetition within a text is counted.
WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once a row, however often ``body`` mentions it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The text's words, which end at ASCII white space."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _covered(hashes: Column) -> Column:
    """Words that lie in a window whose hash occurs twice or more."""
    marked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = _let(marked, lambda s: F.filter(s, lambda x, j: x["h"].eqNullSafe(F.get(s, j - 1)["h"]) | x["h"].eqNullSafe(F.get(s, j + 1)["h"])))
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    step = lambda done, i: F.struct((done["n"] + i + WINDOW - F.greatest(i, done["end"])).alias("n"), (i + WINDOW).alias("end"))
    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda done: done["n"])


def repeated_words(words: Column) -> Column:
    """Words of ``words`` that lie in eight-word windows found twice or more, the first occurrence included."""
    window = lambda w: lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
    hashes = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), window(w))
    counted = lambda w: _let(hashes(w), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_covered(h)))
    return _let(words, lambda w: F.when(F.size(w) <= WINDOW, F.lit(0)).otherwise(counted(w)))


def _normal(line: Column) -> Column:
    """Letter case, numbers and the amount of white space don't tell lines apart."""
    return F.regexp_replace(F.regexp_replace(F.lower(F.btrim(line, F.lit(WHITE_SPACE))), r"[0-9]+", "0"), r"[\x20\x09-\x0D]+", " ")


def line_frequency_rules(docs: DataFrame, min_documents: int = 10, min_left: float = 0.3, min_words: int = 20, max_repeated: float = 0.3) -> DataFrame:
    """Judge every document by its own repetition and by what is left without its host's common lines.

    ``source`` is the host. A line is common if over ``min_documents`` distinct
    documents of the host hold it, however many the host has. Copies of one
    text count once, so they don't make its lines common. Lines are compared
    by a hash, after :func:`_normal`.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under ``min_words``
    words, or over ``max_repeated`` of them in repeated windows),
    ``n_common_words`` (words in common lines), ``kept`` (not failed, and at
    least ``min_left`` of the words outside common lines) and ``clean_text``,
    the text without its common lines.

    Null texts count as empty and have no words. Null hosts are one host.
    Repeated rows are judged each; an empty table gives an empty result; other
    columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    copy = F.xxhash64("text").alias("copy")
    # The hash is taken before the lines are dealt out, once a text.
    lines = docs.select("source", copy, F.split("text", "\n").alias("lines")).select("source", "copy", F.posexplode("lines").alias("line_no", "line"))
    lines = lines.where(F.col("line").rlike(WORD)).select("source", "copy", "line_no", F.xxhash64(_normal(F.col("line"))).alias("line"), F.regexp_count("line", F.lit(WORD)).alias("words"))
    common = lines.groupBy(F.col("source").alias("host"), F.col("line").alias("common")).agg(F.count_distinct("copy").alias("n")).where(F.col("n") > min_documents)
    common = stored(common.select("host", "common"), "common-lines")
    found = lines.join(common, F.col("source").eqNullSafe(F.col("host")) & (F.col("line") == F.col("common")), "left_semi")
    found = found.groupBy(F.col("source").alias("host"), F.col("copy").alias("held_by")).agg(F.collect_set(F.struct("line_no", "words")).alias("common"))
    found = stored(found, "texts-with-common-lines")

    own_lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    words = words_of(text)
    judged = docs.select(
        "doc_id", "source", "text", copy,
        _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _let(own_lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).join(found, F.col("source").eqNullSafe(F.col("host")) & (F.col("copy") == F.col("held_by")), "left")
    others = lambda x: F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("common.line_no"))
    clean_text = _let(F.split("text", "\n"), lambda x: F.array_join(F.transform(others(x), lambda i: F.get(x, i)), "\n"))
    judged = judged.select(
        "doc_id", "w", "n_symbols", "n_dup_lines",
        F.coalesce(F.aggregate("common", F.lit(0).cast("long"), lambda n, x: n + x["words"]), F.lit(0).cast("long")).alias("n_common_words"),
        F.when(F.col("common").isNull(), F.col("text")).otherwise(clean_text).alias("clean_text"),
    )
    n = F.col("w.n_words")
    failed = (n < min_words) | (F.col("w.n_repeat_words") * 100 > n * round(100 * max_repeated))
    left = n - F.col("n_common_words") >= n * min_left
    return judged.select("doc_id", n, "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words", failed.alias("base_failed"), "n_common_words", (~failed & left).alias("kept"), "clean_text")
