"""Collocations: phrases whose words occur together more often than their parts let expect."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.sources.intermediate import stored

#: Characters that no phrase reaches over.
BREAKS = b".,;:!?\n\x0b\x0c\r"
LONGEST = 3
#: Shares in which a language's phrases are ranked first, so that one task ranks the best of each only.
SHARES = 64
#: Bits for a word's number, so that those of a phrase fit in one.
_BITS = 21
_TABLE = bytes.maketrans(BREAKS + b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * len(BREAKS) + b" abcdefghijklmnopqrstuvwxyz")
_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("f", pa.int64())])


class Run:
    """Counts of the phrases in some texts. Words are numbered as they come, and in their order once all are there."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict(lambda: len(self.numbers))
        self.blank, self.end = self.numbers[b""], self.numbers[b"\n"]
        self.texts: dict[str, list[np.ndarray]] = defaultdict(list)
        self.size = 0

    def add(self, lang: str, texts: list[bytes]) -> None:
        words = b"\n".join([*texts, b""]).translate(_TABLE).replace(b"\n", b" \n ").split(b" ")
        found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        self.texts[lang].append(found[found != self.blank])
        self.size += len(found)

    def counts(self, parts: int) -> Iterator[tuple[int, pa.Table]]:
        """Every phrase of up to three words with ``lang`` and ``f``, dealt over ``parts`` by a checksum of its words and sorted.

        The empty phrase counts all words.
        """
        known = sorted(self.numbers)
        places = np.zeros(len(known), np.int64)
        places[np.fromiter(map(self.numbers.__getitem__, known), np.int64, len(known))] = np.arange(len(known))
        vocabulary = pa.array(known, pa.binary())
        checksums = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))
        end, tables, dealt = places[self.end], [], []
        for lang, texts in self.texts.items():
            words = places[np.concatenate([*texts, np.full(LONGEST, self.end)])]
            whole, phrases = words != end, np.zeros_like(words)
            dealt.append(np.zeros(1, np.uint64))
            tables.append(pa.Table.from_arrays([pa.array([lang]), pa.array([b""]), pa.array([int(whole.sum())])], schema=_COUNTS))
            for n in range(LONGEST):
                length = len(words) - n
                whole = whole[:length] & (words[n:] != end)
                phrases = phrases[:length] << _BITS | words[n:]
                found, f = np.unique(phrases[whole], return_counts=True)
                members = [found >> _BITS * (n - i) & (1 << _BITS) - 1 for i in range(n + 1)]
                checksum = np.zeros(len(found), np.uint64)
                for member in members:
                    checksum = checksum * np.uint64(0x9E3779B97F4A7C15) + checksums[member]
                dealt.append((checksum >> np.uint64(20)) % np.uint64(parts))
                phrase = pc.binary_join_element_wise(*[vocabulary.take(pa.array(m)) for m in members], b" ")
                tables.append(pa.Table.from_arrays([pa.array([lang]).take(pa.array(np.zeros(len(found), np.int8))), phrase, pa.array(f)], schema=_COUNTS))
        part = np.concatenate([*dealt, np.zeros(0, np.uint64)])
        order = np.argsort(part, kind="stable")
        table, part = pa.concat_tables([*tables, _COUNTS.empty_table()]).combine_chunks().take(pa.array(order)), part[order]
        edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
        yield from ((int(part[a]), table.slice(a, b - a)) for a, b in zip(edges, edges[1:]) if b > a)


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _sums(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).group_by(["lang", "phrase"]).aggregate([("f", "sum")]).rename_columns(_COUNTS.names)


def phrase_counts(docs: DataFrame, min_count: int, buffer_words: int = 1 << 20) -> DataFrame:
    """How often each phrase of one to three words occurs per language: ``lang``, ``phrase`` and ``f``, from ``min_count`` on.

    Tasks count some millions of words at a time and pass the counts on in
    packed runs, dealt over a few parts for each of Spark's shuffle partitions;
    a task then adds up the runs of one part after another.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = 4 * partitions

    def packed(run: Run) -> Iterator[pa.RecordBatch]:
        for part, table in run.counts(parts):
            yield pa.RecordBatch.from_pydict({"part": [part], "run": [_packed(table)]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = Run()
        for batch in batches:
            langs, texts = batch["lang"].to_pylist(), batch["text"]
            for at in range(0, len(langs), 200):
                by_lang = defaultdict(list)
                for lang, text in zip(langs[at : at + 200], texts.slice(at, 200).to_pylist()):
                    by_lang[lang].append(text)
                for lang, some in by_lang.items():
                    run.add(lang, some)
                if run.size > buffer_words:
                    yield from packed(run)
                    run = Run()
        yield from packed(run)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current, rows = [_COUNTS.empty_table()], None, 0

        def frequent() -> list[pa.RecordBatch]:
            sums = _sums(held)
            return sums.filter(pc.field("f") >= min_count).combine_chunks().to_batches(max_chunksize=10_000)

        for batch in batches:
            for part, run in zip(batch["part"].to_pylist(), batch["run"]):
                if part != current:
                    yield from frequent()
                    held, current, rows = [_COUNTS.empty_table()], part, 0
                held.append(pa.ipc.open_stream(run.as_buffer()).read_all())
                rows += held[-1].num_rows
                if rows > 2 * held[0].num_rows + 1_000_000:
                    held = [_sums(held)]
                    rows = held[0].num_rows
        yield from frequent()

    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    runs = texts.mapInArrow(count, "part long, run binary").repartitionById(partitions, F.col("part").cast("int")).sortWithinPartitions("part")
    return runs.mapInArrow(add_up, "lang string, phrase binary, f long").withColumn("phrase", F.col("phrase").cast("string"))


def _beside(counts: DataFrame, order: list[str], one: str, two: str, longer: str) -> DataFrame:
    """Add the counts of a phrase's first word and first two words in the order given, and that of its most frequent extension.

    In this order a phrase stands behind its own beginnings, so each count is
    met just before it is wanted.
    """
    f, size = F.col("f"), F.size("words")
    stream = Window.partitionBy("lang", order[0]).orderBy(*[F.asc_nulls_first(x) for x in order[1:]]).rowsBetween(Window.unboundedPreceding, 0)
    latest = lambda n: F.last(F.when(size == n, f), ignorenulls=True).over(stream)
    met = counts.select("*", latest(1).alias(one), latest(2).alias(two))
    return met.withColumn(longer, F.max(F.when(size == LONGEST, f)).over(Window.partitionBy("lang", *order[:2])))


def _score(left: Column, right: Column) -> Column:
    """The score of a cut, and its parts; decimal numbers hold the products, which may pass 64 bits."""
    exact = lambda x: x.cast("decimal(15,0)")
    million = F.lit(1_000_000).cast("decimal(7,0)")
    score = F.call_function("div", million * (exact(F.col("f")) * exact(F.col("f"))), exact(left) * exact(right))
    return F.struct(score.alias("score"), left.alias("l"), right.alias("r"))


def collocations(docs: DataFrame, min_count: int = 10, absorbed_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words in each language, by how firmly their parts belong together.

    Letters A to Z count as small ones; words lie between blanks and tabs, and
    phrases don't reach over punctuation marks or line ends. A phrase that
    occurs ``a`` times, at least ``min_count``, and is cut into parts that
    occur ``l`` and ``r`` times scores ``floor(1000000 * a * a / (l * r))``;
    the cut with the lowest score counts, of several the first. A phrase
    within a longer one that occurs in at least ``absorbed_percent`` of its
    places is left out.

    The counts are read as two sorted streams. In prefix order a phrase follows
    its own beginnings, in suffix order its own ends, so one pass of each finds
    the counts of all its parts and of the phrases a word longer. A part of a
    phrase is at least as frequent, so rarer ones are never missed.

    Returns ``lang`` (``und`` for null), ``rank`` (from 1), ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (words of the language) and ``score``. Null and empty
    texts hold no words, repeated rows count each, an empty table gives an
    empty result, and other columns are ignored.
    """
    counts = stored(phrase_counts(docs, min_count), "phrase-counts")
    sizes = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    words = F.split("phrase", " ")
    prefixes = counts.where("phrase <> ''").select("*", words.alias("words"), *[F.get(words, F.lit(i)).alias(f"w{i + 1}") for i in range(LONGEST)])
    begun = _beside(prefixes, ["w1", "w2", "w3"], "first", "first_two", "followed")
    backwards = F.reverse("words")
    suffixes = begun.select("lang", "phrase", "f", "words", "first", "first_two", "followed", *[F.get(backwards, F.lit(i)).alias(f"w{i + 1}") for i in range(LONGEST)])
    ended = _beside(suffixes, ["w1", "w2", "w3"], "last", "last_two", "preceded").where(F.size("words") > 1)

    pair = F.size("words") == 2
    absorbed = pair & (100 * F.greatest("followed", "preceded") >= absorbed_percent * F.col("f"))
    early = _score(F.col("first"), F.when(pair, F.col("last")).otherwise(F.col("last_two")))
    late = _score(F.col("first_two"), F.col("last"))
    cut = F.when(pair | (early["score"] <= late["score"]), early).otherwise(late)
    scored = ended.where(~F.coalesce(absorbed, F.lit(False))).select("lang", "phrase", F.col("f").alias("a"), cut.alias("cut")).select("lang", "phrase", "a", "cut.*")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    among_some = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).orderBy(*best))
    finalists = scored.withColumn("rank", among_some).where(F.col("rank") <= top)
    ranked = finalists.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
