"""Secret scans: findings by pattern, and a random forest that tells false alarms from secrets."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.sources.intermediate import stored

#: What a key, password or token may look like: no blank, and a digit somewhere.
CANDIDATE = r"[A-Za-z0-9_+/=.@\-]{12,}"
NUMBERS = ["length", "digits", "upper", "letters_to_digits", "digits_to_letters", "case_changes", "marks", "distinct", "covered"]
#: What names a candidate.
PLACE = ["doc_id", "word_no", "part_no"]
NEIGHBOURS = ["before_2", "before_1", "after_1", "host"]


def _count(pattern: str) -> Column:
    return F.regexp_count("candidate", F.lit(pattern)) / F.col("length")


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every part of a text that may be a secret, with its neighbours and where it comes from.

    A word without blanks, such as a URL or a line of JSON, can hold many.
    Returns ``doc_id``, ``word_no`` (words of the text before it), ``part_no``
    (candidates of the word before it), ``candidate``, ``host`` (the
    ``source``, or the first part of a path) and the words around.
    """
    words = F.split(F.btrim("text", F.lit(" \t\n\r\x0b\x0c")), r"[\x20\x09-\x0D]+")
    near = lambda w, i: F.coalesce(F.lower(F.regexp_replace(F.get(w, i), r"[0-9]+", "0")), F.lit(""))

    def found(w: Column) -> Column:
        places = F.filter(F.transform(w, lambda x, i: F.when((F.length(x) >= 12) & x.rlike("[0-9]") & x.rlike(CANDIDATE), i)), lambda i: i.isNotNull())
        parts = lambda i: F.filter(F.regexp_extract_all(F.get(w, i), F.lit(CANDIDATE), F.lit(0)), lambda x: x.rlike("[0-9]"))
        around = lambda i: F.struct(i.alias("word_no"), parts(i).alias("parts"), near(w, i - 2).alias("before_2"), near(w, i - 1).alias("before_1"), near(w, i + 1).alias("after_1"))
        return F.transform(places, around)

    host = F.coalesce(F.regexp_extract("source", r"^/?[^/]*", 0), F.lit(""))
    all_found = F.transform(F.array(words), found)[0]
    held = docs.select("doc_id", host.alias("host"), F.explode(all_found).alias("x")).select("doc_id", "host", "x.*")
    return held.select("doc_id", "host", "word_no", F.posexplode("parts").alias("part_no", "candidate"), "before_2", "before_1", "after_1")


def common_words(docs: DataFrame, min_count: int = 20) -> DataFrame:
    """The dictionary: lower-case ``word`` of three letters or more found at least ``min_count`` times in all texts."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^a-z]+")).alias("word")).where("length(word) >= 3")
    return words.groupBy("word").count().where(F.col("count") >= min_count).select("word")


def describe(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the numbers that the forest looks at: length, kinds of characters and their changes, and words it contains."""
    texts = candidates.select("candidate").distinct()
    runs = texts.select("candidate", F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit("([a-z]{3,})"), F.lit(1))).alias("word"))
    covered = runs.join(dictionary, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("letters"))
    known = texts.join(covered, "candidate", "left").withColumn("length", F.length("candidate").cast("double"))
    known = known.select(
        "candidate", "length", _count("[0-9]").alias("digits"), _count("[A-Z]").alias("upper"),
        _count("[A-Za-z](?=[0-9])").alias("letters_to_digits"), _count("[0-9](?=[A-Za-z])").alias("digits_to_letters"), _count("[a-z](?=[A-Z])").alias("case_changes"),
        _count("[^A-Za-z0-9]").alias("marks"), (F.size(F.array_distinct(F.split("candidate", ""))) / F.col("length")).alias("distinct"),
        F.coalesce(F.col("letters") / F.col("length"), F.lit(0.0)).alias("covered"),
    )
    return candidates.join(known, "candidate")


def _placed(findings: DataFrame) -> DataFrame:
    """Complete findings, which are about a word's first candidate unless they have a ``part_no``."""
    return (findings if "part_no" in findings.columns else findings.withColumn("part_no", F.lit(0))).dropna()


def train(described: DataFrame, findings: DataFrame, trees: int = 20, depth: int = 6, seed: int = 3) -> PipelineModel:
    """Fit the forest on ``findings`` (``doc_id``, ``word_no``, ``part_no``, ``is_secret``) that a person has judged.

    Without a column ``part_no`` they are about the first candidate of a word. Findings with a null, or at no candidate, take no part; at least one must remain.
    """
    judged = _placed(findings).select(*PLACE, F.col("is_secret").cast("double").alias("label")).dropDuplicates(PLACE)
    steps = [
        FeatureHasher(inputCols=NEIGHBOURS, outputCol="around", numFeatures=128),
        VectorAssembler(inputCols=[*NUMBERS, "around"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, maxBins=32),
    ]
    return Pipeline(stages=steps).fit(described.join(judged, PLACE))


def scan_secrets(docs: DataFrame, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
    """All candidates in ``docs`` with the probability that they are secrets.

    ``findings`` are judged ones, see :func:`train`. Returns ``doc_id``,
    ``word_no``, ``part_no``, ``candidate``, ``probability`` and ``is_secret`` (at least
    ``threshold``). Without usable findings nothing can be told apart:
    ``probability`` is null and every candidate counts as a secret. Null and
    empty texts hold none. Repeated rows are reported each; an empty table
    gives an empty result; columns other than ``doc_id``, ``text`` and
    ``source`` are ignored.
    """
    described = stored(describe(find_candidates(docs), common_words(docs)), "candidates")
    usable = described.join(_placed(findings).select(*PLACE), PLACE, "left_semi")
    if usable.isEmpty():
        return described.select(*PLACE, "candidate", F.lit(None).cast("double").alias("probability"), F.lit(True).alias("is_secret"))
    judged = train(described, findings).transform(described)
    probability = F.get(vector_to_array("probability"), F.lit(1))
    judged = judged.select(*PLACE, "candidate", F.coalesce(probability, F.lit(0.0)).alias("probability"))
    return judged.withColumn("is_secret", F.col("probability") >= threshold)
