"""Why lines were rejected: the first cause that applies, and the field it lies in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions.json_decode import finite_or_null, integral_long, is_member_value, json_values, member_kinds, number_text, read_tokens
from logpulse.schema import LOG_FIELDS, OPTIONAL_COORDINATE_FIELDS, REQUIRED_INTEGRAL_FIELDS


def _first(conditions: dict[str, Column]) -> Column:
    """Name of the first condition that holds, else null."""
    return F.coalesce(*[F.when(condition, F.lit(name)) for name, condition in conditions.items()])


def with_cause(rejected: DataFrame, text_col: str = "value") -> DataFrame:
    """Add ``cause`` and ``field`` to rejected lines.

    ``blank``: no text; ``not_object``: one JSON value of another kind;
    ``broken``: not exactly one JSON object; ``missing_field``: a required
    field is absent or null; ``bad_value``: a value is not of its field's kind.
    Of a name given twice the last value is judged.
    """
    text = F.trim(F.col(text_col), F.lit(" \t\n\r"))
    one_value = (text == "null") | ((F.size(json_values(text)) == 1) & is_member_value(text))
    parsed = rejected.withColumn("_fields", F.explode(F.array(read_tokens(text, LOG_FIELDS))))
    missing = {n: F.col(f"_fields.{n}").isNull() for n in LOG_FIELDS if n not in OPTIONAL_COORDINATE_FIELDS}
    bad = {}
    for name in LOG_FIELDS:
        value = F.col(f"_fields.{name}")
        if name in OPTIONAL_COORDINATE_FIELDS:
            number = number_text(value)
            bad[name] = value.isNotNull() & (number.isNull() | ~finite_or_null(number.cast("double")))
        elif name in REQUIRED_INTEGRAL_FIELDS:
            bad[name] = integral_long(F.when(value.rlike("\\A[sn]"), F.expr(f"substring(_fields.{name}, 2)"))).isNull()
    any_missing = reduce(Column.__or__, missing.values())
    cause = (
        F.when(F.coalesce(text, F.lit("")) == "", "blank")
        .when(one_value & ~text.startswith("{"), "not_object")
        .when(F.coalesce(one_value, F.lit(False)), F.when(any_missing, "missing_field").otherwise("bad_value"))
        .otherwise("broken")
    )
    field = F.when(F.col("cause") == "missing_field", _first(missing)).when(F.col("cause") == "bad_value", _first(bad))
    return parsed.withColumn("cause", cause).withColumn("field", field).drop("_fields")


def cause_counts(rejected: DataFrame) -> DataFrame:
    """Per cause and field: rejected lines, and the files that hold them."""
    by_file = with_cause(rejected).groupBy("cause", "field", "file_name").agg(F.count("*").alias("n"))
    return by_file.groupBy("cause", "field").agg(F.sum("n").alias("lines"), F.count("file_name").alias("files"))


def field_profile(lines: DataFrame) -> DataFrame:
    """The names that log writers send and the kinds of their values: ``lines`` and ``files`` with each, and whether the schema has it.

    Every line that is one JSON object counts, accepted or not; of a name given
    twice the last value does.
    """
    members = lines.select("file_name", F.explode(member_kinds(F.col("value"))).alias("member")).select("file_name", "member.*")
    by_file = members.groupBy("field", "kind", "file_name").agg(F.count("*").alias("n"))
    found = by_file.groupBy("field", "kind").agg(F.sum("n").alias("lines"), F.count("*").alias("files"))
    return found.withColumn("in_schema", F.col("field").isin(LOG_FIELDS))
