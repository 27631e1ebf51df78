"""Column expressions that decide whether a text is one acceptable log object.

A line is accepted when, ignoring surrounding JSON white space, it is exactly
one JSON object (single-quoted names and strings allowed; unquoted names,
trailing text or a second value reject it) in which

* ``user_id``, ``ip``, ``timestamp``, ``http_request`` and ``user_agent`` are
  present and not null (a number or boolean becomes its text, an object or an
  array its compact JSON text);
* ``http_response`` and ``num_bytes`` are present, not null and integral within
  64 bits, written as a number (``1.0`` allowed) or as a string holding only
  such a number;
* ``lat`` and ``lng`` are finite numbers, null or missing.

Unknown names are ignored and a name given twice takes its last value.

Everything here is a built-in Spark expression, so decoding runs in the JVM
next to the scan; no Python runs per row. A struct parse with a
corrupt-record column reports values of the wrong type. Trailing text and
second values, which a plain parse ignores, are exposed by parsing the line
wrapped in ``[`` ``]`` and counting elements, and as the value of a name in an
object, since text such as ``]`` would close the first wrapping; these parses
only run for lines where a ``}`` is followed by more text. A parse by type
loses digits of unquoted fractions in text fields, and judges every value of a
name given twice; lines that show signs of either are read again token by token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logpulse.schema import (
    CORRUPT_COLUMN,
    LOG_WIRE,
    OPTIONAL_COORDINATE_FIELDS,
    REQUIRED_INTEGRAL_FIELDS,
    REQUIRED_TEXT_FIELDS,
)

#: A number as text: optional minus, digits, optional fraction, optional exponent.
_NUMBER_TEXT = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

#: A whole number as text, with zeros at most behind the point and no exponent.
_WHOLE_TEXT = r"\A-?[0-9]+(\.0+)?\z"

#: What an unquoted number with a fraction or an exponent looks like once it has gone through a double.
_DOUBLE_TEXT = r"\A-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z"

#: A member's literal (with its colon), a string, a lone quote, other text or a single mark: all of a JSON text but its white space.
_TOKEN = (
    r"""(?s):[ \t\n\r]*+[^"'{}\[\],: \t\n\r]++|"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|["']|[^"'{}\[\],: \t\n\r]++|[{}\[\],:]"""
)
_NUMBER_MEMBER = r"\A:[ \t\n\r]*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\z"

#: Longer than any text, for substrings that reach to the end.
_TO_END = 2**31 - 1

#: Parse options: single quotes are allowed (Spark's default), and the corrupt
#: column is always requested so the parse is never pruned away and type
#: errors are reported instead of silently becoming null.
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, "allowNonNumericNumbers": "false"}

_VALUE_COUNT_SCHEMA = T.ArrayType(T.StructType([]))


def parse_log_object(text: Column) -> Column:
    """Struct of the wire fields plus ``_corrupt_record`` (set on a type error)."""
    return F.from_json(text, LOG_WIRE, _PARSE_OPTIONS)


def _marked_text(text: Column) -> Column:
    """A JSON text with an ``s`` before the content of each string, names included, and members' numbers as strings after an ``n``."""

    def marked(token: Column) -> Column:
        number = F.regexp_extract(token, _NUMBER_MEMBER, 1)
        string = F.concat(F.substring(token, 1, 1), F.lit("s"), F.substring(token, 2, _TO_END))
        return F.when(token.rlike(r"""\A["']."""), string).when(number != "", F.concat(F.lit(':"n'), number, F.lit('"'))).otherwise(token)

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0)), marked), " ")


def read_tokens(text: Column, names: list[str]) -> Column:
    """Struct of the named members' last values as they are written, for the few lines where a parse by type isn't enough.

    A string comes with an ``s`` before it and a number, digit by digit, with
    an ``n``; other values are their JSON text. ``_corrupt_record`` is set if
    the text is no JSON object.
    """
    schema = ", ".join(f"`{name}` STRING" for name in [*[f"s{n}" for n in names], CORRUPT_COLUMN])
    found = F.from_json(_marked_text(text), schema, _PARSE_OPTIONS)
    return F.transform(F.array(found), lambda x: F.struct(*[x[f"s{n}"].alias(n) for n in names], x[CORRUPT_COLUMN].alias(CORRUPT_COLUMN)))[0]


def number_text(value: Column) -> Column:
    """The number that a value of :func:`read_tokens` is, as written; null for all others."""
    return F.when(value.startswith("n"), F.substring(value, 2, _TO_END))


def needs_tokens(parsed: Column) -> Column:
    """Whether a number in a text field may have lost digits, an integral one is more than digits, or a type is wrong, which a later value may mend."""
    needed = parsed[CORRUPT_COLUMN].isNotNull()
    for name in REQUIRED_TEXT_FIELDS:
        needed = needed | F.coalesce(parsed[name].rlike(_DOUBLE_TEXT), F.lit(False))
    for name in REQUIRED_INTEGRAL_FIELDS:
        needed = needed | F.coalesce(~parsed[name].rlike(r"\A-?[0-9]+\z"), F.lit(False))
    return needed


def reread(text: Column, parsed: Column) -> Column:
    """``parsed`` with numbers in text fields as they are written, integral fields as plain digits or null, and coordinates judged by their last values."""

    def mended(tokens: Column) -> Column:
        values = {name: F.coalesce(number_text(tokens[name]), parsed[name]) for name in REQUIRED_TEXT_FIELDS + REQUIRED_INTEGRAL_FIELDS}
        values |= {name: integral_long(values[name]).cast("string") for name in REQUIRED_INTEGRAL_FIELDS}
        values |= {name: number_text(tokens[name]).cast("double") for name in OPTIONAL_COORDINATE_FIELDS}
        wrong = [tokens[name].isNotNull() & ~tokens[name].startswith("n") for name in OPTIONAL_COORDINATE_FIELDS]
        values[CORRUPT_COLUMN] = F.coalesce(tokens[CORRUPT_COLUMN], F.when(wrong[0] | wrong[1], text))
        return F.struct(*[values[name].alias(name) for name in LOG_WIRE.fieldNames()])

    names = [name for name in LOG_WIRE.fieldNames() if name != CORRUPT_COLUMN]
    return F.transform(F.array(read_tokens(text, names)), mended)[0]


def json_values(text: Column) -> Column:
    """The top-level JSON values in ``text`` as strings, whatever their kinds; null when it is not valid JSON."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"mode": "PERMISSIVE"})


def json_value_count(text: Column) -> Column:
    """Number of top-level JSON values in ``text``; null when it is not valid JSON.

    The text is wrapped in brackets and parsed as an array, so ``{..} x`` and
    ``{..}{..}`` fail and ``{..},{..}`` counts two.
    """
    return F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), _VALUE_COUNT_SCHEMA, {"mode": "PERMISSIVE"}))


def is_member_value(text: Column) -> Column:
    """True when ``text`` can stand as the value of a name in an object, so no bracket closes more than it opens."""
    wrapped = F.from_json(F.concat(F.lit('{"x":'), text, F.lit("}")), f"x STRING, {CORRUPT_COLUMN} STRING", _PARSE_OPTIONS)
    return wrapped["x"].isNotNull() & wrapped[CORRUPT_COLUMN].isNull()


def integral_long(text: Column) -> Column:
    """The 64-bit integer written in ``text`` (``"404"``, ``1234.0``, ``12e2``), else null."""
    plain = F.substring_index(text, ".", 1).try_cast("bigint")
    return F.when(text.rlike(_WHOLE_TEXT), plain).when(text.rlike(_NUMBER_TEXT), _shifted_long(text))


def _shifted_long(text: Column) -> Column:
    """The integer that a number is once its exponent has moved the point, if only zeros are left behind it."""
    mantissa, power = F.regexp_extract(text, "^-?([0-9.]+)", 1), F.regexp_extract(text, "[eE](.*)$", 1)
    before = F.regexp_extract(mantissa, "^0*([0-9]*)", 1)
    digits = F.concat(before, F.regexp_extract(mantissa, r"\.(.*)$", 1))
    point = F.length(before) + F.when(power == "", 0).otherwise(power.try_cast("int")).cast("bigint")
    zeros = F.length(F.regexp_extract(digits, "^0*", 0))
    length = F.greatest(F.least(point, F.length(digits) + 19), F.lit(0)).cast("int")
    whole = F.rpad(F.substring(digits, F.lit(1), length), length, "0")
    fits = (point > zeros) & (point - zeros <= 19) & F.substring(digits, length + 1, F.lit(_TO_END)).rlike(r"\A0*\z")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    return F.when(digits.rlike(r"\A0*\z"), F.lit(0).cast("bigint")).when(fits, F.concat(sign, whole).try_cast("bigint"))


def finite_or_null(value: Column) -> Column:
    """True when a coordinate is null or a finite number."""
    return value.isNull() | (~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))))


def ends_with_object(text: Column) -> Column:
    """Whether nothing follows the object that ``text`` begins with."""
    # An object that ends at its first closing brace leaves no room for a second value or trailing text.
    up_to_brace = F.octet_length(F.substring_index(text, "}", 1)) + 1
    ends_there = (up_to_brace == F.octet_length(text)) | (up_to_brace >= F.octet_length(F.rtrim(text, F.lit(" \t\n\r"))))
    # ``when`` keeps Spark from running the other parses for every line.
    return F.when(ends_there, True).otherwise((json_value_count(text) == 1) & is_member_value(text))


def member_kinds(text: Column) -> Column:
    """The names at the top level of a JSON object, each with the kind of its last value; null if the text is anything else."""
    members = F.from_json(_marked_text(text), "map<string, string>", {"mode": "PERMISSIVE"})
    value = lambda x: x["value"]
    kind = lambda x: (
        F.when(value(x).isNull(), "null").when(value(x).startswith("s"), "string").when(value(x).startswith("n"), "number")
        .when(value(x).startswith("{"), "object").when(value(x).startswith("["), "array").otherwise("boolean")
    )
    name = lambda x: F.substring(x["key"], 2, _TO_END)
    is_last = lambda all_members: lambda x, i: F.array_position(F.reverse(F.transform(all_members, lambda y: y["key"])), x["key"]) == F.size(all_members) - i
    entries = F.array(F.map_entries(members))
    kinds = F.transform(entries, lambda found: F.transform(F.filter(found, is_last(found)), lambda x: F.struct(name(x).alias("field"), kind(x).alias("kind"))))[0]
    return F.when(F.ltrim(text, F.lit(" \t\n\r")).startswith("{") & ends_with_object(text), kinds)


def acceptance(parsed: Column, text: Column) -> Column:
    """Never-null boolean: is ``text``, with its struct ``parsed`` and reread where needed, an acceptable log object."""
    conditions = [
        parsed.isNotNull(),
        parsed[CORRUPT_COLUMN].isNull(),
        ends_with_object(text),
    ]
    conditions += [parsed[name].isNotNull() for name in REQUIRED_TEXT_FIELDS]
    conditions += [parsed[name].try_cast("bigint").isNotNull() for name in REQUIRED_INTEGRAL_FIELDS]
    conditions += [finite_or_null(parsed[name]) for name in OPTIONAL_COORDINATE_FIELDS]
    accepted = conditions[0]
    for condition in conditions[1:]:
        accepted = accepted & condition
    return F.coalesce(accepted, F.lit(False))


def typed_fields(parsed: Column) -> list[Column]:
    """The nine typed log columns taken from a parsed struct, in declared order."""
    return [
        parsed["user_id"].alias("user_id"),
        parsed["ip"].alias("ip"),
        parsed["lat"].alias("lat"),
        parsed["lng"].alias("lng"),
        parsed["timestamp"].alias("timestamp"),
        parsed["http_request"].alias("http_request"),
        parsed["user_agent"].alias("user_agent"),
        parsed["http_response"].try_cast("bigint").alias("http_response"),
        parsed["num_bytes"].try_cast("bigint").alias("num_bytes"),
    ]
