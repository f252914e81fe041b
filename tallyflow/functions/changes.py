"""JSON change records: schema, parsing and the predicates the jobs apply.

A change record is a flat JSON object written by in-store capture devices::

    {"advertiserId": 341, "age": 42, "databaseName": "ads", "equno": "EQ...",
     "faceFrame": "/capture/...jpg", "id": 2025050500004765,
     "imageTime": "2025-05-05 00:08:50", "msgType": "I", "msgid": "<uuid>",
     "personIds": "[]", "repeats": "[]", "resideTime": 125, "sex": "...",
     "shopId": "...", "star": 4, "tableName": "visits", "type": 1}

Parsing rules:

* A message parses when its text is exactly one JSON object, with white space
  around it allowed.  Empty text, arrays, bare ``null``, truncated text and
  trailing characters do not parse.
* Fields are taken by exact, case-sensitive name; a repeated name keeps its
  last value; absent or JSON ``null`` gives null; other names are ignored.
* Integer fields hold an integral JSON number in range, else null in that
  field only; the record is still kept.
* Text fields hold a JSON string with escapes decoded, or the JSON text of any
  other value (``personIds`` and ``repeats`` keep text such as ``[]``).

Spark's ``from_json`` stops reading after the first value, so the text is
wrapped in ``[...]`` and parsed as an array of records: trailing characters
then break the array, and a second record makes its size 2.  The check that
the trimmed text starts with ``{`` and ends with ``}`` rejects scalars.  A
``]`` right after the object would end the array early; the rare messages
holding ``}`` then ``]`` are also checked as a value inside ``{"k": ...}``.
Other messages take one JVM parse each.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seventeen fields of a change record, in the order they are written.
INT_FIELDS = ("advertiserId", "age", "resideTime", "star", "type")
BIGINT_FIELDS = ("id",)
CHANGE_FIELDS = (
    ("advertiserId", T.IntegerType()),
    ("age", T.IntegerType()),
    ("databaseName", T.StringType()),
    ("equno", T.StringType()),
    ("faceFrame", T.StringType()),
    ("id", T.LongType()),
    ("imageTime", T.StringType()),
    ("msgType", T.StringType()),
    ("msgid", T.StringType()),
    ("personIds", T.StringType()),
    ("repeats", T.StringType()),
    ("resideTime", T.IntegerType()),
    ("sex", T.StringType()),
    ("shopId", T.StringType()),
    ("star", T.IntegerType()),
    ("tableName", T.StringType()),
    ("type", T.IntegerType()),
)
CHANGE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CHANGE_FIELDS])
FIELD_NAMES = tuple(n for n, _ in CHANGE_FIELDS)

# Strict JSON: no single quotes, NaN, comments or leading zeros.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# White space JSON allows around a value.
JSON_SPACE = " \t\n\r"

# Default filter of the insert-counting jobs.
DEFAULT_DATABASE = "ads"
DEFAULT_TABLE = "visits"
DEFAULT_OP = "I"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_records(text: Column, schema: T.StructType) -> Column:
    """The JSON objects that a text holds, as an array."""
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    return F.from_json(wrapped, T.ArrayType(schema, True), JSON_OPTIONS)


def is_one_object(text: Column, parsed: Column) -> Column:
    """Whether a text is exactly one JSON object; ``parsed`` are its ``json_records``."""
    trimmed = F.btrim(text, F.lit(JSON_SPACE))
    # A "]" right after the first object would close the wrapping array early
    # and hide what follows; only then is the text also checked as the value
    # of an object, where such a "]" is a syntax error.
    early_close = text.rlike(r"\}[ \t\n\r]*\]")
    as_value = F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(
        parsed.isNotNull()
        & (F.size(parsed) == 1)
        & F.get(parsed, 0).isNotNull()
        & trimmed.startswith("{")
        & trimmed.endswith("}")
        & F.when(early_close, as_value).otherwise(F.lit(True)),
        F.lit(False),
    )


def with_parsed_changes(df: DataFrame, text: Column | str, prefix: str = "") -> DataFrame:
    """Add ``parsed_ok`` and the seventeen typed fields parsed from ``text``.

    ``text`` is the message as a string (see ``codec.utf8_text``).  The JSON is
    parsed once per row: the array is computed in a projection and unpacked by
    a generator, which keeps Catalyst from copying the parse into every
    predicate that later reads a field.
    """
    msg = "__change_text"
    arr = "__change_array"
    okc = "__change_ok"
    staged = (
        df.withColumn(msg, _col(text))
        .withColumn(arr, json_records(F.col(msg), CHANGE_SCHEMA))
        .withColumn(okc, is_one_object(F.col(msg), F.col(arr)))
    )
    first = F.get(F.col(arr), 0)
    fields = [F.when(F.col(okc), first.getField(n)).alias(prefix + n) for n in FIELD_NAMES]
    packed = F.array(F.struct(F.col(okc).alias("parsed_ok"), *fields))
    return staged.select(*df.columns, F.inline(packed))


def number_as_written(text: Column, field: str, number: Column) -> Column:
    """The field's number as the JSON text has it, such as ``1e2``; null if the value is no number.

    Of several numbers under that name, the last that has the parsed value counts.
    """
    written = F.regexp_extract_all(text, F.lit(rf'"{field}"[ \t\n\r]*:[ \t\n\r]*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'), F.lit(1))
    value = number.try_cast("double")
    return F.try_element_at(F.filter(written, lambda w: w.try_cast("double") == value), F.lit(-1))


def with_raw_numbers(df: DataFrame, text: Column | str) -> DataFrame:
    """Add the integer fields of the record as JSON text (``raw_<name>``); a JSON null is null.

    Read as a string, a value loses its quotes and a number its exponent; the
    variant tells strings apart, and numbers are taken from the text.
    """
    names = INT_FIELDS + BIGINT_FIELDS
    arr, written = "__raw_array", "__written_array"
    staged = df.withColumn(arr, json_records(_col(text), T.StructType([T.StructField(n, T.VariantType()) for n in names])))
    staged = staged.withColumn(written, json_records(_col(text), T.StructType([T.StructField(n, T.StringType()) for n in names])))
    fields = []
    for n in names:
        value = F.get(F.col(arr), 0).getField(n)
        is_text = F.schema_of_variant(value) == F.lit("STRING")
        parsed = F.get(F.col(written), 0).getField(n)
        raw = F.when(is_text, F.to_json(value)).when(~F.is_variant_null(value), F.coalesce(number_as_written(_col(text), n, parsed), parsed))
        fields.append(raw.alias("raw_" + n))
    return staged.select(*df.columns, F.inline_outer(F.array(F.struct(*fields))))


def day_text(day: _dt.date | str | Column | None) -> Column:
    """A day as ``yyyy-MM-dd`` text; None means the current date of the session.

    ``current_date()`` is fixed per query (per micro-batch in a stream), so a
    long-running stream moves to the next day at midnight.
    """
    if day is None:
        return F.date_format(F.current_date(), "yyyy-MM-dd")
    if isinstance(day, Column):
        return F.date_format(day, "yyyy-MM-dd")
    if isinstance(day, _dt.datetime):
        day = day.date()
    if isinstance(day, _dt.date):
        return F.lit(day.isoformat())
    return F.lit(_dt.date.fromisoformat(str(day)).isoformat())


def day_value(day: _dt.date | str | Column | None) -> Column:
    """The same day as a ``date`` column."""
    return F.to_date(day_text(day), "yyyy-MM-dd")


def event_day(image_time: Column | str) -> Column:
    """The first 10 characters of ``imageTime``, compared as text.

    ``2025-05-12junk`` and ``2025-05-12T08:00:00.000Z`` fall on 2025-05-12;
    ``2025/05/12 08:00:00`` gives ``2025/05/12``.
    """
    return F.substring(_col(image_time), 1, 10)


def is_change_of(
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
    op: str = DEFAULT_OP,
    prefix: str = "",
) -> Column:
    """Exact, case-sensitive test of database, table and operation; null fails."""
    return F.coalesce(
        (F.col(prefix + "databaseName") == F.lit(database))
        & (F.col(prefix + "tableName") == F.lit(table))
        & (F.col(prefix + "msgType") == F.lit(op)),
        F.lit(False),
    )


def is_on_day(image_time: Column | str, day: _dt.date | str | Column | None) -> Column:
    """True when the first 10 characters of ``imageTime`` are the day; null fails."""
    return F.coalesce(event_day(image_time) == day_text(day), F.lit(False))
