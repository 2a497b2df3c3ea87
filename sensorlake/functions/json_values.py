"""Typed values out of raw JSON text, with built-in expressions only.

The landing zone receives JSON Lines whose keys vary in case and padding and
whose values are loosely typed (numbers sometimes quoted, dates sometimes
ISO text).  These expressions classify a line and turn a value into its
canonical type without leaving the JVM:

* ``single_json_value`` - the text is exactly one JSON value.  Spark's JSON
  parsers stop after the first value and ignore what follows, so the text is
  wrapped as ``[<text>,"<end marker>"]``: a well-formed single value gives an
  array of two elements ending with the marker; two values, trailing text or
  a truncated value give null, a different size or a different last element.
* ``fold_key`` - a key as the schema spells it: spaces trimmed, lower case.
* ``typed`` - a variant value as ``string``/``bigint``/``double``/epoch
  milliseconds/``date``, or null when the JSON type does not fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# End marker appended to a line before checking that it holds one JSON value.
# It contains NUL characters, which cannot appear unescaped in JSON text.
END_MARKER = "\u0000end-of-line\u0000"

# White space removed around a raw line before it is classified.
LINE_WHITESPACE = "^[ \\t\\n\\r\\f\\u000B]+|[ \\t\\n\\r\\f\\u000B]+$"

# Numbers as JSON writes them: no plus sign, no leading zero, digits on both sides of the point.
INTEGER_TEXT = "^-?(0|[1-9][0-9]*)$"
NUMBER_TEXT = "^-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# What Spark's JSON reader accepts beyond the standard and a landing line must not hold.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
ISO_DATE_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_UTC_TIMESTAMP_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?Z$"

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def strip_line(line: Column) -> Column:
    """The line without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(line, LINE_WHITESPACE, "")


def single_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value (of any type)."""
    wrapped = F.concat(F.lit("["), text, F.lit(',"\\u0000end-of-line\\u0000"]'))
    arr = F.from_json(wrapped, "array<string>", STRICT)
    return F.coalesce((F.size(arr) == 2) & (F.get(arr, 1) == F.lit(END_MARKER)), F.lit(False))


def object_keys(text: Column) -> Column:
    """Top-level keys of a JSON object as written (duplicates kept); null if not an object."""
    return F.json_object_keys(text)


def fold_key(key: Column) -> Column:
    return F.lower(F.trim(key))


def keys_collide(keys: Column) -> Column:
    """True when two keys are equal after folding (exact duplicates included)."""
    return F.size(F.array_distinct(F.transform(keys, fold_key))) < F.size(keys)


def folded_fields(text: Column, keys: Column | None = None) -> Column:
    """``map<folded key, variant>`` of a JSON object; null when two keys collide.

    ``keys`` are the object's raw keys (``object_keys(text)``) when already
    computed.  The collision test guards the fold, since a map cannot hold
    the same key twice.
    """
    keys = object_keys(text) if keys is None else keys
    fields = F.variant_get(F.try_parse_json(text), "$", "map<string,variant>")
    return F.when(~keys_collide(keys), F.transform_keys(fields, lambda k, _v: fold_key(k)))


def kind_of(v: Column) -> Column:
    """The JSON type of a variant value: ``STRING``, ``BIGINT``, ``DOUBLE``, ``DECIMAL(p,s)``, ``VOID``, ..."""
    return F.schema_of_variant(v)


def text_of(v: Column, kind: Column) -> Column:
    """A JSON string value with spaces trimmed; null for other types."""
    return F.when(kind == "STRING", F.trim(F.variant_get(v, "$", "string")))


# The converters take the variant ``v`` with its ``kind`` and trimmed ``text``
# (from ``kind_of`` and ``text_of``), projected once per column, so the type
# of a value is inspected once however many rules test it.


def as_string(v: Column, kind: Column) -> Column:
    """A JSON string, unchanged; any other JSON type gives null."""
    return F.when(kind == "STRING", F.variant_get(v, "$", "string"))


def as_bigint(v: Column, kind: Column, text: Column) -> Column:
    """A JSON integer, or a string holding one (spaces trimmed)."""
    return F.when(kind.isin(*INTEGER_TYPES), F.variant_get(v, "$", "bigint")).when(
        text.rlike(INTEGER_TEXT), text.try_cast("bigint")
    )


def as_double(v: Column, kind: Column, text: Column) -> Column:
    """A JSON number, or a string holding one (spaces trimmed)."""
    numeric = kind.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(numeric, F.variant_get(v, "$", "double")).when(
        text.rlike(NUMBER_TEXT), text.try_cast("double")
    )


def as_epoch_millis(v: Column, kind: Column, text: Column) -> Column:
    """``as_bigint``, or an ISO date (midnight UTC) or ISO timestamp with ``Z`` as epoch milliseconds."""
    from_date = F.unix_date(text.try_cast("date")).cast("bigint") * F.lit(86400000)
    from_timestamp = F.unix_millis(text.try_cast("timestamp"))
    return F.coalesce(
        as_bigint(v, kind, text),
        F.when(text.rlike(ISO_DATE_TEXT), from_date),
        F.when(text.rlike(ISO_UTC_TIMESTAMP_TEXT), from_timestamp),
    )


def as_date(v: Column, kind: Column, text: Column) -> Column:
    """An ISO date string as a ``date``; anything else gives null."""
    return F.when(text.rlike(ISO_DATE_TEXT), text.try_cast("date"))


def present(v: Column, kind: Column) -> Column:
    """The key occurs with a non-null JSON value."""
    return v.isNotNull() & (kind != "VOID")
