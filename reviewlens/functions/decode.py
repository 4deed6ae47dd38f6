"""Decoding of received comment lines (JSON objects, one per line).

Lines come from two producers: the store's extended form, where 64-bit
numbers are ``{"$numberLong": "..."}`` and ids ``{"$oid": "..."}``, and a
compact form with plain numbers, sometimes with unquoted field names.

A line is *good* when it is exactly one JSON object; empty, blank, truncated,
array, shell-syntax (``NumberLong(5)``) and plain-text lines are *bad*.

Every field is first parsed as text with ``from_json`` (so a number keeps its
digits and a wrapper object keeps its JSON text), then narrowed with Catalyst
string functions. All of it is JVM-side expressions: no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field of a second record, put behind each line to see where the parser ended.
END = "_end"

# Fields the ranking jobs read.
RECORD_FIELDS = ("_id", "comment_id", "reference_name", "time_stamp")

# All ten fields of a stored comment document.
DOCUMENT_FIELDS = ("_id", "comment_id", "reference_id", "reference_name", "time_stamp",
                   "content", "score", "nickname", "images", "product_attrs")

PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

ATTRS_SCHEMA = T.StructType([T.StructField("color", T.StringType()),
                             T.StructField("spec", T.StringType())])

# Levels of objects inside a line's fields that literal numbers are told apart from.
NESTING = 4

_INTEGER = r"^-?[0-9]+$"
_NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"


def text_schema(fields=RECORD_FIELDS) -> T.StructType:
    """Every field as a string."""
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def parse_line(line: Column | str, fields=RECORD_FIELDS) -> Column:
    """Struct of the fields as JSON text, or null for a bad line.

    The parser stops after the first value of a text, so text behind an object
    would go unseen. Here the line is the first element of an array with a known
    second one: both come back only if the line is exactly one object.
    """
    line = F.col(line) if isinstance(line, str) else line
    both = F.from_json(F.concat(F.lit("["), line, F.lit(f'\n,{{"{END}":"1"}}]')),
                       T.ArrayType(text_schema((*fields, END))), PARSE_OPTIONS)
    first = F.get(both, F.lit(0))
    whole = (F.size(both) == 2) & first.isNotNull() & F.get(both, F.lit(1)).getField(END).isNotNull()
    return F.when(whole, first)


def is_bad(parsed: Column) -> Column:
    """True for a line that is not one JSON object."""
    return parsed.isNull()


def is_blank(line: Column | str) -> Column:
    """Empty, or nothing but (Unicode) white space."""
    line = F.col(line) if isinstance(line, str) else line
    return line.rlike(r"^\p{IsWhite_Space}*$")


# The parser re-renders a nested object compactly, so a wrapper's text is
# exactly {"$numberLong":"..."} or {"$oid":"..."} in the common case.
_COMPACT_WRAPPER = r'^\{"\$(?:numberLong|oid)":"([^"\\]*)"\}$'


def unwrap(text: Column) -> Column:
    """``{"$numberLong": s}`` or ``{"$oid": s}`` gives s; other text is unchanged.

    The compact form is matched with a regular expression; any other object
    goes through a JSON path lookup.
    """
    compact = F.regexp_extract(text, _COMPACT_WRAPPER, 1)
    wrapped = F.coalesce(F.get_json_object(text, "$['$numberLong']"),
                         F.get_json_object(text, "$['$oid']"))
    return (F.when(~text.startswith("{"), text)
            .when(compact != F.lit(""), compact)
            .when(wrapped.isNotNull(), wrapped)
            .otherwise(text))


def _outline(line: Column) -> Column:
    """A line's own fields and numbers: string values are blanked out, nested objects become ``#``."""
    own = F.regexp_replace(line, r'("(?:[^"\\]|\\.)*+"\s*:)|"(?:[^"\\]|\\.)*+"', "$1")
    own = F.regexp_replace(own, r"^\s*\{", ",")
    for _ in range(NESTING):
        own = F.regexp_replace(own, r"\{[^{}]*\}", "#")
    return own


def _written_as_string(line: Column, field: str) -> Column:
    """Whether the value of ``field`` stands in quotes."""
    return _outline(line).rlike(r'(?:^|[{,])\s*"?' + field + r'"?\s*:\s*[,}]')


def string_of(line: Column, parsed: Column, field: str) -> Column:
    """A string value as is; values of any other type are null."""
    text = parsed.getField(field)
    # Only text that could also be a number, an object, an array or a truth value is looked up in the line.
    return F.when(~text.rlike(r"^(-?[0-9]|\{|\[|(true|false)$)") | _written_as_string(line, field), text)


def literal_number(line: Column, field: str, text: Column) -> Column:
    """Restore a fractional number's literal digits, e.g. ``30000198412.0``.

    The JSON reader renders non-integral numbers through a double, which
    turns ``30000198412.0`` into ``3.0000198412E10``. When the parsed text is
    such a number, the literal is read back from the line itself.
    """
    pattern = r'(?:^|[{,])\s*"?' + field + r'"?\s*:\s*(-?[0-9][0-9.eE+-]*)\s*[,}]'
    literal = F.regexp_extract(_outline(line), pattern, 1)
    # Cheap character tests first; only candidates reach the regular expressions.
    has_fraction = text.contains(".") | text.contains("e") | text.contains("E")
    fractional = has_fraction & text.rlike(_NUMBER)
    # In a branch and used once, the literal is only looked up for such numbers.
    return F.when(fractional, F.coalesce(F.nullif(literal, F.lit("")), text)).otherwise(text)


def integer_of(line: Column, parsed: Column, field: str) -> Column:
    """An integer written plainly, as a string of digits (without a sign) or wrapped; anything else is null."""
    given = parsed.getField(field)
    text = unwrap(given)
    signed_string = F.when(given.startswith("-"), _written_as_string(line, field)).otherwise(F.lit(False))
    return F.when(text.rlike(_INTEGER) & ~signed_string, text.try_cast("long"))


def whole_number(text: Column | str) -> Column:
    """The whole number that a text stands for (7 for ``7`` and ``7.0``), else null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"^-?[0-9]+(\.0*)?$"), F.regexp_replace(text, r"\..*$", "").try_cast("long"))


def field_text(line: Column, parsed: Column, field: str) -> Column:
    """Decoded text of a scalar field: strings as is, numbers as literal, wrappers unwrapped."""
    return literal_number(line, field, unwrap(parsed.getField(field)))


def record_fields(line: Column | str = "line", parsed: Column | None = None) -> dict[str, Column]:
    """The fields the jobs read, by name: comment_id, reference_name and time_stamp."""
    line = F.col(line) if isinstance(line, str) else line
    parsed = parse_line(line) if parsed is None else parsed
    return {
        "comment_id": field_text(line, parsed, "comment_id"),
        "reference_name": literal_number(line, "reference_name", parsed.getField("reference_name")),
        "time_stamp": integer_of(line, parsed, "time_stamp"),
    }


def decoded_record(line: Column | str = "line", parsed: Column | None = None) -> list[Column]:
    """``record_fields`` as aliased columns, ready for ``select``."""
    return [c.alias(name) for name, c in record_fields(line, parsed).items()]


def decoded_document(line: Column | str = "line", parsed: Column | None = None) -> list[Column]:
    """All ten document fields with the stored collection's types."""
    line = F.col(line) if isinstance(line, str) else line
    parsed = parse_line(line, DOCUMENT_FIELDS) if parsed is None else parsed
    images_text = parsed.getField("images")
    only_strings = F.regexp_replace(images_text, r'"(?:[^"\\]|\\.)*+"', "s").rlike(r"^\[\s*(s\s*(,\s*s\s*)*)?\]$")
    attrs_text = parsed.getField("product_attrs")
    attrs = F.from_json(attrs_text, ATTRS_SCHEMA)
    return [
        unwrap(parsed.getField("_id")).alias("_id"),
        field_text(line, parsed, "comment_id").alias("comment_id"),
        integer_of(line, parsed, "reference_id").alias("reference_id"),
        literal_number(line, "reference_name", parsed.getField("reference_name")).alias("reference_name"),
        integer_of(line, parsed, "time_stamp").alias("time_stamp"),
        string_of(line, parsed, "content").alias("content"),
        integer_of(line, parsed, "score").try_cast("int").alias("score"),
        string_of(line, parsed, "nickname").alias("nickname"),
        F.when(only_strings & ~_written_as_string(line, "images"),
               F.from_json(images_text, T.ArrayType(T.StringType()))).alias("images"),
        F.when(attrs_text.startswith("{") & ~_written_as_string(line, "product_attrs"),
               F.struct(*[string_of(attrs_text, attrs, f).alias(f) for f in ATTRS_SCHEMA.names])).alias("product_attrs"),
    ]


def comment_id_key(comment_id: Column | str = "comment_id") -> Column:
    """Grouping key of a comment id: its text, with null as the string ``null``."""
    c = F.col(comment_id) if isinstance(comment_id, str) else comment_id
    return F.coalesce(c.cast("string"), F.lit("null"))
