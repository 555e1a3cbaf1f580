"""Strict JSON handling as Spark column expressions.

Message producers in this domain send hand-built JSON, so texts arrive truncated,
with junk after the object, with a byte-order mark, single-quoted, or with keys
repeated. The rules implemented here are those of a strict JSON reader:

* a text is valid only when it holds exactly one JSON value, with nothing but JSON
  white space (space, tab, CR, LF) around it;
* a repeated key keeps its last value (the session enables this, see
  :mod:`emberflow.session`);
* measures are converted the way ``float()`` does: numbers and booleans directly,
  strings when they spell a decimal number (surrounding spaces allowed,
  ``_`` between digits allowed) or NaN / infinity in any letter case.

Spark's variant parser stops after the first complete value and ignores the rest
of the text. Wrapping the text in ``[...]`` turns any trailing text into a parse
error unless it starts with ``]``, and wrapping it as an object member
``{"v": ...}`` catches that remaining case. The second parse only runs for texts
that contain ``]`` at all, so the common case costs one parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters JSON allows around a value.
JSON_WHITESPACE = " \t\r\n"

# Characters Python's str.strip() removes, written as a Java regex class.
_PY_SPACE = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"

# Decimal number as float() reads it: optional sign, digits with single '_'
# between them, optional fraction and exponent.
_DIGITS = "[0-9](?:_?[0-9])*"
PY_FLOAT_PATTERN = (
    f"^[+-]?(?:{_DIGITS}(?:\\.(?:{_DIGITS})?)?|\\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
)


def _exact_from_wrapped(text: Column, wrapped: Column) -> Column:
    first = F.variant_get(wrapped, "$[0]", "variant")
    single = first.isNotNull() & F.variant_get(wrapped, "$[1]", "variant").isNull()
    # Only text containing ']' can hide trailing junk from the array wrapper.
    no_trailing = F.when(F.instr(text, "]") == 0, F.lit(True)).otherwise(
        F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    )
    return F.when(single & no_trailing, first)


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def with_exact_json(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the variant of column ``text`` when it is exactly one JSON
    value, else null.

    The text is parsed once into its own column, which the checks then read; every
    later expression should read ``name`` rather than parse again.
    """
    tmp = f"_{name}_wrapped"
    parsed = df.withColumn(tmp, _wrapped(F.col(text)))
    return parsed.withColumn(name, _exact_from_wrapped(F.col(text), F.col(tmp))).drop(tmp)


def parse_exact(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one JSON value, else null.

    For a single use; :func:`with_exact_json` parses once for many uses.
    """
    return _exact_from_wrapped(text, _wrapped(text))


def leading_char(text: Column) -> Column:
    """First character after leading JSON white space ('' for blank text)."""
    return F.substring(F.ltrim(text, F.lit(JSON_WHITESPACE)), 1, 1)


# JSON type by the first character of a valid JSON text.
_KIND_BY_FIRST_CHAR = {"{": "object", "[": "array", '"': "string", "t": "boolean", "f": "boolean", "n": "null"}

# JSON type by the leading word of schema_of_variant's type name.
_KIND_BY_TYPE_NAME = {
    "OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null",
    "BIGINT": "number", "INT": "number", "SMALLINT": "number", "TINYINT": "number",
    "DOUBLE": "number", "FLOAT": "number", "DECIMAL": "number",
}


def _lookup(table: dict[str, str], key: Column) -> Column:
    pairs = [F.lit(x) for kv in table.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), key)


def json_kind_of_text(text: Column, parsed: Column) -> Column:
    """JSON type of a text already parsed with :func:`with_exact_json`.

    One of 'object', 'array', 'string', 'boolean', 'null', 'number', or null when
    ``parsed`` is null. Decided from the first character (one lookup), which avoids
    building a schema string for large objects.
    """
    kind = F.coalesce(_lookup(_KIND_BY_FIRST_CHAR, leading_char(text)), F.lit("number"))
    return F.when(parsed.isNotNull(), kind)


def value_kind(value: Column) -> Column:
    """JSON type of a variant value: 'object', 'array', 'string', 'number',
    'boolean', 'null'; null when the value is absent (SQL null)."""
    head = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.when(value.isNotNull(), F.coalesce(_lookup(_KIND_BY_TYPE_NAME, head), F.lit("other")))


def field(parsed: Column, key: str) -> Column:
    """Member ``key`` of a parsed object as a variant; SQL null when absent,
    variant null when present as JSON null."""
    return F.variant_get(parsed, "$." + _path_key(key), "variant")


def strip_py_space(text: Column) -> Column:
    """Remove the white space Python's ``str.strip()`` removes."""
    return F.regexp_replace(text, f"^{_PY_SPACE}+|{_PY_SPACE}+$", "")


def float_of_text(text: Column) -> Column:
    """``float(text)`` as Python computes it; null where Python raises."""
    t = strip_py_space(text)
    low = F.lower(t)
    return (
        F.when(low.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(low.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(low.isin("-inf", "-infinity"), F.lit(float("-inf")))
        .when(t.rlike(PY_FLOAT_PATTERN), F.regexp_replace(t, "_", "").try_cast("double"))
    )


def float_of_value(value: Column, kind: Column | None = None) -> Column:
    """Convert a JSON value to a double the way ``float()`` would.

    Numbers and booleans (1.0 / 0.0) convert directly, strings by
    :func:`float_of_text`; null, objects, arrays and unreadable strings give null.
    ``kind`` may pass an already computed :func:`value_kind` of ``value``.
    """
    kind = value_kind(value) if kind is None else kind
    return (
        F.when(kind.isin("number", "boolean"), F.try_variant_get(value, "$", "double"))
        .when(kind == "string", float_of_text(F.try_variant_get(value, "$", "string")))
    )


def text_of_value(value: Column) -> Column:
    """A JSON value as text: strings as they are, anything else as its JSON text."""
    return F.try_variant_get(value, "$", "string")


def is_truthy(value: Column) -> Column:
    """Python truthiness of a present JSON value (false when absent or null)."""
    kind = value_kind(value)
    as_double = F.try_variant_get(value, "$", "double")
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(kind == "boolean", F.try_variant_get(value, "$", "boolean"))
        .when(kind == "number", as_double != 0.0)
        .when(kind == "string", F.length(as_text) > 0)
        .when(kind == "array", F.coalesce(F.array_size(F.try_variant_get(value, "$", "array<variant>")) > 0, F.lit(False)))
        .when(kind == "object", as_text != "{}")
        .otherwise(F.lit(False))
    )


def is_empty_like(text: Column, parsed: Column, kind: Column | None = None) -> Column:
    """True for the replies a caller treats as 'nothing': {}, [], null, 0, false, "".

    ``kind`` may pass an already computed :func:`json_kind_of_text`.
    """
    kind = json_kind_of_text(text, parsed) if kind is None else kind
    return (
        ((kind == "object") & (F.try_variant_get(parsed, "$", "string") == "{}"))
        | ((kind == "array") & F.variant_get(parsed, "$[0]", "variant").isNull())
        | (kind == "null")
        | ((kind == "number") & (F.try_variant_get(parsed, "$", "double") == 0.0))
        | ((kind == "boolean") & ~F.try_variant_get(parsed, "$", "boolean"))
        | ((kind == "string") & (F.try_variant_get(parsed, "$", "string") == ""))
    )


def _path_key(key: str) -> str:
    if key.isidentifier():
        return key
    return "['" + key.replace("'", "\\'") + "']"
