"""Strict JSON access through Spark's VARIANT type.

Article and tag-count messages are open JSON objects of uneven quality.  The
rules here decide what counts as "one strict JSON object" and read typed fields
out of it without a Python UDF:

* the text must start with ``{`` and parse with ``try_parse_json``.  The parser
  rejects single quotes, truncation and repeated keys but ignores what follows
  the first value, so the text is parsed as the first element of an array that
  an end mark closes: with trailing text the mark isn't the second element;
* a field read with :func:`field` is SQL ``NULL`` when the key is absent and a
  variant null when the key holds JSON ``null``, so the two stay distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_SPACE = " \t\n\r"  # white space allowed around a JSON value

# schema_of_variant names every JSON integer that fits in 64 bits BIGINT.
INTEGER_TYPE = "BIGINT"
STRING_TYPE = "STRING"


END_MARK = "\u2404 end of value"  # closes the array that a text is parsed in


def _single_value(text: Column, first_character: str, kind: str) -> Column:
    """``text`` as ``kind`` when it is exactly one JSON value that starts with the character."""
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    # A lambda binds the parsed value, so each text is parsed once.
    value = F.transform(F.array(framed), lambda parsed: F.when(
        F.try_variant_get(parsed, "$[1]", "string") == END_MARK, F.try_variant_get(parsed, "$[0]", kind)))[0]
    return F.when(F.ltrim(text, F.lit(JSON_SPACE)).startswith(first_character), value)


def strict_object(text: Column | str) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else NULL."""
    return _single_value(F.col(text) if isinstance(text, str) else text, "{", "variant")


def strict_array(text: Column | str) -> Column:
    """``array<variant>`` of ``text`` when it is exactly one JSON array, else NULL."""
    return _single_value(F.col(text) if isinstance(text, str) else text, "[", "array<variant>")


def with_parsed(df: DataFrame, value: Column, name: str) -> DataFrame:
    """``df`` with the parsed ``value`` as column ``name``, computed once for each row.

    Spark moves a filter on a plain column below the projection that computes
    it, which parses each text again for every field tested.  It can't move one
    below a generator.
    """
    return df.select(*[c for c in df.columns if c != name], F.explode_outer(F.array(value)).alias(name))


def field(obj: Column, name: str) -> Column:
    """Top-level field ``name`` of a variant object (NULL when absent)."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """Spark's type name of a variant value, e.g. STRING, BIGINT, ARRAY<...>."""
    return F.schema_of_variant(value)


def is_string(value: Column) -> Column:
    return json_type(value) == STRING_TYPE


def is_integer(value: Column) -> Column:
    return json_type(value) == INTEGER_TYPE


def is_array(value: Column) -> Column:
    return json_type(value).startswith("ARRAY")


def string_value(value: Column) -> Column:
    """The string held by a variant, NULL unless it is a JSON string."""
    return F.when(is_string(value), F.variant_get(value, "$", "string"))


def integer_value(value: Column) -> Column:
    """The integer held by a variant, NULL unless it is a JSON integer."""
    return F.when(is_integer(value), F.variant_get(value, "$", "bigint"))


def integer_field(obj: Column, name: str) -> Column:
    return integer_value(field(obj, name))


def json_text(value: Column) -> Column:
    """Compact JSON text of a variant (``'null'`` for JSON null)."""
    return F.to_json(value)


# VARIANT keeps 1.0 as a decimal without fraction digits, but integers of up to 64 bits as BIGINT.
_WHOLE_DECIMAL = r"^DECIMAL\((1[0-8]|[1-9]),0\)$"


def value_text(value: Column) -> Column:
    """JSON text of a variant in which a number written ``1.0`` stays ``1.0``."""
    return F.when(json_type(value).rlike(_WHOLE_DECIMAL), F.concat(F.to_json(value), F.lit(".0"))).otherwise(F.to_json(value))


def element_texts(values: Column) -> Column:
    """Map ``array<variant>`` to strings: strings as such, others as JSON text."""
    return F.transform(values, lambda e: F.when(is_string(e), F.variant_get(e, "$", "string"))
                       .otherwise(value_text(e)))


def quote_json_string(text: Column) -> Column:
    """JSON string literal for ``text`` (quotes included), escaped by Spark.

    ``to_json(array(x))`` renders ``["..."]``; dropping the brackets leaves the
    escaped literal.
    """
    as_array = F.to_json(F.array(text))
    return as_array.substr(F.lit(2), F.length(as_array) - 2)
