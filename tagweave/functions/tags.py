"""Tag extraction rules.

Two readers of the same article count tags differently, and both readings are
kept on purpose:

* **stored rules** (the batch popularity job) read only the ``tags`` field of a
  stored document, keep case and spacing, and split a comma list at each comma
  together with the white space after it;
* **message rules** (the trending stream) read ``tag_list`` and then ``tags``,
  lower-case each tag and strip control characters and spaces at both ends.  A
  tag named in both fields is counted twice.

All rules are Spark expressions over VARIANT values: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagweave.functions import jsonfields as J

# Characters U+0000 to U+0020: what the stream strips from both ends of a tag.
EDGE_CHARACTERS = "".join(chr(code) for code in range(0x21))

STORED_SEPARATOR = r",\s*"        # a comma and the ASCII white space after it
MESSAGE_SEPARATOR = r"\s*,\s*"    # a comma with ASCII white space on both sides


def empty_tags() -> Column:
    return F.array().cast("array<string>")


def normalise(tag: Column) -> Column:
    """Stream normalisation: Unicode lower case, then strip U+0000..U+0020."""
    return F.btrim(F.lower(tag), F.lit(EDGE_CHARACTERS))


def _non_empty(tags: Column) -> Column:
    return F.filter(tags, lambda t: t != "")


def stored_tags(payload: Column | str) -> Column:
    """Tag list of a stored document by the batch rules.

    Absent or null ``tags`` and payloads that are not JSON objects give ``[]``;
    a string with a comma is split at ``,\\s*``; any other non-empty string is
    one tag; an array gives its elements (non-strings as JSON text); any other
    value gives its JSON text.  Empty tags are dropped, repeats are kept.
    """
    doc = J.strict_object(payload)
    tags = J.field(doc, "tags")
    kind = J.json_type(tags)
    text = F.variant_get(tags, "$", "string")
    from_string = (F.when(text.contains(","), _non_empty(F.split(text, STORED_SEPARATOR)))
                   .when(text != "", F.array(text))
                   .otherwise(empty_tags()))
    from_array = _non_empty(J.element_texts(F.try_variant_get(tags, "$", "array<variant>")))
    return (F.when(tags.isNull() | F.is_variant_null(tags), empty_tags())
            .when(kind == J.STRING_TYPE, from_string)
            .when(kind.startswith("ARRAY"), from_array)
            .otherwise(F.array(J.value_text(tags))))


def message_parts(doc: Column) -> tuple[Column, Column]:
    """(valid, raw tags) of a parsed message by the stream rules.

    ``doc`` is the result of :func:`jsonfields.strict_object`.  A message is
    valid when it is an object whose ``tag_list``, if present, is an array of
    strings only.  Raw tags are the ``tag_list`` elements followed by the
    ``tags`` field split at commas (an array gives its elements, another
    non-string its JSON text); they are not normalised yet.
    """
    tag_list = J.field(doc, "tag_list")
    items = F.try_variant_get(tag_list, "$", "array<variant>")
    list_ok = tag_list.isNull() | (items.isNotNull() & F.forall(items, J.is_string))
    valid = doc.isNotNull() & list_ok
    from_list = F.coalesce(F.transform(items, lambda e: F.variant_get(e, "$", "string")), empty_tags())

    tags = J.field(doc, "tags")
    kind = J.json_type(tags)
    text = F.variant_get(tags, "$", "string")
    from_tags = (F.when(tags.isNull() | F.is_variant_null(tags), empty_tags())
                 .when(kind == J.STRING_TYPE,
                       F.when(text == "", empty_tags()).otherwise(F.split(text, MESSAGE_SEPARATOR)))
                 .when(kind.startswith("ARRAY"),
                       J.element_texts(F.try_variant_get(tags, "$", "array<variant>")))
                 .otherwise(F.split(J.value_text(tags), MESSAGE_SEPARATOR)))
    raw = F.when(valid, F.concat(from_list, from_tags)).otherwise(empty_tags())
    return valid, raw


def message_tags(doc: Column, distinct: bool = False) -> Column:
    """Normalised tags of a parsed message; ``[]`` for invalid messages.

    With ``distinct=True`` a tag is kept once per message, at its first
    position, which stops double counting across the two fields.
    """
    _, raw = message_parts(doc)
    tags = _non_empty(F.transform(raw, normalise))
    return F.array_distinct(tags) if distinct else tags


def message_valid(doc: Column) -> Column:
    valid, _ = message_parts(doc)
    return valid


def explode_present(values: Column) -> Column:
    """Generator of one row per element of a computed array; pair with a NOT NULL filter.

    ``explode`` makes Spark infer a ``size(array) > 0`` filter and push it
    below the projection that computes the array, so the whole tag
    extraction would run twice per row.  ``explode_outer`` infers nothing;
    its single NULL row for an empty array is removed by the caller's filter.
    """
    return F.explode_outer(values)
