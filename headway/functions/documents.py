"""Fetched JSON documents whose parts may have any type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_elements(text: Column, path: str = "") -> Column:
    """The elements of the array at ``path`` of a JSON document, each of any type.

    NULL without such an array, and when the text is anything but one valid
    document.  The parser ignores what follows a document, so the text is parsed
    both inside an array and inside an object: no rest is valid in both.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    document = F.when(alone, F.try_parse_json(F.concat(F.lit('{"document":'), text, F.lit("}"))))
    return F.try_variant_get(document, f"$.document{path}", "array<variant>")


def json_text(element: Column, field: str) -> Column:
    """A field of an element as text; NULL when it is absent or null, or the element is no object."""
    return F.try_variant_get(element, f"$.{field}", "string")
