"""Anchor extraction from HTML directory listings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
)

from quarterbook.functions.columns import column_function
from quarterbook.functions.text import replace_literal

# The five XML entities. '&amp;' comes last so that nothing is decoded twice.
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_REST_OF_TAG = rf"(?:[^>=]++|=\s*+{_VALUE})*+>"
_START_TAG = rf"<a(?=[\s/>]){_REST_OF_TAG}"
_END_TAG = r"</a\s*+>"
# An unclosed anchor consumes the rest of the page, which avoids rescanning it.
_ANCHOR = rf"(?is)({_START_TAG}.*?){_END_TAG}|{_START_TAG}.*+"
_OTHER_ATTRIBUTE = rf"[\s/]*+(?!href\s*+=)[^\s=/>]++(?:\s*+=\s*+{_VALUE})?+"
_HREF = rf"(?i)\A<a(?:{_OTHER_ATTRIBUTE})*+[\s/]*+href\s*+=\s*+({_VALUE})"
_ANY_TAG = rf"</?[A-Za-z]{_REST_OF_TAG}"


@column_function
def anchors(html: Column) -> Column:
    """Extract closed anchors that have an href as an array of (href, link_text), in document order."""
    elements = F.filter(
        regexp_extract_all(html, lit(_ANCHOR), 1), lambda element: element.rlike(_HREF)
    )
    return transform(elements, _describe)


def _describe(element: Column) -> Column:
    href = regexp_replace(
        regexp_extract(element, _HREF, 1), r"""(?s)\A(["'])(.*)\1\z""", "$2"
    )
    text = regexp_replace(element, _ANY_TAG, "")
    return struct(
        _decode_entities(href).alias("href"), _decode_entities(text).alias("link_text")
    )


def _decode_entities(text: Column) -> Column:
    for entity, character in ENTITIES.items():
        text = replace_literal(text, entity, character)
    return text
