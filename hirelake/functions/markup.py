"""HTML to plain text conversion."""

import html.entities
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    contains,
    lit,
    regexp_replace,
    when,
)

# Matches the contents of a tag, up to the first ">" outside a quoted attribute value.
_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_DECLARATION = r"<(?:![A-Za-z\[]|\?xml)[^>]*+"
_MARKUP = "(?s)(?=<)(?:{})".format(
    "|".join(
        [
            r"<!--(?:-?>|.*?(?:-->|\z))",
            rf"(?i:<(script|style)(?=[\s/>]){_TAG_BODY}>.*?(?:</\1(?=[\s/>])[^>]*+>?|\z))",
            rf"</?[A-Za-z]{_TAG_BODY}>",
            rf"{_DECLARATION}>",
            # Keep an unterminated tag as text. Consuming it in one match keeps the scan linear.
            rf"((?:</?[A-Za-z]{_TAG_BODY}|{_DECLARATION})\z)",
        ]
    )
)
_ENTITY = re.compile(
    r"&(?:([A-Za-z][A-Za-z0-9]*+;)|(#)([0-9]++);|(#[xX])([0-9A-Fa-f]++);)"
)


def strip_tags(markup: Column | str, separator: str = "") -> Column:
    """Replace tags, comments, declarations, scripts and styles with ``separator``."""
    escaped_separator = separator.replace("\\", "\\\\").replace("$", "\\$")
    return regexp_replace(markup, _MARKUP, f"{escaped_separator}$2")


def plain_text(markup: Column | str) -> Column:
    """Extract the text of an HTML fragment without changing or adding whitespace.

    Entities are decoded exactly once and must end in a semicolon, so ``&copy=3`` in a URL is
    preserved. Spark has no lookup table for the 2,000+ HTML5 named entities, so decoding uses an
    Arrow UDF. Only texts containing an ampersand are sent to it.
    """

    def decode_entity(match: re.Match) -> str:
        if match[1]:
            return html.entities.html5.get(match[1], match[0])
        prefix, digits = filter(None, match.groups())
        # Truncate: eight digits already exceed the Unicode range, and thousands would break int().
        return html.unescape(f"&{prefix}0{digits.lstrip('0')[:8]};")

    @arrow_udf("string")
    def decode_entities(batch: pa.Array) -> pa.Array:
        texts = batch.to_numpy(zero_copy_only=False)
        return pa.array(
            [text and _ENTITY.sub(decode_entity, text) for text in texts], batch.type
        )

    text = strip_tags(markup)
    has_ampersand = contains(markup, lit("&"))
    return coalesce(decode_entities(when(has_ampersand, text)), text)


def replace_markup_with_spaces(markup: Column | str) -> Column:
    """Replace tags and entities with spaces. Sufficient for tokenization, and avoids a UDF."""
    return regexp_replace(strip_tags(markup, " "), r"&#?\w+;", " ")
