"""Text column expressions: percent decoding, form encoding, trimming rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_decode(c: Column) -> Column:
    """Decode %XX escapes as UTF-8 while keeping '+' literally.

    A '%' not followed by two hex digits stays as written, while the valid escapes
    around it are still decoded; invalid UTF-8 becomes U+FFFD.
    """
    kept = F.regexp_replace(F.replace(c, F.lit("+"), F.lit("%2B")), r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(kept), c)


def plus_to_space(c: Column) -> Column:
    return F.replace(c, F.lit("+"), F.lit(" "))


def form_encode(c: Column) -> Column:
    """application/x-www-form-urlencoded: space as '+', other bytes as UTF-8 %XX."""
    return F.url_encode(c)


def empty_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def normalize_tag(c: Column) -> Column:
    """Tag form used for matching: '+' as space, trimmed, lower-case."""
    return F.lower(F.trim(plus_to_space(c)))


def whole_json(text: Column, fields: str) -> Column:
    """The text parsed as one JSON object with ``fields`` (as in 'name:type, ...'), or null.

    The parser stops after the first value, so the text is read as a list: text or a second
    value behind the first one shows there.
    """
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{fields}>>")
    return F.when(F.size(values) == 1, F.get(values, 0))
