"""Key and path expressions shared by image and feature jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """Text after the last '/' of a path or URL."""
    return F.substring_index(path, "/", -1)


def parent_dir(path: Column) -> Column:
    """Name of the directory that holds the file (the class directory)."""
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)


def stem(key: Column) -> Column:
    """Base name without its last '.extension'."""
    return F.regexp_replace(key, r"\.[^.]*$", "")


def digest_split_value(seed: int, key: Column) -> Column:
    """First eight hex digits of md5(seed + ':' + key) as an unsigned integer."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint")


def row_digest(seed: int, file_name: Column, line_no: Column) -> Column:
    """Lower-case hex md5 of seed:file_name:line_no, the reproducible sort key of a line."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), file_name, line_no.cast("string")))
