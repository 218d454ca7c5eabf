"""Text normalization and encoding."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_name(text: Column | str) -> Column:
    """Trim and lowercase a name, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def normalize_id(text: Column | str) -> Column:
    """Trim an ID and lowercase its ASCII letters."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def to_compact_json(value: Column | str) -> Column:
    """Serialize to compact JSON, preserving schema field order and null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
