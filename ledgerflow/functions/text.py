"""Text normalisation used by the cleaning stage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs and other blanks stay."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def digits_only(c: Column | str, replacement: str = " ") -> Column:
    """Replace every character that is not an ASCII digit by ``replacement``."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, "[^0-9]", replacement)
