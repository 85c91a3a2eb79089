"""Normalization of free-text labels.

Only the ASCII space is trimmed: tabs and other white space stay, so a tab-padded
value remains distinguishable from a clean one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretrail.functions._col import as_column

# Spellings of "yes" that a source system may use for the readmission flag.
TRUTHY_FLAGS = ("YES", "Y", "1")
# Spellings of a recognised "no"; anything outside both lists is an unknown flag.
FALSY_FLAGS = ("NO", "N", "0")


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces; NULL stays NULL."""
    return F.trim(as_column(c))


def normalize_label(c: Column | str) -> Column:
    """Trim spaces and upper-case (full Unicode case mapping)."""
    return F.upper(trim_spaces(c))


def normalize_code(c: Column | str) -> Column:
    """Trim spaces and keep the case of a code."""
    return trim_spaces(c)


def normalize_flag(c: Column | str, truthy: Sequence[str] = TRUTHY_FLAGS) -> Column:
    """``'Y'`` when the trimmed, upper-cased text is one of ``truthy``, else ``'N'`` (NULL too)."""
    return F.when(normalize_label(c).isin(list(truthy)), F.lit("Y")).otherwise(F.lit("N"))
