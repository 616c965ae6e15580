"""Cell-level cleaning of export text: missing tokens, trimmed keys, integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text a scanner export writes for a missing value (compared after trimming).
MISSING_TOKENS = ("", "N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "None")

# Cells a CSV reader treats as missing, compared exactly (the pandas defaults).
CSV_NULL_TOKENS = (
    "", "N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#NA",
)

DIGITS = r"^[0-9]+$"
IPV4 = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the cell is null or, trimmed of spaces, a missing token."""
    c = col_(c)
    return c.isNull() | F.trim(c).isin(*MISSING_TOKENS)


def present(c: str | Column) -> Column:
    """The cell unchanged, or null when it is missing."""
    c = col_(c)
    return F.when(~is_missing(c), c)


def trimmed_present(c: str | Column) -> Column:
    """The trimmed cell, or null when it is missing."""
    c = col_(c)
    return F.when(~is_missing(c), F.trim(c))


def host_key(c: str | Column) -> Column:
    """Trimmed address; null when empty or null (such rows have no host)."""
    t = F.trim(col_(c))
    return F.when(t != "", t)


def blank_host_key(c: str | Column) -> Column:
    """Trimmed address where a missing address is the single host ''."""
    return F.coalesce(F.trim(col_(c)), F.lit(""))


def digits_bigint(c: str | Column) -> Column:
    """Trimmed text of digits as bigint; null for anything else."""
    t = F.trim(col_(c))
    return F.when(t.rlike(DIGITS), t.try_cast("bigint"))


def digits_int(c: str | Column) -> Column:
    """Trimmed text of digits as int; null for anything else."""
    t = F.trim(col_(c))
    return F.when(t.rlike(DIGITS), t.try_cast("int"))


def severity_level(c: str | Column, top: int = 5) -> Column:
    """Trimmed severity text as int when it is 1..top, else null."""
    v = digits_int(c)
    return F.when((v >= 1) & (v <= top), v)


def empty_if_null(c: str | Column) -> Column:
    return F.coalesce(col_(c), F.lit(""))


def is_ipv4(c: str | Column) -> Column:
    """Four dot-separated numbers 0-255 (the cell as given, not trimmed)."""
    c = col_(c)
    parts = F.split(c, r"\.")
    in_range = F.forall(parts, lambda p: p.try_cast("int") <= 255)
    return F.coalesce(c.rlike(IPV4) & in_range, F.lit(False))


def short_host_name(c: str | Column) -> Column:
    """Text before the first '.', trimmed and lower-cased; null when empty."""
    s = F.lower(F.trim(F.substring_index(col_(c), ".", 1)))
    return F.when(s != "", s)
