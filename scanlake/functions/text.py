"""Text renderings used by the ledger, the lookups and the exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanlake.functions.cells import col_

LABEL_WIDTH = 30


def hhmmss_digits(seconds: str | Column) -> Column:
    """Elapsed seconds as 'HHMMSS' digits, hours wrapping at 24."""
    s = col_(seconds)
    return F.format_string("%02d%02d%02d", F.pmod(F.floor(s / 3600), F.lit(24)),
                           F.pmod(F.floor(s / 60), F.lit(60)), F.pmod(s, F.lit(60)))


def clock_text(seconds: str | Column) -> Column:
    """Elapsed seconds as 'HH:MM:SS', hours wrapping at 24."""
    s = col_(seconds)
    return F.format_string("%02d:%02d:%02d", F.pmod(F.floor(s / 3600), F.lit(24)),
                           F.pmod(F.floor(s / 60), F.lit(60)), F.pmod(s, F.lit(60)))


def hhmmss_to_seconds(digits: str | Column) -> Column:
    """The ledger's HHMMSS number (13412 = 1 h 34 min 12 s) as seconds."""
    t = col_(digits)
    return F.floor(t / 10000) * 3600 + F.pmod(F.floor(t / 100), F.lit(100)) * 60 + F.pmod(t, F.lit(100))


def hhmmss_to_clock(digits: str | Column) -> Column:
    """The ledger's HHMMSS number as 'HH:MM:SS'; hours above 99 in full."""
    t = col_(digits)
    return F.format_string("%02d:%02d:%02d", F.floor(t / 10000),
                           F.pmod(F.floor(t / 100), F.lit(100)), F.pmod(t, F.lit(100)))


def seconds_to_hhmmss_number(seconds: str | Column) -> Column:
    """Elapsed seconds as the ledger's HHMMSS number."""
    return hhmmss_digits(seconds).cast("bigint")


def pad_label(c: str | Column, width: int = LABEL_WIDTH) -> Column:
    """Right-align text to ``width`` code points; longer text is unchanged."""
    s = F.coalesce(col_(c), F.lit(""))
    return F.when(F.char_length(s) >= width, s).otherwise(F.lpad(s, width, " "))


def nan_text(c: str | Column) -> Column:
    """Value as text, with null written 'nan' as the host store expects."""
    return F.coalesce(col_(c).cast("string"), F.lit("nan"))


def piece_file_name(template: str, piece: str | Column) -> Column:
    """The name template with '%s' replaced by the piece number."""
    return F.replace(F.lit(template), F.lit("%s"), col_(piece).cast("string"))


def join_path(folder: str | Column, name: Column) -> Column:
    """Folder and name joined with exactly one '/'."""
    return F.concat(F.regexp_replace(col_(folder), "/+$", ""), F.lit("/"),
                    F.regexp_replace(name, "^/+", ""))


def csv_field(c: Column) -> Column:
    """One CSV field: quoted (quotes doubled) only when it holds a comma,
    quote or line break; null becomes empty."""
    v = F.coalesce(c, F.lit(""))
    needs = v.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)


def csv_record(fields: Column) -> Column:
    """An array of fields encoded as one CSV record (no line end)."""
    return F.array_join(F.transform(fields, csv_field), ",")
