"""Parsing of the export's date text into wall-clock timestamps.

Export dates carry no zone. They are parsed by explicit patterns into
``timestamp_ntz`` so the result never depends on the session time zone, and
invalid calendar values (30 February) give null instead of rolling over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanlake.functions.cells import col_, is_missing

# Date formats of the QID export, in the order they are tried.
QID_DATE_FORMATS = ("MM/dd/yyyy HH:mm:ss", "yyyy-MM-ddTHH:mm:ssZ", "yyyy-MM-dd")
# Date format of the R7 export.
R7_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

_US = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_ISO_Z = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})Z$"
_DAY = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_MILLIS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{3})$"


def _make(y, mo, d, h, mi, s) -> Column:
    return F.call_function("try_make_timestamp_ntz", y, mo, d, h, mi, s)


def _grp(t: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(t, pattern, i).cast("int")


def parse_qid_date(c: str | Column) -> Column:
    """Parse a QID export date; null when missing or in no known format."""
    c = col_(c)
    t = F.trim(c)
    us = F.when(t.rlike(_US), _make(_grp(t, _US, 3), _grp(t, _US, 1), _grp(t, _US, 2),
                                    _grp(t, _US, 4), _grp(t, _US, 5), _grp(t, _US, 6)))
    iso = F.when(t.rlike(_ISO_Z), _make(*[_grp(t, _ISO_Z, i) for i in range(1, 7)]))
    day = F.when(t.rlike(_DAY), _make(_grp(t, _DAY, 1), _grp(t, _DAY, 2), _grp(t, _DAY, 3),
                                      F.lit(0), F.lit(0), F.lit(0)))
    return F.when(~is_missing(c), F.coalesce(us, iso, day))


def parse_r7_date(c: str | Column) -> Column:
    """Parse an R7 export date 'yyyy-MM-dd HH:mm:ss.SSS'; null otherwise."""
    c = col_(c)
    t = F.trim(c)
    secs = (F.regexp_extract(t, _MILLIS, 6).cast("int")
            + F.regexp_extract(t, _MILLIS, 7).cast("int") / F.lit(1000)).cast("decimal(8,6)")
    made = _make(*[_grp(t, _MILLIS, i) for i in range(1, 6)], secs)
    return F.when(~is_missing(c) & t.rlike(_MILLIS), made)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` (wall-clock timestamps), as double."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(1e6)
