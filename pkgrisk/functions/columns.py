"""Scalar Column expressions: names, versions, dates and rounding.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..tables import as_date

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_name(c) -> Column:
    """Package name without surrounding white space; case is kept."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean_state(c) -> Column:
    """Issue state trimmed and lower-cased (``' CLOSED'`` -> ``'closed'``)."""
    return F.lower(clean_name(c))


def version_key(c) -> Column:
    """Sortable key of a version string.

    ``1.10-2`` becomes ``[1, 10, 2]``. Arrays compare part by part as integers
    and a missing part ranks lowest, so ``1.0 < 1.0.0 < 1.10``. A null version
    gives a null key.
    """
    parts = F.split(_col(c), r"[.\-]")
    return F.transform(parts, lambda p: p.try_cast("bigint"))


def version_greater(new, old) -> Column:
    """``new > old`` by version key; null unless both are non-null."""
    n, o = _col(new), _col(old)
    return F.when(n.isNotNull() & o.isNotNull(), version_key(n) > version_key(o))


def utc_date(ts) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def dated_by(ts, day) -> Column:
    """Whether a timestamp lies on or before a UTC day; a plain comparison, so it reaches the scan."""
    after = as_date(day) + _dt.timedelta(days=1)
    return _col(ts) < F.lit(_dt.datetime(after.year, after.month, after.day, tzinfo=_dt.timezone.utc))


def date_lit(value) -> Column:
    """A date literal from a date or ISO string; a Column stays as it is."""
    return value if isinstance(value, Column) else F.lit(as_date(value))


def round_half_up(x, digits: int = 6) -> Column:
    """Round half up to ``digits`` decimals on doubles: ``floor(x*10^d + 0.5) / 10^d``."""
    scale = float(10**digits)
    return F.floor(_col(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
