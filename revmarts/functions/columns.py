"""Scalar column functions: every one is a native Spark expression.

Nothing here calls Python per row; the functions only build ``Column``
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revmarts.schemas import LOST_STAGE, MONEY, WON_STAGE

# Space characters stripped from both ends of an email: U+0020, U+00A0,
# U+1680, U+2000 to U+200A, U+202F, U+205F and U+3000. Tabs are kept.
SPACE_CHARS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Floor used for missing activity dates when taking the latest activity.
ACTIVITY_FLOOR = "1900-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_key(c: Column | str) -> Column:
    """Customer identity: outer space characters removed, then lower-cased."""
    return F.lower(F.btrim(_col(c), F.lit(SPACE_CHARS)))


def payment_email_key(c: Column | str) -> Column:
    """Email key of the billing feed, where the text ``null`` means missing."""
    return F.nullif(email_key(c), F.lit("null"))


def surrogate_key(c: Column | str) -> Column:
    """Lower-case hex MD5 of the email's UTF-8 bytes."""
    return F.md5(_col(c))


def cast_money(c: Column | str) -> Column:
    """Money rounded half away from zero to cents; raises on overflow (ANSI)."""
    return _col(c).cast(MONEY)


def currency_code(c: Column | str) -> Column:
    """Currency as sent, trimmed of spaces and upper-cased."""
    return F.upper(F.trim(_col(c)))


def owner_key(c: Column | str) -> Column:
    """Sales rep key: outer spaces removed, lower-cased."""
    return F.lower(F.trim(_col(c)))


def deal_outcome(stage: Column | str) -> Column:
    """``won`` / ``lost`` for the exact closed stages, ``open`` for anything else."""
    s = _col(stage)
    return F.when(s == WON_STAGE, "won").when(s == LOST_STAGE, "lost").otherwise("open")


def zero_fill(c: Column | str) -> Column:
    """A missing count or total becomes 0."""
    return F.coalesce(_col(c), F.lit(0))


def latest_activity(*cols: Column | str) -> Column:
    """Greatest of dates and timestamps; a date reads as midnight, NULL as 1900-01-01."""
    floor = F.lit(ACTIVITY_FLOOR).cast("timestamp_ntz")  # zone-free literal
    return F.greatest(*[F.coalesce(_col(c).cast("timestamp_ntz"), floor) for c in cols])


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days ``end - start`` (dates of the two values), as bigint."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date")).cast("long")


def month_start(c: Column | str) -> Column:
    """First day of the value's calendar month, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def quarter_start(c: Column | str) -> Column:
    """First day of the value's calendar quarter, as a date."""
    return F.trunc(_col(c).cast("date"), "quarter")
