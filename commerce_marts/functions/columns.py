"""Column expressions shared by the cleaning rules, marts and reports.

Every helper returns a ``Column`` built from built-in Spark functions, so the
expressions stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses that mark an order as cancelled (exact, case-sensitive text).
CANCELLED_STATUSES = ("canceled", "unavailable")
# The status that marks a delivered order (exact, case-sensitive text).
DELIVERED_STATUS = "delivered"

# Raw times are text in this exact shape; anything else is not a valid time.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# A new word starts after any character that is not a Unicode letter or digit.
WORD_START_SPLIT = r"(?<=[^\p{L}\p{N}])"

# Money columns carry two decimals; sums are taken over integer cents so that
# results do not depend on how rows are split over partitions.
MONEY_SCALE = 2


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` to ``timestamp_ntz``; anything else to NULL.

    The shape check rejects padded or partial text; the cast then rejects
    impossible calendar values such as February 30 or an all-zero date.
    """
    c = col(c)
    return F.when(c.rlike(TIME_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def is_valid_time(c: str | Column) -> Column:
    """True when the text is a real calendar time in the raw shape; never NULL."""
    return F.coalesce(parse_time(c).isNotNull(), F.lit(False))


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs stay."""
    return F.trim(col(c))


def title_case(c: str | Column) -> Column:
    """Upper-case each word's first letter and lower-case the rest.

    Spark's ``initcap`` starts words only after a space; splitting after every
    character that is not a letter or digit makes 'embu-guacu' give
    'Embu-Guacu' and "d'oeste" give "D'Oeste".
    """
    pieces = F.split(col(c), WORD_START_SPLIT, -1)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def clean_city(c: str | Column) -> Column:
    return title_case(trim_spaces(c))


def clean_state(c: str | Column) -> Column:
    return F.upper(trim_spaces(c))


def non_negative(c: str | Column) -> Column:
    """NULL or negative amounts become 0; the row stays."""
    c = col(c)
    return F.when(c.isNull() | (c < 0), F.lit(0.0)).otherwise(c)


def clamp(c: str | Column, lo: int, hi: int) -> Column:
    """Clamp into ``lo..hi``; NULL stays NULL."""
    c = col(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c).cast(
        "bigint"
    )


def clamp_score(c: str | Column) -> Column:
    return clamp(c, 1, 5)


def is_cancelled(status: str | Column, cancelled: Iterable[str] = CANCELLED_STATUSES) -> Column:
    """True exactly for the listed statuses; NULL gives False."""
    return F.coalesce(col(status).isin(*cancelled), F.lit(False))


def is_not_cancelled(status: str | Column, cancelled: Iterable[str] = CANCELLED_STATUSES) -> Column:
    """Negation of ``is_cancelled`` (NULL counts as not cancelled), written so the
    Parquet reader can evaluate it as a pushed filter."""
    c = col(status)
    return c.isNull() | ~c.isin(*cancelled)


def is_delivered(status: str | Column, delivered: str = DELIVERED_STATUS) -> Column:
    return F.coalesce(col(status) == delivered, F.lit(False))


def is_valid_status(status: str | Column, cancelled: Iterable[str] = CANCELLED_STATUSES) -> Column:
    """SQL ``status NOT IN (...)``: a NULL status is not valid."""
    c = col(status)
    return c.isNotNull() & ~c.isin(*cancelled)


def cents(c: str | Column, scale: int = MONEY_SCALE) -> Column:
    """Money as an exact integer number of its smallest unit (NULL stays NULL)."""
    return F.round(col(c) * (10**scale)).cast("bigint")


def from_cents(c: str | Column, scale: int = MONEY_SCALE) -> Column:
    return col(c).cast("double") / float(10**scale)


def money_sum(c: str | Column, scale: int = MONEY_SCALE) -> Column:
    """Exact sum of a money column, as double; NULL when all inputs are NULL."""
    return from_cents(F.sum(cents(c, scale)), scale)


def half_up_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` of integers rounded to an integer, ties away from zero."""
    n, d = col(num), col(den)
    q = F.call_function("div", F.abs(n) * 2 + d, d * 2).cast("bigint")
    return F.when(d > 0, F.when(n < 0, -q).otherwise(q))


def mean_money_half_up(sum_cents: str | Column, n: str | Column, scale: int = MONEY_SCALE) -> Column:
    """Mean of money values rounded to whole cents, ties away from zero."""
    return from_cents(half_up_div(sum_cents, n), scale)


def round_half_up(c: str | Column, digits: int = 2) -> Column:
    """Decimal rounding, ties away from zero (SQL ``ROUND``)."""
    return F.round(col(c), digits)


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round the scaled double to the nearest integer, ties to even."""
    k = float(10**digits)
    return F.rint(col(c) * k) / k


def safe_ratio(num: str | Column, den: str | Column, default: float | None = 0.0) -> Column:
    """``num / den`` as double, ``default`` when the denominator is not positive."""
    n, d = col(num), col(den)
    fallback = F.lit(default).cast("double")
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(fallback)


def _second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Signed whole seconds from ``start`` to ``end`` (``timestamp_ntz``); NULL if either is NULL.

    Built from calendar days and seconds of day, so the result never depends
    on the session time zone or its daylight-saving shifts.
    """
    a, b = col(start), col(end)
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("bigint")
    return days * 86400 + (_second_of_day(b) - _second_of_day(a)).cast("bigint")


def hours_between(start: str | Column, end: str | Column) -> Column:
    return seconds_between(start, end) / 3600.0


def days_between(start: str | Column, end: str | Column) -> Column:
    """Signed fractional days (seconds / 86400)."""
    return seconds_between(start, end) / 86400.0


def calendar_days_between(start: str | Column, end: str | Column) -> Column:
    """Midnights crossed from ``start`` to ``end`` (23:59 to 00:01 is 1)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start))).cast("bigint")


def month_of(text_time: str | Column) -> Column:
    """'yyyy-MM' taken from raw time text."""
    return F.substring(col(text_time), 1, 7)
