"""Scalar column functions.  All are built-in Spark expressions, so they stay inside
whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "leading_int",
    "parse_grouped_int",
    "is_grouped_int",
    "strict_date",
    "rounded_rate",
    "ratio",
    "scaled_rate",
    "week_ending",
    "pct_change",
    "required",
]


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_int(c: Column | str) -> Column:
    """Leading run of digits of a trimmed label as a long: ``"02 North"`` gives 2.

    Null when the label does not start with a digit.
    """
    digits = F.regexp_extract(F.trim(_c(c)), r"^(\d+)", 1)
    return F.when(digits != "", digits.try_cast("long"))


def is_grouped_int(c: Column | str, sep: str = ".") -> Column:
    """True when the text, with every ``sep`` removed, is a non-empty run of digits."""
    stripped = F.replace(_c(c), F.lit(sep), F.lit(""))
    return F.coalesce(stripped.rlike(r"^[0-9]+$"), F.lit(False))


def parse_grouped_int(c: Column | str, sep: str = ".") -> Column:
    """Integer written with thousands separators: ``"1.234.567"`` gives 1234567.

    Null for text that is not digits once the separators are gone (``n/a``, ``..``, empty).
    """
    stripped = F.replace(_c(c), F.lit(sep), F.lit(""))
    return F.when(is_grouped_int(c, sep), stripped.try_cast("long"))


def required(value: Column, message: Column | str) -> Column:
    """``value``, or fail the job with ``message`` where it is null.

    The check sits inside the value itself, so no optimizer rule can prune it away while
    the value is used.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return F.coalesce(value, F.raise_error(msg))


def strict_date(c: Column | str, fmt: str, what: str = "date") -> Column:
    """Parse ``c`` with ``fmt``; an unparseable non-null value fails the job.

    Unpadded or impossible dates (``2020-3-1``, ``2020-02-30``) are rejected whatever the
    session's ANSI setting.
    """
    raw = _c(c)
    parsed = F.try_to_date(raw, fmt)
    return F.when(raw.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(
            parsed,
            F.raise_error(F.concat(F.lit(f"invalid {what} (expected {fmt}): "), raw)),
        )
    )


def rounded_rate(n: Column | str, population: Column | str, per: int = 100000) -> Column:
    """``n / population * per`` in doubles, rounded half to even, as a long.

    Dividing first matters: 7 cases in 200,000 give 3, where scaling first gives 4.
    Null when the population is 0 or null.
    """
    pop = _c(population)
    value = F.rint(_c(n).cast("double") / pop.cast("double") * F.lit(per))
    return F.when(pop != 0, value.cast("long"))


def ratio(n: Column | str, population: Column | str) -> Column:
    """``n / population`` in doubles; null for a zero population."""
    pop = _c(population)
    return F.when(pop != 0, _c(n).cast("double") / pop.cast("double"))


def scaled_rate(n: Column | str, population: Column | str, per: int = 100000) -> Column:
    """``n * per / population``: scales the integer first, then divides, not rounded."""
    pop = _c(population)
    return F.when(pop != 0, (_c(n) * F.lit(per)).cast("double") / pop.cast("double"))


def week_ending(d: Column | str) -> Column:
    """The Sunday that ends the Monday-to-Sunday week of ``d`` (``d`` itself on a Sunday)."""
    return F.next_day(F.date_sub(_c(d), 1), "Sun")


def pct_change(current: Column | str, previous: Column | str) -> Column:
    """``(current / previous - 1) * 100`` with the panel's rules for zero denominators.

    0 when there is no previous value and when both are 0; signed infinity, following
    ``current``, when only the previous value is 0.
    """
    cur = _c(current).cast("double")
    prev = _c(previous).cast("double")
    return (
        F.when(prev.isNull(), F.lit(0.0))
        .when((prev == 0) & (cur == 0), F.lit(0.0))
        .when((prev == 0) & (cur > 0), F.lit(float("inf")))
        .when(prev == 0, F.lit(float("-inf")))
        .otherwise((cur / prev - F.lit(1.0)) * F.lit(100.0))
    )
