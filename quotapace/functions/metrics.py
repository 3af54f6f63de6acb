"""Pacing metrics and alert bands.

ANSI mode is on, so every division is guarded: report rows read a zero
denominator as 1, totals give 0 for a non-positive denominator, and zero
elapsed business days give a null projection instead of infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Goal bands: red under 80 %, yellow from 80 % to under 100 %.
GOAL_RED_BELOW = 80.0
GOAL_YELLOW_BELOW = 100.0
#: Ceiling bands (higher is worse): red above 119.99 %, yellow from 100 %.
LIMIT_RED_ABOVE = 119.99
LIMIT_YELLOW_FROM = 100.0
#: Fixed per-seller goals of the seller reports.
SIGNUP_SELLER_TARGET = 25.0
ACTIVATION_SELLER_TARGET = 22.0
#: Day counts used when no calendar has been saved.
FALLBACK_ELAPSED_DAYS = 1
FALLBACK_TOTAL_DAYS = 2


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def num(x) -> Column:
    """A missing value read as 0 (as a double)."""
    return F.coalesce(_col(x).cast("double"), F.lit(0.0))


def nz(x) -> Column:
    """A zero denominator read as 1."""
    c = _col(x).cast("double")
    return F.when(c == 0, F.lit(1.0)).otherwise(c)


def ratio_or_zero(num_, den) -> Column:
    """num / den when den is positive, else 0 (totals lines)."""
    d = _col(den).cast("double")
    return F.when(d > 0, _col(num_).cast("double") / d).otherwise(F.lit(0.0))


def projection(actual, elapsed, total) -> Column:
    """Linear run rate to the end of the cycle; null when no business day has elapsed."""
    e = _col(elapsed).cast("double")
    return F.when(e > 0, _col(actual).cast("double") / e * _col(total).cast("double"))


def projected_total(actual, elapsed, total) -> Column:
    """Projection of a total, truncated toward zero.

    It multiplies before it divides, so a whole result isn't lost to rounding.
    """
    e = _col(elapsed).cast("double")
    return F.when(e > 0, _col(actual).cast("double") * _col(total).cast("double") / e).cast("long")


def attainment_pct(proj, target) -> Column:
    """Projected share of the target in percent, a zero target read as 1."""
    return _col(proj) / nz(target) * 100.0


def avg_ticket(revenue, actual) -> Column:
    return _col(revenue).cast("double") / nz(actual)


def productivity(actual, sellers) -> Column:
    return _col(actual).cast("double") / nz(sellers)


def goal_alert(pct) -> Column:
    """'red' under 80, 'yellow' under 100, else 'none' (null reads as 'none')."""
    p = _col(pct)
    return (F.when(p < GOAL_RED_BELOW, F.lit("red"))
            .when(p < GOAL_YELLOW_BELOW, F.lit("yellow"))
            .otherwise(F.lit("none")))


def limit_alert(pct) -> Column:
    """'red' above 119.99, 'yellow' from 100, else 'none' (null reads as 'none')."""
    p = _col(pct)
    return (F.when(p > LIMIT_RED_ABOVE, F.lit("red"))
            .when(p >= LIMIT_YELLOW_FROM, F.lit("yellow"))
            .otherwise(F.lit("none")))


def truncate_to_long(x) -> Column:
    """Truncate toward zero (a double cast to BIGINT truncates in Spark)."""
    return _col(x).cast("long")
