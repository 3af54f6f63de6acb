"""Forecast a city's final sign-ups for a cycle from its first ten business days.

Features are built per (city, cycle) with one aggregate over the clean
facts; everything after that works on that small table:

* ``run_rate``: first-ten count / 10 * business days of the cycle;
* ``previous``: the city's final count in the cycle before.

Models are fitted by least squares from a handful of sums computed in one
Spark aggregate (normal equations solved on the driver: a 3x3 system). The
model used for the test cycle is chosen by its mean absolute error on the
last training cycle, with the plain run rate as one of the candidates.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotapace.functions.dates import cycle_end, date_range, is_sunday, py_add_months
from quotapace.functions.text import alias_values
from quotapace.session import stored

#: Cycle forecast by default.
DEFAULT_TEST_CYCLE = dt.date(2025, 12, 25)
#: Business days of a cycle observed before forecasting.
OBSERVED_DAYS = 10
#: A key's past cycles weigh as much as this many sales of the current one.
HISTORY_WEIGHT = 30.0
#: Deviations from the expected sales are counted in steps of this many standard deviations, up to ten either way.
DEVIATION_STEP = 0.05


def cycle_features(signups: DataFrame) -> DataFrame:
    """Per (city, cycle): final count, first-ten-business-day count, business days, run rate, previous."""
    working = F.filter(date_range("cycle_start", cycle_end("cycle_start")), lambda d: ~is_sunday(d))
    day = F.to_date("event_ts")
    tenth = F.element_at(working, OBSERVED_DAYS)
    per = (signups.where(F.col("cycle_start").isNotNull())
           .groupBy("city", "cycle_start")
           .agg(F.count(F.lit(1)).alias("actual"),
                F.count_if((day <= tenth) & ~is_sunday(day)).alias("first_ten")))
    per = per.withColumn("bdays", F.size(working)).withColumn(
        "run_rate", F.col("first_ten") / F.lit(float(OBSERVED_DAYS)) * F.col("bdays"))
    prev = per.select("city", F.add_months("cycle_start", 1).alias("cycle_start"),
                      F.col("actual").alias("previous"))
    return per.join(prev, ["city", "cycle_start"], "left")


def _design(df: DataFrame):
    """Feature columns of the linear model: run rate, previous (run rate if none), 1."""
    prev = F.coalesce(F.col("previous").cast("double"), F.col("run_rate"))
    return [F.col("run_rate"), prev, F.lit(1.0)]


def fit_linear(train: DataFrame) -> np.ndarray:
    """Least-squares coefficients from the sums X'X and X'y (one aggregate, nine numbers)."""
    x = _design(train)
    y = F.col("actual").cast("double")
    sums = [F.sum(a * b) for i, a in enumerate(x) for b in x[i:]] + [F.sum(a * y) for a in x]
    row = train.agg(*sums).first()
    vals = [0.0 if v is None else float(v) for v in row]
    xtx = np.zeros((3, 3))
    k = 0
    for i in range(3):
        for j in range(i, 3):
            xtx[i, j] = xtx[j, i] = vals[k]
            k += 1
    xty = np.array(vals[k:k + 3])
    coef, *_ = np.linalg.lstsq(xtx + 1e-9 * np.eye(3), xty, rcond=None)
    return coef


def _predict(df: DataFrame, coef: np.ndarray | None):
    if coef is None:
        return F.col("run_rate")
    x = _design(df)
    pred = x[0] * float(coef[0]) + x[1] * float(coef[1]) + x[2] * float(coef[2])
    return F.greatest(pred, F.lit(0.0))


def _mae(df: DataFrame, pred) -> float | None:
    v = df.agg(F.avg(F.abs(pred - F.col("actual")))).first()[0]
    return None if v is None else float(v)


def forecast_cycle_end(signups: DataFrame, test_cycle: dt.date = DEFAULT_TEST_CYCLE) -> DataFrame:
    """Forecast, run rate and actual final count of every city with sign-ups in ``test_cycle``."""
    feats = stored(cycle_features(signups))
    train = feats.where(F.col("cycle_start") < F.lit(test_cycle))
    valid_cycle = py_add_months(test_cycle, -1)
    early = train.where(F.col("cycle_start") < F.lit(valid_cycle))
    valid = train.where(F.col("cycle_start") == F.lit(valid_cycle))
    coef = None
    if early.limit(1).count() and valid.limit(1).count():
        candidate = fit_linear(early)
        mae_model = _mae(valid, _predict(valid, candidate))
        mae_rate = _mae(valid, _predict(valid, None))
        if mae_model is not None and mae_rate is not None and mae_model <= mae_rate:
            coef = fit_linear(train)
    test = feats.where(F.col("cycle_start") == F.lit(test_cycle))
    return test.select("city", _predict(test, coef).alias("forecast"),
                       F.col("run_rate").cast("double").alias("run_rate"),
                       F.col("actual").cast("long").alias("actual"))


def _tenth_business_day(start):
    """The tenth date from ``start`` that is no Sunday: there are two Sundays up to it from a Thursday on, else one."""
    return F.date_add(start, F.when(F.weekday(start) >= 3, 11).otherwise(10))


def target_reach_probability(signups: DataFrame, targets: DataFrame, cycle: dt.date = DEFAULT_TEST_CYCLE) -> DataFrame:
    """How likely each city and channel is, on the tenth business day of ``cycle``, to reach its target by the end.

    The sales still to come are expected from the key's own past cycles and its
    first ten days (a Gamma-Poisson estimate). How far past cycles ended from
    what was expected of them gives the chance of the sales still needed. Only
    rows loaded by the tenth business day count, but for ``reached``. With fewer
    than two earlier cycles to learn from, the plain run rate answers yes or no.
    """
    key = ["city", "channel"]
    test = F.lit(cycle)
    loaded = F.to_date("loaded_at")
    counts = stored(
        signups.where(F.col("cycle_start") <= test).withColumn("channel", alias_values("channel"))
        .groupBy(*key, "cycle_start")
        .agg(F.count_if(F.greatest(F.to_date("event_ts"), loaded) <= _tenth_business_day("cycle_start")).alias("sold"),
             F.count_if(loaded <= _tenth_business_day(test)).alias("known"), F.count("*").alias("final")))

    goals = targets.groupBy(*key).agg(F.sum("target").alias("target")).where("target > 0")
    is_past = F.col("cycle_start") < test
    past_cycles = counts.where(is_past & (F.col("known") > 0)).agg(F.collect_set("cycle_start").alias("_past"))
    own = F.when(is_past, 1).otherwise(0)
    others = F.size("_past") - own
    total = F.sum(own * F.col("known")).over(Window.partitionBy(*key))
    # One row per key and cycle, of which there are twelve a year.
    grid = (goals.crossJoin(F.broadcast(past_cycles))
            .withColumn("cycle_start", F.explode(F.array_append("_past", test)))
            .join(counts, [*key, "cycle_start"], "left").na.fill(0, ["sold", "known", "final"])
            .withColumn("usual", F.when(others > 0, (total - own * F.col("known")) / others)))

    early_share = F.try_divide(F.sum("sold"), F.sum("known"))
    share = grid.where(is_past).agg(F.least(F.greatest(early_share, F.lit(0.01)), F.lit(0.99)).alias("_share"))
    to_come = ((1 - F.col("_share")) * (HISTORY_WEIGHT + F.col("sold"))
               / (HISTORY_WEIGHT / F.greatest("usual", F.lit(0.1)) + F.col("_share")))
    rows = grid.crossJoin(F.broadcast(share)).withColumn("_to_come", to_come)

    def step(final: str):
        deviation = (F.col(final) - F.col("sold") - F.col("_to_come")) / F.sqrt("_to_come")
        return F.floor(F.least(F.greatest(deviation, F.lit(-10.0)), F.lit(10.0)) / DEVIATION_STEP)

    seen = (rows.where(is_past & F.col("usual").isNotNull()).groupBy(step("known").alias("step")).agg(F.count("*").alias("n"))
            .agg(F.collect_list(F.struct("step", "n")).alias("_seen")))

    def times(steps):
        return F.aggregate(steps, F.lit(0).cast("long"), lambda n, s: n + s["n"])

    n_days = F.size(F.filter(date_range(test, cycle_end(test)), lambda d: ~is_sunday(d)))
    run_rate = F.col("sold") / OBSERVED_DAYS * n_days
    chance = times(F.filter("_seen", lambda s: s["step"] >= F.col("_needed"))) / times(F.col("_seen"))
    return (rows.where(~is_past).withColumn("_needed", step("target")).crossJoin(F.broadcast(seen))
            .select(*key, "target", "sold",
                    F.when(F.col("sold") >= F.col("target"), 1.0)
                    .when(F.size("_seen") == 0, (run_rate >= F.col("target")).cast("double"))
                    .otherwise(chance).alias("probability"),
                    (F.col("final") >= F.col("target")).alias("reached")))
