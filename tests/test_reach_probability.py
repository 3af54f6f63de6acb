"""Chances of reaching the sign-up targets, held against what happened and against simple answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotapace import jobs
from quotapace.functions.text import alias_values
from quotapace.operators.ingest import clean_sales
from quotapace.operators.targets import clean_targets
from quotapace.plans.forecast import target_reach_probability
from quotapace.sources.tables import Tables


def business_days(cycle):
    days = [cycle + dt.timedelta(days=n) for n in range(31)]
    return [d for d in days if d.weekday() < 6 and (d.month == cycle.month or d.day < 25)]


@pytest.mark.parametrize("folder, cycle", [
    ("sf0.01", dt.date(2025, 12, 25)), ("sf0.01", dt.date(2025, 8, 25)), ("odd", dt.date(2025, 12, 25)),
    ("sf0.001", dt.date(2025, 12, 25))])
def test_chances_beat_simple_answers(spark, data_root, folder, cycle):
    data_dir = f"{data_root}/{folder}"
    rows = {(r.city, r.channel): r for r in jobs.target_reach_probability(spark, data_dir, cycle).collect()}
    t = Tables(spark, data_dir)
    goals = {}
    for r in clean_targets(t.signup_targets).collect():
        goals[r.city, r.channel] = goals.get((r.city, r.channel), 0.0) + r.target
    days = business_days(cycle)
    sold, final = {}, {}
    for r in (clean_sales(t.signups).where(F.col("cycle_start") == F.lit(cycle)).withColumn("channel", alias_values("channel"))
              .select("row_id", "city", "channel", "event_ts", "loaded_at").distinct().collect()):
        key = r.city, r.channel
        final[key] = final.get(key, 0) + 1
        sold[key] = sold.get(key, 0) + (max(r.event_ts.date(), r.loaded_at.date()) <= days[9])
    assert {k: (r.target, r.sold, r.reached) for k, r in rows.items()} == {
        k: (goal, sold.get(k, 0), final.get(k, 0) >= goal) for k, goal in goals.items() if goal > 0}

    share = sum(r.reached for r in rows.values()) / len(rows)

    def error(answer):
        return sum((answer(r) - r.reached) ** 2 for r in rows.values()) / len(rows)

    assert all(0 <= r.probability <= 1 and (r.sold < r.target or r.probability == 1) for r in rows.values())
    assert error(lambda r: r.probability) <= min(
        error(lambda r: share), error(lambda r: r.sold / 10 * len(days) >= r.target))


def test_later_loads_change_no_chance(spark, odd):
    t, cycle = Tables(spark, odd), dt.date(2025, 9, 25)
    facts, targets = clean_sales(t.signups).dropDuplicates(["row_id"]), clean_targets(t.signup_targets)
    known = facts.where(F.to_date("loaded_at") <= F.lit(business_days(cycle)[9]))

    def chances(signups):
        return {(r.city, r.channel): r.probability for r in target_reach_probability(signups, targets, cycle).collect()}

    assert chances(facts) == chances(known)


def test_first_cycle_and_empty_tables(spark, sf0001):
    """Without earlier cycles the run rate decides; without facts nothing is sold."""
    t, cycle = Tables(spark, sf0001), dt.date(2025, 1, 25)
    facts, targets = clean_sales(t.signups).dropDuplicates(["row_id"]), clean_targets(t.signup_targets)
    first = target_reach_probability(facts, targets, cycle).collect()
    n = len(business_days(cycle))
    assert first and all(r.probability == float(r.sold >= r.target or r.sold / 10 * n >= r.target) for r in first)
    none = target_reach_probability(facts.limit(0), targets, cycle).collect()
    assert len(none) == len(first) and {(r.sold, r.probability, r.reached) for r in none} == {(0, 0.0, False)}
    assert target_reach_probability(facts, targets.limit(0), cycle).collect() == []
