"""Runnable jobs: one function per named job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``. Jobs
return lazy DataFrames; those that must persist something (ingest, merges,
saved calendars, streams, exports) write below the session's shared
checkpoint folder (see ``quotapace.session``) and return what they stored.
Keyword arguments expose the report parameters; the defaults reproduce the
reports as they read on 2025-06-10.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotapace.functions.metrics import ACTIVATION_SELLER_TARGET, SIGNUP_SELLER_TARGET
from quotapace.functions.text import clean_channel, clean_key
from quotapace.operators import calendars as cal
from quotapace.operators.facets import facets, facets_union
from quotapace.operators.ingest import (
    clean_cancellations,
    clean_sales,
    distinct_rows,
    ingest_facts,
)
from quotapace.operators.targets import clean_limits, clean_targets, limits_by_city
from quotapace.operators.targets import load_targets as _load_targets
from quotapace.plans import daily as daily_plans
from quotapace.plans import reports as R
from quotapace.operators import coverage as C
from quotapace.operators import periods as P
from quotapace.operators import quality as Q
from quotapace.operators.identity import seller_identities
from quotapace.operators.repair import repair_missing_keys as _repair
from quotapace.plans import activity as AC
from quotapace.plans import anomalies as A
from quotapace.plans import conversion as CV
from quotapace.plans import estimates as E
from quotapace.plans import forecast as FC
from quotapace.plans import formatting as FMT
from quotapace.plans import history as H
from quotapace.plans import pacing as PC
from quotapace.plans import pages as PG
from quotapace.plans import refresh as RF
from quotapace.plans import requests as RQ
from quotapace.plans.params import PAGES_AS_OF, ReportParams, ntz, period_predicate
from quotapace.plans.reconciliation import signup_totals_reconciliation as reconcile
from quotapace.session import stored, work_path
from quotapace.sources.schemas import CLEAN_SALES_COLUMNS
from quotapace.sources.tables import Tables

FACT_KINDS = ("signups", "activations", "cancellations")
DIMENSIONS = ["region", "coordinator", "channel"]
#: What the daily run writes, in this order.
DAILY_REPORTS = (
    "signups_by_city", "signups_by_city_totals", "signups_by_seller", "signups_by_seller_totals",
    "activations_by_city", "activations_by_city_totals", "activations_by_seller",
    "activations_by_seller_totals", "cancellations_by_city", "cancellations_totals",
    "daily_signups_by_channel", "signups_facets", "activations_facets", "cancellation_facets", "daily_facets")


def _params(params: ReportParams | None, **kw) -> ReportParams:
    return params if params is not None else ReportParams.of(**kw)


def clean_fact_rows(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Cleaned fact rows of one kind, repeats not yet removed."""
    raw = Tables(spark, data_dir).__getattr__(kind)
    return clean_cancellations(raw) if kind == "cancellations" else clean_sales(raw)


def table_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Where a job keeps a table made from ``data_dir``; each source folder has tables of its own."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return work_path(spark, source, *parts)


def _day_counts(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    return cal.report_day_counts(Tables(spark, data_dir).calendars, as_of)


# Ingest and sheets ---------------------------------------------------------

def _ingest(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    raw = Tables(spark, data_dir).__getattr__(kind)
    return ingest_facts(raw, kind, table_path(spark, data_dir, "clean", kind),
                        table_path(spark, data_dir, "quarantine", kind))


def ingest_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean sign-up table (partitioned by cycle) and its quarantine."""
    return _ingest(spark, data_dir, "signups")


def ingest_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean activation table (partitioned by cycle) and its quarantine."""
    return _ingest(spark, data_dir, "activations")


def ingest_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean cancellation table (partitioned by cycle) and its quarantine."""
    return _ingest(spark, data_dir, "cancellations")


def load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both target sheets as one clean table; return it."""
    t = Tables(spark, data_dir)
    path = table_path(spark, data_dir, "clean", "targets")
    _load_targets(t.signup_targets, t.activation_targets).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_cancel_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ceiling per cleaned city and the number of sheet rows behind it."""
    return limits_by_city(clean_limits(Tables(spark, data_dir).cancel_limits))


# Calendars -----------------------------------------------------------------

def calendar_summary(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Counts and day list of every saved calendar (at its save date unless ``as_of``)."""
    return cal.calendar_summary(Tables(spark, data_dir).calendars, as_of)


def calendar_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if calendar requests evaluated from their raw text."""
    return cal.calendar_preview(Tables(spark, data_dir).calendar_previews)


def save_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every calendar save as a version with its derived fields; return the stored table."""
    path = table_path(spark, data_dir, "calendars")
    return cal.save_calendars(Tables(spark, data_dir).calendars, path).select(
        *cal.CALENDAR_COLUMNS, "total_days", "elapsed_days", "remaining_days", "day_list")


def latest_calendar(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The calendar record reports use (highest id, optionally saved by ``as_of``)."""
    return cal.latest_calendar(Tables(spark, data_dir).calendars, as_of)


def holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday dates of every calendar with the strict-reading verdict."""
    return cal.holiday_dates(Tables(spark, data_dir).calendars)


def business_day_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per calendar and business day."""
    return cal.business_day_table(Tables(spark, data_dir).calendars)


def report_day_counts(spark: SparkSession, data_dir: str,
                      as_of: dt.date = ReportParams().as_of) -> DataFrame:
    """The elapsed and total business days reports use on ``as_of``."""
    return _day_counts(spark, data_dir, as_of)


# City and seller reports ---------------------------------------------------

def signups_by_city(spark: SparkSession, data_dir: str, params: ReportParams | None = None,
                    build=R.city_report, **kw) -> DataFrame:
    p = _params(params, **kw)
    t = Tables(spark, data_dir)
    return build(clean_sales(t.signups), clean_targets(t.signup_targets),
                 _day_counts(spark, data_dir, p.as_of), p)


def signups_by_city_totals(spark: SparkSession, data_dir: str, params: ReportParams | None = None,
                           **kw) -> DataFrame:
    p = _params(params, **kw)
    return R.city_totals(signups_by_city(spark, data_dir, p, R.city_rows),
                         _day_counts(spark, data_dir, p.as_of))


def activations_by_city(spark: SparkSession, data_dir: str, params: ReportParams | None = None,
                        build=R.city_report, **kw) -> DataFrame:
    p = _params(params, **kw)
    t = Tables(spark, data_dir)
    return build(clean_sales(t.activations), clean_targets(t.activation_targets),
                 _day_counts(spark, data_dir, p.as_of), p, count_volume=True)


def activations_by_city_totals(spark: SparkSession, data_dir: str,
                               params: ReportParams | None = None, **kw) -> DataFrame:
    p = _params(params, **kw)
    return R.city_totals(activations_by_city(spark, data_dir, p, R.city_rows),
                         _day_counts(spark, data_dir, p.as_of))


def signups_by_seller(spark: SparkSession, data_dir: str, params: ReportParams | None = None,
                      build=R.seller_report, **kw) -> DataFrame:
    p = _params(params, **kw)
    return build(clean_sales(Tables(spark, data_dir).signups),
                 _day_counts(spark, data_dir, p.as_of), p, target=SIGNUP_SELLER_TARGET)


def signups_by_seller_totals(spark: SparkSession, data_dir: str,
                             params: ReportParams | None = None, **kw) -> DataFrame:
    p = _params(params, **kw)
    return R.seller_totals(signups_by_seller(spark, data_dir, p, R.seller_rows),
                           _day_counts(spark, data_dir, p.as_of), SIGNUP_SELLER_TARGET)


def activations_by_seller(spark: SparkSession, data_dir: str, params: ReportParams | None = None,
                          build=R.seller_report, **kw) -> DataFrame:
    p = _params(params, **kw)
    return build(clean_sales(Tables(spark, data_dir).activations),
                 _day_counts(spark, data_dir, p.as_of), p, target=ACTIVATION_SELLER_TARGET)


def activations_by_seller_totals(spark: SparkSession, data_dir: str,
                                 params: ReportParams | None = None, **kw) -> DataFrame:
    p = _params(params, **kw)
    return R.seller_totals(activations_by_seller(spark, data_dir, p, R.seller_rows),
                           _day_counts(spark, data_dir, p.as_of), ACTIVATION_SELLER_TARGET)


def cancellations_by_city(spark: SparkSession, data_dir: str, params: ReportParams | None = None,
                          **kw) -> DataFrame:
    p = _params(params, **kw)
    t = Tables(spark, data_dir)
    return R.cancellation_report(clean_cancellations(t.cancellations), t.cancel_limits,
                                 _day_counts(spark, data_dir, p.as_of), p)


def cancellations_totals(spark: SparkSession, data_dir: str, params: ReportParams | None = None,
                         **kw) -> DataFrame:
    p = _params(params, **kw)
    return R.cancellation_totals(cancellations_by_city(spark, data_dir, p),
                                 _day_counts(spark, data_dir, p.as_of))


def daily_signups_by_channel(spark: SparkSession, data_dir: str, as_of: dt.date = ReportParams().as_of,
                             start: dt.date | None = None, end: dt.date | None = None,
                             region: str | None = None, coordinator: str | None = None,
                             channels: tuple[str, ...] = ()) -> DataFrame:
    return daily_plans.daily_by_channel(
        clean_sales(Tables(spark, data_dir).signups, keep_typed=True), as_of=as_of, start=start, end=end,
        region=region, coordinator=coordinator, channels=channels)


def signups_by_city_corrected(spark: SparkSession, data_dir: str, params: ReportParams | None = None, *,
                              whole_end_day: bool = True, merge_duplicate_targets: bool = True,
                              clean_sellers: bool = True, **kw) -> DataFrame:
    """Sign-ups by city without lost last-day sales, double-counted target keys and split sellers."""
    p = _params(params, **{"as_of": PAGES_AS_OF, **kw})
    t = Tables(spark, data_dir)
    return R.corrected_city_report(
        clean_sales(t.signups), clean_targets(t.signup_targets), _day_counts(spark, data_dir, p.as_of), p,
        whole_end_day=whole_end_day, merge_duplicate_targets=merge_duplicate_targets, clean_sellers=clean_sellers)


def report_for_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both city reports for every stored request, each with its own date, period and selections."""
    t = Tables(spark, data_dir)
    requests = RQ.resolve_requests(t.report_requests)
    s = RQ.city_reports(requests, clean_fact_rows(spark, data_dir, "signups"),
                        clean_targets(t.signup_targets), t.calendars)
    a = RQ.city_reports(requests, clean_fact_rows(spark, data_dir, "activations"),
                        clean_targets(t.activation_targets), t.calendars, count_volume=True)
    return (s.withColumn("report", F.lit("signups_by_city"))
            .unionByName(a.withColumn("report", F.lit("activations_by_city")))
            .select("request_id", "report", *R.CITY_REPORT_COLUMNS))


# Report pages --------------------------------------------------------------

REPORT_FACTS = ["event_ts", "cycle_start", "city", "channel", "region", "coordinator", "seller", "revenue", "volume"]
PAGES = ["signups_by_city", "activations_by_city", "signups_by_seller", "activations_by_seller", "cancellations_by_city"]
SELLER_TARGETS = {"signups_by_seller": SIGNUP_SELLER_TARGET, "activations_by_seller": ACTIVATION_SELLER_TARGET}


def _page_lines(spark: SparkSession, data_dir: str, p: ReportParams, pages: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows and totals of the given pages. A fact table's period is read once, for all its pages."""
    t, days = Tables(spark, data_dir), _day_counts(spark, data_dir, p.as_of)
    reports = {}
    for kind in ("signups", "activations"):
        city, seller = f"{kind}_by_city", f"{kind}_by_seller"
        if not {city, seller} & set(pages):
            continue
        in_period = clean_sales(t.__getattr__(kind)).where(period_predicate(*p.window_period()))
        facts = stored(distinct_rows(in_period, REPORT_FACTS))
        if city in pages:
            targets = clean_targets(t.__getattr__(f"{kind[:-1]}_targets"))
            reports[city] = R.city_report(facts, targets, days, p, count_volume=kind == "activations", deduplicate=False)
        if seller in pages:
            reports[seller] = R.seller_report(facts, days, p, target=SELLER_TARGETS[seller], deduplicate=False)
    if "cancellations_by_city" in pages:
        reports["cancellations_by_city"] = cancellations_by_city(spark, data_dir, p)
    rows = PG.page_rows(reports)
    return rows, PG.page_totals(rows, days, SELLER_TARGETS, pages)


def report_pages(spark: SparkSession, data_dir: str, params: ReportParams | None = None, **kw) -> DataFrame:
    """Every pacing report as a whole page: its rows in order, its totals line and its filter choices."""
    p = _params(params, **{"as_of": PAGES_AS_OF, **kw})
    rows, totals = _page_lines(spark, data_dir, p, PAGES)
    choices = [signups_facets(spark, data_dir).withColumn("of", F.lit("signups_by_city")),
               activations_facets(spark, data_dir).withColumn("of", F.lit("activations_by_city")),
               seller_report_facets(spark, data_dir).select(
                   "dimension", "value", F.concat("source", F.lit("_by_seller")).alias("of")),
               cancellation_facets(spark, data_dir).withColumn("of", F.lit("cancellations_by_city"))]
    out = rows.unionByName(totals)
    for choice in choices:
        out = out.unionByName(PG.on_page(choice, F.col("of"), "choice"))
    return out


def report_display_rows(spark: SparkSession, data_dir: str, params: ReportParams | None = None, **kw) -> DataFrame:
    """The seller, activation and cancellation pages as the text that users read, totals lines included."""
    p = _params(params, **{"as_of": PAGES_AS_OF, **kw})
    return PG.display_rows(*_page_lines(spark, data_dir, p, PAGES[1:]))


# Facets --------------------------------------------------------------------

def _aliased(df: DataFrame) -> DataFrame:
    return df.withColumn("channel", clean_channel("channel"))


def signups_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter choices of the sign-up city report, from facts and targets."""
    t = Tables(spark, data_dir)
    return facets_union([_aliased(clean_sales(t.signups)), clean_targets(t.signup_targets)],
                        DIMENSIONS)


def activations_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter choices of the activation city report, from facts and targets."""
    t = Tables(spark, data_dir)
    return facets_union([_aliased(clean_sales(t.activations)), clean_targets(t.activation_targets)],
                        DIMENSIONS)


def cancellation_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter choices of the cancellation report, from the ceiling sheet only."""
    return facets(clean_limits(Tables(spark, data_dir).cancel_limits), ["region", "coordinator"])


def seller_report_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter choices of the seller reports, per fact table."""
    t = Tables(spark, data_dir)
    out = None
    for source in ("signups", "activations"):
        f = facets(_aliased(clean_sales(t.__getattr__(source))), DIMENSIONS) \
            .select(F.lit(source).alias("source"), "dimension", "value")
        out = f if out is None else out.unionByName(f)
    return out


def daily_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter choices of the daily matrix: lower-case keys of dated sign-ups."""
    f = daily_plans.daily_facts(clean_sales(Tables(spark, data_dir).signups, keep_typed=True),
                                deduplicate=False)
    return facets(f, DIMENSIONS)


def seller_first_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and coordinator of the first exported row of every cleaned (seller, channel)."""
    f = distinct_rows(clean_sales(Tables(spark, data_dir).signups))
    return (f.select(clean_key("seller").alias("seller"), clean_channel("channel").alias("channel"),
                     "row_id", "region", "coordinator")
            .groupBy("seller", "channel", "region", "coordinator")
            .agg(F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("rows"))
            .groupBy("seller", "channel")
            .agg(F.min_by(F.struct("row_id", "region", "coordinator"), F.col("row_id")).alias("_f"),
                 F.sum("rows").alias("rows"))
            .select("seller", "channel", F.col("_f.row_id").alias("first_row_id"),
                    "_f.region", "_f.coordinator", "rows"))


# Data quality and coverage -------------------------------------------------

def _raws(spark: SparkSession, data_dir: str, kinds=FACT_KINDS) -> dict[str, DataFrame]:
    t = Tables(spark, data_dir)
    return {k: t.__getattr__(k) for k in kinds}


def _clean(spark: SparkSession, data_dir: str, kind: str, *columns: str) -> DataFrame:
    """Clean rows of one kind, one per row_id, with only ``columns`` (default: all).

    Naming the columns a job reads keeps the de-duplication shuffle narrow.
    """
    return distinct_rows(clean_fact_rows(spark, data_dir, kind), list(columns) or None)


def quarantined_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine of undated fact rows of all three exports; return it."""
    path = table_path(spark, data_dir, "quarantine", "all_facts")
    Q.quarantined_rows(_raws(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def deduplicate_reexports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups with re-exported copies removed, keeping each sale's first delivery."""
    return Q.deduplicate_reexports(Tables(spark, data_dir).signups)


def date_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: repeats, undated, unparsed, keyless and bad-volume rows."""
    return Q.file_quality(_raws(spark, data_dir))


def key_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings behind each cleaned sign-up key."""
    return Q.key_spellings(Tables(spark, data_dir).signups)


def split_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned keys that still split one place or person by Unicode form or inner no-break spaces."""
    return Q.split_keys(Tables(spark, data_dir).signups)


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and re-exported copies per fact table."""
    return Q.duplicate_counts(_raws(spark, data_dir))


def late_rows_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that arrived after their cycle had closed, per source and cycle."""
    return Q.late_rows({k: _clean(spark, data_dir, k, "cycle_start", "loaded_at", "event_ts")
                        for k in FACT_KINDS})


def _kind_pairs(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    cols = ("city", "channel", "region", "coordinator", "revenue")
    return [("signup", _clean(spark, data_dir, "signups", *cols), clean_targets(t.signup_targets)),
            ("activation", _clean(spark, data_dir, "activations", *cols),
             clean_targets(t.activation_targets))]


def unmatched_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys with no target row, which the city reports drop."""
    out = None
    for kind, facts, targets in _kind_pairs(spark, data_dir):
        f = C.unmatched_actuals(facts, targets).select(F.lit(kind).alias("kind"), "*")
        out = f if out is None else out.unionByName(f)
    return out


def targets_without_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows whose key never occurs in the facts."""
    out = None
    for kind, facts, targets in _kind_pairs(spark, data_dir):
        f = C.targets_without_actuals(facts, targets).select(F.lit(kind).alias("kind"), "*")
        out = f if out is None else out.unionByName(f)
    return out


def duplicate_target_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target keys carried by several sheet rows."""
    t = Tables(spark, data_dir)
    out = None
    for kind, sheet in (("signup", t.signup_targets), ("activation", t.activation_targets)):
        f = C.duplicate_target_keys(sheet, clean_targets(sheet)).select(
            F.lit(kind).alias("kind"), "*")
        out = f if out is None else out.unionByName(f)
    return out


def cancel_limit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with cancellations and no ceiling, or a ceiling and no cancellations."""
    return C.cancel_limit_coverage(_clean(spark, data_dir, "cancellations", "city", "volume"),
                                   clean_limits(Tables(spark, data_dir).cancel_limits))


def coordinator_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities whose sign-ups name several coordinators within one cycle."""
    return C.coordinator_changes(
        _clean(spark, data_dir, "signups", "city", "cycle_start", "coordinator"))


# Periods -------------------------------------------------------------------

def report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default report window and containing cycle for every preview request date."""
    return P.report_periods(Tables(spark, data_dir).calendar_previews)


def cycle_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business days of every cycle found in the sign-ups (no Sundays, no holidays)."""
    cycles = (clean_fact_rows(spark, data_dir, "signups")
              .where(F.col("cycle_start").isNotNull()).select("cycle_start").distinct())
    return P.cycle_business_days(cycles)


# History -------------------------------------------------------------------

def city_cycle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.city_cycle_history(
        _clean(spark, data_dir, "signups", "city", "channel", "cycle_start", "revenue", "seller"),
        _clean(spark, data_dir, "activations", "city", "channel", "cycle_start"))


def cycle_attainment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.cycle_attainment_history(_clean(spark, data_dir, "signups", "city", "channel",
                                             "region", "coordinator", "cycle_start"),
                                      clean_targets(Tables(spark, data_dir).signup_targets))


def net_adds_by_city_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.net_adds_by_city_cycle(
        _clean(spark, data_dir, "activations", "city", "cycle_start"),
        _clean(spark, data_dir, "cancellations", "city", "cycle_start", "volume"))


def cycle_over_cycle_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.cycle_over_cycle_growth(_clean(spark, data_dir, "signups", "city", "cycle_start"))


def coordinator_rollup(spark: SparkSession, data_dir: str, params: ReportParams | None = None,
                       **kw) -> DataFrame:
    p = _params(params, **kw)
    start, end = p.window_period()
    return H.coordinator_rollup(
        _clean(spark, data_dir, "signups", "region", "coordinator", "city", "revenue", "event_ts",
               "cycle_start"), start, end)


def seller_ranking_per_cycle(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    return H.seller_ranking_per_cycle(
        _clean(spark, data_dir, "signups", "cycle_start", "channel", "seller"), top)


def pacing_curve_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.pacing_curve_daily(_clean(spark, data_dir, "signups", "city", "cycle_start", "event_ts"))


def cycle_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.cycle_close_restatement(
        _clean(spark, data_dir, "signups", "city", "cycle_start", "loaded_at"))


def as_of_load_report(spark: SparkSession, data_dir: str,
                      loaded_by: dt.datetime = dt.datetime(2025, 6, 10),
                      params: ReportParams | None = None, **kw) -> DataFrame:
    """The sign-ups by city report as it read when only rows loaded by ``loaded_by`` existed."""
    p = _params(params, **kw)
    t = Tables(spark, data_dir)
    raw = t.signups.where(F.col("loaded_at") <= ntz(loaded_by))
    return R.city_report(clean_sales(raw), clean_targets(t.signup_targets),
                         _day_counts(spark, data_dir, p.as_of), p)


def seller_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.seller_channel_mix(_clean(spark, data_dir, "signups", "seller", "channel"))


def coordinator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.coordinator_scorecard(_clean(spark, data_dir, "signups", "coordinator", "cycle_start"),
                                   clean_targets(Tables(spark, data_dir).signup_targets))


def revenue_percentiles_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.revenue_percentiles_by_channel(
        _clean(spark, data_dir, "signups", "channel", "cycle_start", "revenue"))


def repair_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts without a region or coordinator, filled as their city last had it."""
    return _repair({kind: _clean(spark, data_dir, kind, "city", "event_ts", "region", "coordinator") for kind in FACT_KINDS})


def master_business_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """All saved calendars as one: per date, what the last one saved says, and how many disagree."""
    return cal.master_calendar(Tables(spark, data_dir).calendars)


def city_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups of the last ten business days against the ten before, per city and business day."""
    return AC.city_momentum(_clean(spark, data_dir, "signups", "city", "event_ts"),
                            master_business_calendar(spark, data_dir))


def seller_activity_spells(spark: SparkSession, data_dir: str, max_gap: int = AC.SPELL_GAP) -> DataFrame:
    """Each seller's spells of steady selling, and how long they paused before."""
    return AC.seller_spells(_clean(spark, data_dir, "signups", "seller", "event_ts", "revenue"), max_gap)


def seller_retention_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sellers of each cycle still sold in every later one, from a small stored summary per cycle."""
    path = table_path(spark, data_dir, "summaries", "sellers")
    AC.seller_summaries(clean_fact_rows(spark, data_dir, "signups")).write.mode("overwrite").parquet(path)
    return AC.retention_estimates(spark.read.parquet(path))


def daily_page(spark: SparkSession, data_dir: str, label: str = "10/06", **kw) -> DataFrame:
    """The day-by-day sign-up page: a line per channel, the total line and the filter choices."""
    return daily_plans.daily_page(clean_sales(Tables(spark, data_dir).signups, keep_typed=True), label, **kw)


# Estimates, sampling, anomalies, forecast, identities ----------------------

def approx_distinct_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_distinct_sellers(
        _clean(spark, data_dir, "signups", "city", "cycle_start", "seller"))


def required_daily_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups that each city and channel still needed per business day, beside those delivered."""
    return PC.required_daily_pace(_clean(spark, data_dir, "signups", "city", "channel", "cycle_start", "event_ts"),
                                  clean_targets(Tables(spark, data_dir).signup_targets))


def goal_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """City goals whose alert band changed from one day to the next, over the whole history."""
    t = Tables(spark, data_dir)
    return PC.goal_alert_changes(_clean(spark, data_dir, "signups", *REPORT_FACTS, "loaded_at"),
                                 clean_targets(t.signup_targets), t.calendars)


def signup_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the sign-up reports of each cycle show different totals, step by step from the exported rows."""
    t = Tables(spark, data_dir)
    return reconcile(t.signups, clean_targets(t.signup_targets))


def signup_to_activation(spark: SparkSession, data_dir: str, as_of: dt.date = CV.DEFAULT_AS_OF) -> DataFrame:
    """Every sign-up with the activation it led to, the days between, and whether it is still open or lost."""
    return CV.signup_to_activation(clean_fact_rows(spark, data_dir, "signups"), clean_fact_rows(spark, data_dir, "activations"), as_of)


def projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far run-rate projections were from the final sign-ups on every business day of every cycle."""
    return PC.projection_backtest(_clean(spark, data_dir, "signups", "city", "cycle_start", "event_ts", "loaded_at"))


def report_totals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals line of the sign-ups by city report as users saw it on every past day."""
    t = Tables(spark, data_dir)
    return PC.report_totals_history(_clean(spark, data_dir, "signups", *REPORT_FACTS, "loaded_at"),
                                    clean_targets(t.signup_targets), t.calendars)


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_revenue_quantiles(
        _clean(spark, data_dir, "signups", "channel", "cycle_start", "revenue"))


def approx_heavy_hitter_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.heavy_hitter_cities(_clean(spark, data_dir, "signups", "city"))


def sample_rows_for_audit(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """A seeded 1-in-100 sample (at least one row) of every sign-up export file."""
    return E.sample_per_file(Tables(spark, data_dir).signups, seed=seed)


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_anomalies(_clean(spark, data_dir, "signups", "city", "event_ts"))


def forecast_cycle_end(spark: SparkSession, data_dir: str,
                       test_cycle: dt.date = FC.DEFAULT_TEST_CYCLE) -> DataFrame:
    return FC.forecast_cycle_end(
        _clean(spark, data_dir, "signups", "city", "cycle_start", "event_ts"), test_cycle)


def target_reach_probability(spark: SparkSession, data_dir: str, cycle: dt.date = FC.DEFAULT_TEST_CYCLE) -> DataFrame:
    """How likely each city and channel was, on the tenth business day of a cycle, to reach its sign-up target."""
    return FC.target_reach_probability(
        _clean(spark, data_dir, "signups", "city", "channel", "cycle_start", "event_ts", "loaded_at"),
        clean_targets(Tables(spark, data_dir).signup_targets), cycle)


def seller_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable seller identities across spellings, accents and pasted name lists."""
    t = Tables(spark, data_dir)
    return seller_identities([t.signups, t.activations])


# Display, export and scheduled runs ----------------------------------------

def format_city_report(spark: SparkSession, data_dir: str, params: ReportParams | None = None,
                       **kw) -> DataFrame:
    return FMT.format_city_rows(signups_by_city(spark, data_dir, params, **kw))


def format_report_totals(spark: SparkSession, data_dir: str, params: ReportParams | None = None,
                         **kw) -> DataFrame:
    return FMT.format_totals(signups_by_city_totals(spark, data_dir, params, **kw))


def export_city_report_json(spark: SparkSession, data_dir: str,
                            params: ReportParams | None = None, **kw) -> DataFrame:
    """Write the sign-ups by city report as JSON lines; return the written records."""
    p = _params(params, **kw)
    path = table_path(spark, data_dir, "exports", "signups_by_city", p.as_of.isoformat(),
                       hashlib.sha256(repr(p).encode()).hexdigest()[:16])
    return FMT.export_json_records(signups_by_city(spark, data_dir, p), path)


def _daily_reports(spark: SparkSession, data_dir: str, as_of: dt.date,
                   clean: dict[str, DataFrame]) -> dict:
    """Builders of every report for ``as_of``, over stored clean fact tables.

    The clean tables hold one row per ``row_id`` and are partitioned by
    cycle, so each report reads only its period's cycles and skips the
    de-duplication shuffle.
    """
    p = ReportParams(as_of=as_of)
    t = Tables(spark, data_dir)
    days = _day_counts(spark, data_dir, as_of)
    s_targets, a_targets = clean_targets(t.signup_targets), clean_targets(t.activation_targets)

    def s_city():
        return R.city_report(clean["signups"], s_targets, days, p, deduplicate=False)

    def a_city():
        return R.city_report(clean["activations"], a_targets, days, p, count_volume=True,
                             deduplicate=False)

    def s_seller():
        return R.seller_report(clean["signups"], days, p, target=SIGNUP_SELLER_TARGET,
                               deduplicate=False)

    def a_seller():
        return R.seller_report(clean["activations"], days, p, target=ACTIVATION_SELLER_TARGET,
                               deduplicate=False)

    def cancels():
        return R.cancellation_report(clean["cancellations"], t.cancel_limits, days, p,
                                     deduplicate=False)

    def aliased(kind):
        return clean[kind].withColumn("channel", clean_channel("channel"))

    return {
        "signups_by_city": s_city,
        "signups_by_city_totals": lambda: R.city_totals(s_city(), days),
        "signups_by_seller": s_seller,
        "signups_by_seller_totals": lambda: R.seller_totals(s_seller(), days, SIGNUP_SELLER_TARGET),
        "activations_by_city": a_city,
        "activations_by_city_totals": lambda: R.city_totals(a_city(), days),
        "activations_by_seller": a_seller,
        "activations_by_seller_totals": lambda: R.seller_totals(a_seller(), days,
                                                                ACTIVATION_SELLER_TARGET),
        "cancellations_by_city": cancels,
        "cancellations_totals": lambda: R.cancellation_totals(cancels(), days),
        "daily_signups_by_channel": lambda: daily_plans.daily_by_channel(
            clean["signups"], as_of=as_of, deduplicate=False),
        "signups_facets": lambda: facets_union([aliased("signups"), s_targets], DIMENSIONS),
        "activations_facets": lambda: facets_union([aliased("activations"), a_targets], DIMENSIONS),
        "cancellation_facets": lambda: facets(clean_limits(t.cancel_limits),
                                              ["region", "coordinator"]),
        "daily_facets": lambda: facets(daily_plans.daily_facts(clean["signups"], deduplicate=False),
                                       DIMENSIONS),
    }


def daily_report_refresh(spark: SparkSession, data_dir: str,
                         as_of: dt.date = ReportParams().as_of) -> DataFrame:
    """Compute and write every pacing report for ``as_of``; return rows written per report.

    The exports are ingested once into the clean tables (partitioned by
    cycle); every report then reads those instead of re-parsing the raw
    exports. Reports go to ``reports/as_of=<date>/<report>`` below the
    shared folder. A rerun replaces them. If the last run for ``as_of`` was
    stopped, only the tables and reports that it left unwritten are made.
    """
    day = f"as_of={as_of.isoformat()}"
    root = table_path(spark, data_dir, "reports", day)
    tables = {kind: table_path(spark, data_dir, "clean", kind) for kind in FACT_KINDS}

    def write(name: str) -> None:
        clean = {kind: spark.read.parquet(path) for kind, path in tables.items()}
        report = _daily_reports(spark, data_dir, as_of, clean)[name]()
        report.write.mode("overwrite").parquet(f"{root}/{name}")

    steps = {f"ingest {kind}": partial(_ingest, spark, data_dir, kind) for kind in FACT_KINDS}
    steps |= {name: partial(write, name) for name in DAILY_REPORTS}
    RF.run_steps(spark, steps, table_path(spark, data_dir, "runs", day))
    counts = [(name, spark.read.parquet(f"{root}/{name}").count()) for name in DAILY_REPORTS]
    return spark.createDataFrame(counts, "report STRING, rows BIGINT")


def merge_signups_by_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert loads into the clean sign-up table in load-time order; return the table.

    A further call applies only loads that came since, and the newest one again, which changes nothing.
    """
    path = table_path(spark, data_dir, "merged", "signups")
    RF.merge_loads(spark, path, clean_sales(Tables(spark, data_dir).signups), CLEAN_SALES_COLUMNS)
    return RF.rows_after(spark, path).select(*CLEAN_SALES_COLUMNS)


#: What the city-cycle history needs of a sale; its fact tables hold nothing else.
HISTORY_FACTS = ["row_id", "loaded_at", "cycle_start", "city", "channel", "seller", "revenue"]


def incremental_city_cycle_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the city-cycle history current load by load, rewriting only touched cycles; return its newest state."""
    root = table_path(spark, data_dir, "history", "by_load")
    RF.refresh_history(spark, root, *[clean_fact_rows(spark, data_dir, kind) for kind in ("signups", "activations")],
                       HISTORY_FACTS)
    return RF.history_after(spark, root)
