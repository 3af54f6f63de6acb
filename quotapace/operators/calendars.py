"""Business-day calendars.

A saved calendar is a closed date range, a 'skip Sundays' flag, a holiday
flag and a holiday text. Its business days are computed row by row with
array functions (``sequence`` then ``filter``), so a table of thousands of
calendars is one projection with no shuffle. Two readings of the holiday
text exist: a *strict* one (any bad token empties the list), used when a
calendar is saved, and a *lenient* one (bad tokens are dropped), used by
what-if previews.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotapace.functions.dates import (
    business_days,
    count_before,
    date_range,
    holiday_tokens,
    holidays_lenient,
    holidays_strict,
    is_sunday,
    parse_day_first_date,
    parse_iso_date,
)
from quotapace.functions.metrics import FALLBACK_ELAPSED_DAYS, FALLBACK_TOTAL_DAYS
from quotapace.session import checkpoint_root, path_exists

CALENDAR_COLUMNS = ["calendar_id", "saved_at", "start_date", "end_date", "skip_sundays",
                    "holiday_flag", "holidays"]


def _as_of_col(as_of: dt.date | None, default):
    return F.lit(as_of) if as_of is not None else default


def saved_business_days():
    """Business days of a saved calendar: strict holidays, removed when the flag is true."""
    return business_days("start_date", "end_date", "skip_sundays", "holiday_flag",
                         holidays_strict("holidays"))


def calendar_summary(calendars: DataFrame, as_of: dt.date | None = None,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Counts and day list of every calendar, evaluated at ``as_of``.

    Without ``as_of`` each calendar is evaluated at the date it was saved,
    which is what the save stores. ``keep`` names input columns to carry along.
    """
    days = saved_business_days()
    ref = _as_of_col(as_of, F.to_date("saved_at"))
    keep = [c for c in keep if c != "calendar_id"]
    return (calendars
            .select("calendar_id", *keep, days.alias("_days"), ref.alias("_as_of"))
            .select(
                "calendar_id", *keep,
                F.size("_days").cast("long").alias("total_days"),
                count_before("_days", "_as_of").alias("elapsed_days"),
                F.transform("_days", lambda d: F.date_format(d, "yyyy-MM-dd")).alias("day_list"))
            .select("calendar_id", *keep, "total_days", "elapsed_days",
                    (F.col("total_days") - F.col("elapsed_days")).alias("remaining_days"),
                    "day_list"))


def calendar_preview(previews: DataFrame) -> DataFrame:
    """Evaluate what-if calendar requests from their raw text.

    Dates must be exact yyyy-M-d text, else ``error`` is 'invalid dates' and
    the counts are null. Flags are on only for the exact text 'true'. Holidays
    are read leniently and taken out unless the holiday flag is on.
    """
    start = parse_iso_date("start_text")
    end = parse_iso_date("end_text")
    skip = F.coalesce(F.col("skip_sundays_text") == "true", F.lit(False))
    keep_holidays = F.coalesce(F.col("holiday_flag_text") == "true", F.lit(False))
    days = business_days(start, end, skip, ~keep_holidays, holidays_lenient("holidays"))
    valid = start.isNotNull() & end.isNotNull()
    base = previews.select(
        "preview_id",
        valid.alias("_valid"),
        F.when(valid, days).alias("_days"),
        F.to_date("requested_at").alias("_as_of"))
    total = F.size("_days").cast("long")
    elapsed = count_before("_days", "_as_of")
    return base.select(
        "preview_id",
        F.when(F.col("_valid"), total).alias("total_days"),
        F.when(F.col("_valid"), elapsed).alias("elapsed_days"),
        F.when(F.col("_valid"), total - elapsed).alias("remaining_days"),
        F.when(~F.col("_valid"), F.lit("invalid dates")).alias("error"))


def holiday_dates(calendars: DataFrame) -> DataFrame:
    """One row per calendar and distinct valid holiday date, with the strict verdict."""
    toks = holiday_tokens("holidays")
    parsed = F.transform(toks, parse_day_first_date)
    return (calendars
            .select("calendar_id",
                    F.array_distinct(F.array_compact(parsed)).alias("_dates"),
                    F.forall(parsed, lambda d: d.isNotNull()).alias("strict_ok"))
            .select("calendar_id", F.explode("_dates").alias("holiday"), "strict_ok"))


def business_day_table(calendars: DataFrame) -> DataFrame:
    """One row per calendar and business day, with its position and whether it had passed at save."""
    return (calendars
            .select("calendar_id", F.to_date("saved_at").alias("_saved"),
                    F.posexplode(saved_business_days()).alias("_pos", "day"))
            .select("calendar_id", "day",
                    (F.col("day") < F.col("_saved")).alias("elapsed"),
                    (F.col("_pos") + 1).cast("long").alias("ordinal")))


def master_calendar(calendars: DataFrame) -> DataFrame:
    """One row per date that a saved calendar covers: what the last one saved says of it, and how many disagree.

    Each calendar is laid out by day, and the days are counted map-side, so the
    result has no more rows than there are dates.
    """
    holidays = F.col("holiday_flag") & F.array_contains("_holidays", F.col("day"))
    said = (calendars.select("calendar_id", "skip_sundays", "holiday_flag", holidays_strict("holidays").alias("_holidays"),
                             F.explode(date_range("start_date", "end_date")).alias("day"))
            .select("day", "calendar_id", (~(F.col("skip_sundays") & is_sunday("day")) & ~holidays).alias("open")))
    return (said.groupBy("day").agg(F.max(F.struct("calendar_id", "open")).alias("last"), F.count("*").alias("calendars"),
                                    F.count_if("open").alias("opened"))
            .select("day", "last.calendar_id", F.col("last.open").alias("business_day"), "calendars",
                    F.when(F.col("last.open"), F.col("calendars") - F.col("opened")).otherwise(F.col("opened")).alias("against")))


def latest_calendar(calendars: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The calendar record reports use: the highest id saved on or before ``as_of``.

    Zero rows when none qualifies. Planned as a top-1 (``TakeOrderedAndProject``),
    so each partition keeps one candidate and no full sort happens.
    """
    df = calendars
    if as_of is not None:
        df = df.where(F.to_date("saved_at") <= F.lit(as_of))
    return df.orderBy(F.col("calendar_id").desc()).limit(1).select(*CALENDAR_COLUMNS)


def report_day_counts(calendars: DataFrame, as_of: dt.date) -> DataFrame:
    """Exactly one row: elapsed and total business days for reports on ``as_of``.

    The calendar is the highest id saved on or before ``as_of``; its counts are
    evaluated at ``as_of``. With no such calendar, elapsed 1 and total 2.
    """
    eligible = calendars.where(F.to_date("saved_at") <= F.lit(as_of))
    latest = eligible.agg(
        F.max_by(F.struct(*CALENDAR_COLUMNS), F.col("calendar_id")).alias("c"))
    c = F.col("c")
    days = business_days(c["start_date"], c["end_date"], c["skip_sundays"], c["holiday_flag"],
                         holidays_strict(c["holidays"]))
    has = c.isNotNull()
    total = F.when(has, F.size(days).cast("long")).otherwise(F.lit(FALLBACK_TOTAL_DAYS).cast("long"))
    elapsed = F.when(has, count_before(days, F.lit(as_of))) \
        .otherwise(F.lit(FALLBACK_ELAPSED_DAYS).cast("long"))
    return latest.select(
        c["calendar_id"].alias("calendar_id"),
        elapsed.alias("elapsed_days"),
        (total - elapsed).alias("remaining_days"),
        total.alias("total_days"))


def day_counts_by_date(calendars: DataFrame, dates: DataFrame) -> DataFrame:
    """``report_day_counts`` for every distinct ``as_of`` of ``dates``: (as_of, elapsed_days, total_days).

    Calendars shrink to the newest of each save date first, so the running
    maximum sees one row per date.
    """
    fields = ["calendar_id", *[c for c in CALENDAR_COLUMNS if c != "calendar_id"]]
    saved = (calendars.groupBy(F.to_date("saved_at").alias("as_of"))
             .agg(F.max_by(F.struct(*fields), F.col("calendar_id")).alias("c")).withColumn("asked", F.lit(False)))
    asked = dates.select("as_of").distinct().withColumn("asked", F.lit(True))
    until = Window.partitionBy().orderBy("as_of").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = (saved.unionByName(asked, allowMissingColumns=True).withColumn("c", F.max("c").over(until))
             .where("asked").select("as_of", "c.*"))
    days, has = saved_business_days(), F.col("calendar_id").isNotNull()
    return known.select(
        "as_of",
        F.when(has, count_before(days, "as_of")).otherwise(F.lit(FALLBACK_ELAPSED_DAYS)).cast("long").alias("elapsed_days"),
        F.when(has, F.size(days)).otherwise(F.lit(FALLBACK_TOTAL_DAYS)).cast("long").alias("total_days"))


def saved_versions(saves: DataFrame) -> DataFrame:
    """Calendar saves with the derived fields a save stores (evaluated at the save date)."""
    latest_per_id = (saves.groupBy("calendar_id")
                     .agg(F.max_by(F.struct(*CALENDAR_COLUMNS), F.col("saved_at")).alias("s"))
                     .select("s.*"))
    return calendar_summary(latest_per_id, keep=tuple(CALENDAR_COLUMNS))


def save_calendars(saves: DataFrame, table_path: str) -> DataFrame:
    """Store calendar saves as versions keyed by ``calendar_id``; return the current versions.

    Saves are only ever appended, so a stopped save loses nothing. Of several
    saves of one id the last one counts, and saving the same again changes
    nothing.
    """
    spark = saves.sparkSession
    checkpoint_root(spark)
    versions = saved_versions(saves)
    if path_exists(spark, table_path):
        versions = versions.exceptAll(_current_versions(spark.read.parquet(table_path)).select(versions.columns))
    # Stored first, since what is new can't be told while the table changes.
    fresh = versions.checkpoint()
    if not (path_exists(spark, table_path) and fresh.isEmpty()):
        fresh.withColumn("stored_at", F.current_timestamp()).write.mode("append").parquet(table_path)
    return _current_versions(spark.read.parquet(table_path))


def _current_versions(table: DataFrame) -> DataFrame:
    row = F.struct(*[c for c in table.columns if c != "stored_at"])
    return table.groupBy("calendar_id").agg(F.max_by(row, "stored_at").alias("_row")).select("_row.*")
