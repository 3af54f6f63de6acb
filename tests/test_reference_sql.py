"""Jobs against independent reference SQL (DuckDB) over the same raw tables."""

from __future__ import annotations

import pytest

from quotapace import jobs
from quotapace import reference_sql as SQL
from tests.compare import assert_same_rows, assert_same_types, duckdb_rows

CASES = {
    "signups_by_city": SQL.SIGNUPS_BY_CITY_SQL,
    "signups_by_city_totals": SQL.SIGNUPS_BY_CITY_TOTALS_SQL,
    "activations_by_city": SQL.ACTIVATIONS_BY_CITY_SQL,
    "activations_by_city_totals": SQL.ACTIVATIONS_BY_CITY_TOTALS_SQL,
    "signups_by_seller": SQL.SIGNUPS_BY_SELLER_SQL,
    "activations_by_seller": SQL.ACTIVATIONS_BY_SELLER_SQL,
    "cancellations_by_city": SQL.CANCELLATIONS_BY_CITY_SQL,
    "signups_facets": SQL.SIGNUPS_FACETS_SQL,
    "cancellation_facets": SQL.CANCELLATION_FACETS_SQL,
    "ingest_signups": SQL.INGEST_SIGNUPS_SQL,
    "ingest_cancellations": SQL.INGEST_CANCELLATIONS_SQL,
    "load_cancel_limits": SQL.LOAD_CANCEL_LIMITS_SQL,
    "calendar_summary": SQL.CALENDAR_SUMMARY_SQL,
    "calendar_preview": SQL.CALENDAR_PREVIEW_SQL,
    "report_day_counts": SQL.REPORT_DAY_COUNTS_SQL,
    "holiday_dates": SQL.HOLIDAY_DATES_SQL,
    "report_periods": SQL.REPORT_PERIODS_SQL,
    "city_cycle_history": SQL.CITY_CYCLE_HISTORY_SQL,
    "late_rows_by_cycle": SQL.LATE_ROWS_BY_CYCLE_SQL,
    "coordinator_changes": SQL.COORDINATOR_CHANGES_SQL,
    "cycle_close_restatement": SQL.CYCLE_CLOSE_RESTATEMENT_SQL,
    "net_adds_by_city_cycle": SQL.NET_ADDS_BY_CITY_CYCLE_SQL,
    "revenue_percentiles_by_channel": SQL.REVENUE_PERCENTILES_BY_CHANNEL_SQL,
    "duplicate_rows_report": SQL.DUPLICATE_ROWS_REPORT_SQL,
    "daily_signups_by_channel": SQL.DAILY_SIGNUPS_BY_CHANNEL_SQL,
    "merge_signups_by_row_id": SQL.MERGE_SIGNUPS_BY_ROW_ID_SQL,
    "incremental_city_cycle_refresh": SQL.INCREMENTAL_CITY_CYCLE_REFRESH_SQL,
    "save_calendar": SQL.SAVE_CALENDAR_SQL,
    "daily_anomalies": SQL.DAILY_ANOMALIES_SQL,
    "ingest_activations": SQL.INGEST_ACTIVATIONS_SQL,
    "load_targets": SQL.LOAD_TARGETS_SQL,
    "activations_facets": SQL.ACTIVATIONS_FACETS_SQL,
    "seller_report_facets": SQL.SELLER_REPORT_FACETS_SQL,
    "daily_facets": SQL.DAILY_FACETS_SQL,
    "seller_first_attributes": SQL.SELLER_FIRST_ATTRIBUTES_SQL,
    "unmatched_actuals": SQL.UNMATCHED_ACTUALS_SQL,
    "targets_without_actuals": SQL.TARGETS_WITHOUT_ACTUALS_SQL,
    "duplicate_target_keys": SQL.DUPLICATE_TARGET_KEYS_SQL,
    "cancel_limit_coverage": SQL.CANCEL_LIMIT_COVERAGE_SQL,
    "cycle_business_days": SQL.CYCLE_BUSINESS_DAYS_SQL,
    "business_day_table": SQL.BUSINESS_DAY_TABLE_SQL,
    "latest_calendar": SQL.LATEST_CALENDAR_SQL,
    "cycle_attainment_history": SQL.CYCLE_ATTAINMENT_HISTORY_SQL,
    "cycle_over_cycle_growth": SQL.CYCLE_OVER_CYCLE_GROWTH_SQL,
    "coordinator_rollup": SQL.COORDINATOR_ROLLUP_SQL,
    "seller_ranking_per_cycle": SQL.SELLER_RANKING_PER_CYCLE_SQL,
    "seller_channel_mix": SQL.SELLER_CHANNEL_MIX_SQL,
    "coordinator_scorecard": SQL.COORDINATOR_SCORECARD_SQL,
    "pacing_curve_daily": SQL.PACING_CURVE_DAILY_SQL,
    "quarantined_fact_rows": SQL.QUARANTINED_FACT_ROWS_SQL,
    "as_of_load_report": SQL.AS_OF_LOAD_REPORT_SQL,
    "deduplicate_reexports": SQL.DEDUPLICATE_REEXPORTS_SQL,
    "date_quality_by_file": SQL.DATE_QUALITY_BY_FILE_SQL,
    "key_spelling_audit": SQL.KEY_SPELLING_AUDIT_SQL,
    "seller_identity_clusters": SQL.SELLER_IDENTITY_CLUSTERS_SQL,
    "cancellations_totals": SQL.CANCELLATIONS_TOTALS_SQL,
    "signups_by_seller_totals": SQL.SIGNUPS_BY_SELLER_TOTALS_SQL,
    "master_business_calendar": SQL.MASTER_BUSINESS_CALENDAR_SQL,
    "city_momentum": SQL.CITY_MOMENTUM_SQL,
    "seller_activity_spells": SQL.SELLER_ACTIVITY_SPELLS_SQL,
    "repair_missing_keys": SQL.REPAIR_MISSING_KEYS_SQL,
    "activations_by_seller_totals": SQL.ACTIVATIONS_BY_SELLER_TOTALS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, data_dir)
    ref_cols, ref_rows = duckdb_rows(data_dir, CASES[name])
    assert_same_rows(df.columns, [tuple(r) for r in df.collect()], ref_cols, ref_rows)
    assert_same_types(df, data_dir, CASES[name])
