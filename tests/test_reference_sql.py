"""Every job that has reference SQL returns the same rows in Spark as the SQL does in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from blockcast.plans import bounds, electricity, forecasting, ingest, population, reports, star, streaming, traffic
from blockcast.plans.reference_sql import available, reference_sql
from tests.frames import assert_same_rows

JOBS = {
    "impute_masked": population.impute_masked,
    "impute_zero_truncate": population.impute_zero_truncate,
    "merge_age_bands": population.merge_age_bands,
    "regroup_age_bands": population.regroup_age_bands,
    "pack_age_arrays": population.pack_age_arrays,
    "compose_time": population.compose_time_query,
    "to_fact_columns": population.to_fact_columns,
    "stack_measures": population.stack_measures,
    "elapsed_index": population.elapsed_index,
    "calendar_features": population.calendar_features,
    "calendar_days": population.calendar_days,
    "last_days_of_month": population.last_days_of_month,
    "hours_per_day": population.hours_per_day,
    "incomplete_days": population.incomplete_days,
    "distinct_series": population.distinct_series,
    "series_means": population.series_means,
    "profile_columns": population.profile_columns,
    "with_source_file": population.with_source_file,
    "dedupe_raw_rows": population.dedupe_raw_rows,
    "daily_completeness_report": population.daily_completeness_report,
    "district_hourly_totals": population.district_hourly_totals,
    "district_age_shares": population.district_age_shares,
    "temporal_split": population.temporal_split,
    "softplus_normalize": population.softplus_normalize,
    "eligible_series_strict": population.eligible_series_strict,
    "encode_categories": population.encode_categories,
    "population_feature_panel": population.population_feature_panel,
    "select_series": population.select_series,
    "naive_forecast": population.naive_forecast,
    "align_forecast": population.align_forecast,
    "mae": population.mae,
    "naive_last_day_mae": population.naive_last_day_mae,
    "seasonal_profile_forecast": population.seasonal_profile_forecast,
    "quantile_loss": population.quantile_loss,
    "actual_vs_predicted": population.actual_vs_predicted,
    "forecast_report": population.forecast_report,
    "district_week_over_week": population.district_week_over_week,
    "curated_days_panel": ingest.curated_days_panel,
    "read_decimal_comma_csv": electricity.read_decimal_comma_csv,
    "training_windows": forecasting.training_windows,
    "prediction_windows": forecasting.prediction_windows,
    "window_features": forecasting.window_features,
    "preview_panels": reports.preview_panels,
    "new_dimension_rows": star.new_dimension_rows,
    "lookup_keys": star.lookup_keys,
    "attach_keys": star.attach_keys,
    "reject_moved_blocks": star.reject_moved_blocks,
    "meter_wide_to_long": electricity.meter_wide_to_long,
    "resample_hourly_mean": electricity.resample_hourly_mean,
    "zero_to_null": electricity.zero_to_null,
    "trim_active_range": electricity.trim_active_range,
    "electricity_hourly_panel": electricity.electricity_hourly_panel,
    "slice_time": electricity.slice_time,
    "history_tail": electricity.history_tail,
    "future_frame": electricity.future_frame,
    "mae_by_series": electricity.mae_by_series,
    "melt_months": traffic.melt_months,
    "month_index": traffic.month_index,
    "epoch_seconds": traffic.epoch_seconds,
    "traffic_monthly_panel": traffic.traffic_monthly_panel,
    "full_history_series": traffic.full_history_series,
    "coverage_by_start_year": traffic.coverage_by_start_year,
    "group_normalize": traffic.group_normalize,
    "zscore_by_series": traffic.zscore_by_series,
    "time_bounds": bounds.time_bounds,
    "fill_missing_steps": forecasting.fill_missing_steps,
    "daily_curated_population": ingest.daily_curated_population,
    "monthly_truncated_population": ingest.monthly_truncated_population,
    "export_csv": ingest.export_csv,
    "streaming_hourly_ingest": streaming.streaming_hourly_ingest,
    "parse_listing": ingest.parse_listing,
    "monthly_datasets": ingest.monthly_datasets,
    "resolve_downloads": ingest.resolve_downloads,
    "catalog_refresh": ingest.catalog_refresh,
    "unprocessed_months": ingest.unprocessed_months,
}

TABLES = ["pop_hourly_raw", "block_registry", "listing_pages", "pop_archives", "meter_sheets", "meter_exports", "traffic_wide"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def test_every_reference_sql_has_a_job():
    assert set(available()) <= set(JOBS)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, sf001, name):
    expected = duck(sf001).execute(reference_sql(name)).df()
    actual = JOBS[name](spark, sf001).toPandas()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql_on_odd_rows(spark, name):
    """The same on the small copy with nulls, repeated rows and repeated keys."""
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    expected = duck(d).execute(reference_sql(name)).df()
    actual = JOBS[name](spark, d).toPandas()
    assert_same_rows(actual, expected)
