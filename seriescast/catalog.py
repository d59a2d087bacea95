"""Every named job by name, for the command line and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seriescast.plans import audit, history, logs, modelling, panel, runs, scores, streams, unit_forecasts

Job = Callable[[SparkSession, str], DataFrame]

_NAMES = {
    panel: ("typed_case_reports", "quarantine_bad_reports", "latest_report_versions", "fill_missing_panel",
            "mask_non_digit_text", "zero_non_numeric_text", "truncate_measures", "encode_locations",
            "null_fraction_report", "late_and_restated_reports", "daily_total", "daily_total_by_country",
            "daily_total_by_continent", "daily_total_vintages", "daily_total_revisions", "anchor_revision_effect", "nonnegative_daily_series",
            "calendar_features", "rolling_split", "fixed_split", "lag_baseline", "split_shape", "series_preview",
            "baseline_error", "baseline_error_by_country", "feature_table", "feature_table_by_country",
            "last_level", "series_readiness_by_country", "chart_series", "constant_change_score",
            "rolling_mean_by_location", "repair_missing_counts"),
    modelling: ("forest_fit", "forest_predict", "holdout_score", "model_roundtrip", "train_forecaster",
                "forecast_next_days", "validation_features_roundtrip", "model_vs_baseline", "forecast_by_country",
                "forecast_by_location", "forecast_band_by_location", "lookup_level", "what_if_scenarios", "feature_screen",
                "ordered_feature_search", "feature_subset_search"),
    scores: ("best_candidate", "search_leaderboard", "format_scores", "resume_feature_search",
             "saved_selection_lookup", "search_stability"),
    history: ("latest_forecast_per_run", "forecast_accuracy", "forecast_revision_drift", "publish_latest_forecast"),
    logs: ("log_records", "log_local_time", "log_dedupe", "log_daily_counts", "log_error_digest",
           "log_arrival_lag", "log_run_timeline", "metrics_from_logs"),
    runs: ("validate_run_settings", "land_daily_snapshot", "backtest_baseline_by_run", "daily_forecast_run",
           "backfill_forecast_runs", "search_forecast_run", "report_charts",
           "maintain_daily_totals"),
    audit: ("reporting_gaps", "snapshot_changes", "run_audit"),
    unit_forecasts: ("forecast_with_saved_selection", "bottom_up_forecast", "pooled_next_day_forecast",
                     "backtest_forecast_by_country"),
    streams: ("log_index_stream", "merge_report_versions"),
}


def jobs() -> dict[str, Job]:
    """Job name -> function of (spark, tables_dir)."""
    out = {name: getattr(module, name) for module, names in _NAMES.items() for name in names}
    out["anchor_horizon"] = panel.anchor_horizon_by_country
    return out
