"""Each deterministic result compared with its DuckDB SQL on the odd tables (nulls, repeats)."""

import pytest

from spark_demand.plans import cleaning, diagnostics, forecasting, incremental, panel, training
from spark_demand.plans.oracles import oracle_queries
from tests.compare import compare, duckdb_result

RESULTS = {
    "raw_sales_typed": cleaning.raw_sales_typed,
    "raw_null_profile": cleaning.raw_null_profile,
    "quantity_fences": cleaning.quantity_fences,
    "pack_parse": cleaning.pack_parse,
    "pack_normalized_lines": cleaning.pack_normalized_lines,
    "min_support_products": cleaning.min_support_products,
    "clean_sales": cleaning.clean_sales,
    "clean_sales_rejects": cleaning.clean_sales_rejects,
    "cleaning_funnel": cleaning.cleaning_funnel,
    "clean_dataset_summary": cleaning.clean_dataset_summary,
    "product_summary": panel.product_summary,
    "daily_demand": panel.daily_demand,
    "frequent_products": panel.frequent_products,
    "daily_panel": panel.daily_panel,
    "holdout_split": panel.holdout_split,
    "training_features": panel.training_features,
    "leak_free_features": panel.leak_free_features,
    "features_before_split": panel.features_before_split,
    "panel_serving_features": panel.panel_serving_features,
    "holdout_error_labels_baseline": training.holdout_error_labels_baseline,
    "holdout_metrics_baseline": training.holdout_metrics_baseline,
    "actual_vs_predicted_baseline": training.actual_vs_predicted_baseline,
    "cv_fold_assignment": training.cv_fold_assignment,
    "feature_layout": training.feature_layout,
    "encoded_features": training.encoded_features,
    "raw_sales_stream_validation": incremental.raw_sales_stream_validation,
    "demand_patterns": diagnostics.demand_patterns,
    "double_exported_sales": diagnostics.double_exported_sales,
    "training_serving_skew": diagnostics.training_serving_skew,
    "order_history": forecasting.order_history,
    "order_history_rejects": forecasting.order_history_rejects,
    "history_line_features": forecasting.history_line_features,
    "history_preview": forecasting.history_preview,
    "forecast_state": forecasting.forecast_state,
    "latest_forecast_baseline": forecasting.latest_forecast_baseline,
    "order_demand_stream": incremental.order_demand_stream,
    "order_daily_demand_merge": incremental.order_daily_demand_merge,
    "forecast_request_items": forecasting.forecast_request_items,
    "request_stream_intake": incremental.request_stream_intake,
    "request_rejects": forecasting.request_rejects,
    "matched_request_items": forecasting.matched_request_items,
    "tail_features": forecasting.tail_features,
    "recursive_forecast_baseline": forecasting.recursive_forecast_baseline,
    "forecast_upsert": incremental.forecast_upsert,
    "horizon_totals_baseline": forecasting.horizon_totals_baseline,
    "as_of_recursive_forecast_baseline": forecasting.as_of_recursive_forecast_baseline,
}

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, name):
    folder = f"{data_root}/odd"
    ok, message = compare(RESULTS[name](spark, folder), duckdb_result(folder, SQL[name]))
    assert ok, message
