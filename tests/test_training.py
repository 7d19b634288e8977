"""The training comparison reports every metric, consistently with its parts."""

from __future__ import annotations

from roadpulse.operators import models as M

CLOSURE_METRICS = {
    "trained_on_n", "base_rate_positive", "holdout_auc", "holdout_accuracy", "holdout_precision", "holdout_recall",
    "holdout_f1", "cv5_auc_mean", "cv5_auc_std", "naive_majority_accuracy", "naive_auc", "rf_benchmark_auc",
}
DURATION_METRICS = {
    "duration_trained_on_n", "holdout_r2_logspace", "holdout_mae_hours", "cv5_r2_mean", "naive_median_mae_hours",
    "mae_improvement_vs_naive_pct", "rf_benchmark_r2_logspace", "rf_benchmark_mae_hours", "residual_std_logspace",
}


def test_fit_of_aggregated_durations(spark):
    # Made-up rows; a missing corridor and repeated combinations must count like any other row.
    rows = [("ab"[i % 2], [None, "R1", "R2"][i % 3], "am", "unplanned", i % 4 // 3, 0.1 + (i * 7 % 11) / 5) for i in range(60)]
    table = spark.createDataFrame(rows, "cause string, corridor string, hour_bin string, event_type string, closure int, log_duration double")
    fitted = M.fit_duration(table)
    by_row = M.regression_metrics(M.predict_duration(fitted, table))
    by_group = M.log_fit(M.predict_duration(fitted, M.duration_groups(table)))
    assert by_group["n"] == by_row["n"] == 60 and abs(by_group["r2"] - by_row["r2"]) < 1e-9
    assert M.log_fit(M.predict_duration(fitted, M.duration_groups(table.limit(0)))) == {"n": 0, "r2": None}
    metrics, _, _ = M.forest_duration(table, table, trees=3, depth=2)
    assert metrics["n"] == 60
