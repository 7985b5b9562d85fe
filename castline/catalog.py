"""Registry of the reports and monitors available from the CLI, keyed by name."""

from collections.abc import Callable

from castline.plans import (
    articles,
    importance,
    ingest,
    quality,
    scoring,
    selection,
    sending,
    specimens,
    traffic,
)
from castline.streaming import lab_monitors, reply_monitors, request_monitors


def _index_by_name(*jobs: Callable) -> dict[str, Callable]:
    return {job.__name__: job for job in jobs}


REPORTS = _index_by_name(
    ingest.concrete_csv_header_check,
    ingest.concrete_csv_schema,
    ingest.news_csv_schema,
    specimens.concrete_column_profile,
    specimens.strength_class_rows,
    specimens.strength_class_distribution,
    specimens.holdout_split,
    specimens.class_label_dictionary,
    specimens.class_label_encode,
    specimens.concrete_feature_vectors,
    articles.keyed_holdout_split,
    articles.news_training_vectors,
    articles.news_invalid_rows,
    articles.news_scaler_fit,
    articles.news_scaled_features,
    articles.news_target_skew,
    articles.news_feature_correlation,
    articles.news_feature_quantiles,
    selection.compare_strength_regressors,
    selection.compare_strength_classifiers,
    selection.linear_cross_validation,
    selection.holdout_leakage,
    selection.boosting_loss_curve,
    importance.linear_strength_coefficients,
    importance.strength_feature_importance,
    importance.news_feature_importance,
    scoring.model_save_reload,
    scoring.strength_age_curve,
    sending.request_encode,
    traffic.request_decode,
    traffic.request_routing_report,
    traffic.request_distinct_counts,
    traffic.request_heavy_keys,
    traffic.request_feature_drift,
    quality.reply_decode,
    quality.regression_metrics,
    quality.rmse_bootstrap_interval,
    quality.largest_prediction_errors,
    quality.strength_safety_margins,
    quality.lab_result_coverage,
    quality.classification_metrics,
    quality.class_precision_recall,
    quality.confusion_matrix,
    quality.confidence_calibration,
)

# These monitors can consume a live topic instead of the stored messages.
TOPIC_MONITORS = _index_by_name(
    request_monitors.stream_request_gate,
    request_monitors.stream_request_quarantine,
    request_monitors.stream_out_of_range_requests,
    request_monitors.stream_request_rates,
    request_monitors.stream_predicted_class_counts,
    reply_monitors.stream_latest_reply_upsert,
    reply_monitors.stream_daily_error,
)

MONITORS = TOPIC_MONITORS | _index_by_name(
    lab_monitors.stream_class_distribution, lab_monitors.stream_linear_refit
)
