"""Check every job expressible in SQL against its reference query on the supplied, edge-case and empty tables."""

import pytest

from castline.plans import (
    articles,
    articles_sql,
    ingest,
    ingest_sql,
    quality,
    quality_sql,
    specimens,
    specimens_sql,
    traffic,
    traffic_sql,
)
from castline.streaming import (
    lab_monitors,
    lab_monitors_sql,
    reply_monitors,
    reply_monitors_sql,
    request_monitors,
    request_monitors_sql,
)
from tests.support import assert_matches_sql

CASES = {
    ingest.concrete_csv_ingest: ingest_sql.CONCRETE_CSV_INGEST,
    ingest.concrete_csv_header_check: ingest_sql.CONCRETE_CSV_HEADER_CHECK,
    ingest.concrete_csv_schema: ingest_sql.CONCRETE_CSV_SCHEMA,
    ingest.news_csv_schema: ingest_sql.NEWS_CSV_SCHEMA,
    specimens.concrete_column_profile: specimens_sql.CONCRETE_COLUMN_PROFILE,
    specimens.strength_class_rows: specimens_sql.STRENGTH_CLASS_ROWS,
    specimens.strength_class_distribution: specimens_sql.STRENGTH_CLASS_DISTRIBUTION,
    specimens.class_label_dictionary: specimens_sql.CLASS_LABEL_DICTIONARY,
    specimens.class_label_encode: specimens_sql.CLASS_LABEL_ENCODE,
    specimens.concrete_feature_vectors: specimens_sql.CONCRETE_FEATURE_VECTORS,
    articles.keyed_holdout_split: articles_sql.KEYED_HOLDOUT_SPLIT,
    articles.news_training_vectors: articles_sql.NEWS_TRAINING_VECTORS,
    articles.news_invalid_rows: articles_sql.NEWS_INVALID_ROWS,
    articles.news_scaler_fit: articles_sql.NEWS_SCALER_FIT,
    articles.news_scaled_features: articles_sql.NEWS_SCALED_FEATURES,
    articles.news_target_skew: articles_sql.NEWS_TARGET_SKEW,
    articles.news_feature_correlation: articles_sql.NEWS_FEATURE_CORRELATION,
    traffic.request_decode: traffic_sql.REQUEST_DECODE,
    traffic.request_routing_report: traffic_sql.REQUEST_ROUTING_REPORT,
    traffic.request_feature_drift: traffic_sql.REQUEST_FEATURE_DRIFT,
    traffic.request_distinct_counts: traffic_sql.REQUEST_DISTINCT_COUNTS,
    traffic.request_heavy_keys: traffic_sql.REQUEST_HEAVY_KEYS,
    quality.reply_decode: quality_sql.REPLY_DECODE,
    quality.regression_metrics: quality_sql.REGRESSION_METRICS,
    quality.classification_metrics: quality_sql.CLASSIFICATION_METRICS,
    quality.confusion_matrix: quality_sql.CONFUSION_MATRIX,
    quality.class_precision_recall: quality_sql.CLASS_PRECISION_RECALL,
    quality.confidence_calibration: quality_sql.CONFIDENCE_CALIBRATION,
    quality.largest_prediction_errors: quality_sql.LARGEST_PREDICTION_ERRORS,
    quality.strength_safety_margins: quality_sql.STRENGTH_SAFETY_MARGINS,
    quality.lab_result_coverage: quality_sql.LAB_RESULT_COVERAGE,
    request_monitors.stream_request_gate: request_monitors_sql.STREAM_REQUEST_GATE,
    request_monitors.stream_request_quarantine: request_monitors_sql.STREAM_REQUEST_QUARANTINE,
    request_monitors.stream_request_rates: request_monitors_sql.STREAM_REQUEST_RATES,
    request_monitors.stream_out_of_range_requests: request_monitors_sql.STREAM_OUT_OF_RANGE_REQUESTS,
    reply_monitors.stream_latest_reply_upsert: reply_monitors_sql.STREAM_LATEST_REPLY_UPSERT,
    reply_monitors.stream_daily_error: reply_monitors_sql.STREAM_DAILY_ERROR,
    lab_monitors.stream_class_distribution: lab_monitors_sql.STREAM_CLASS_DISTRIBUTION,
}


@pytest.mark.parametrize("tables", ["data", "odd_data", "empty_data"])
@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), data_dir, CASES[job])
