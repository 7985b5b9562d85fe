"""DuckDB SQL reference queries for the prediction quality reports."""

from castline.sources.tables_sql import (
    CLASSIFIER,
    OUTCOMES_CTE,
    REGRESSOR,
    REPLIES_CTE,
    class_name,
    rank_of_class,
)

REPLY_DECODE = f"""
WITH {REPLIES_CTE}
SELECT msg_partition, msg_offset, msg_ts, key_text, request_id, model, status,
    CASE WHEN model = {CLASSIFIER} THEN prediction_text END AS predicted_class,
    CASE WHEN model = {CLASSIFIER} THEN probability END AS probability,
    CASE WHEN model = {REGRESSOR} THEN prediction END AS predicted_strength
FROM replies
"""

REGRESSION_METRICS = f"""
WITH {OUTCOMES_CTE}
SELECT count(*) AS n_pairs, sqrt(avg((prediction - strength) ** 2)) AS rmse,
    1 - avg((prediction - strength) ** 2) / nullif(var_pop(strength), 0) AS r2
FROM strength_pairs
"""

LARGEST_PREDICTION_ERRORS = f"""
WITH {OUTCOMES_CTE}
SELECT actual_class,
    (row_number() OVER (PARTITION BY actual_class ORDER BY abs(prediction - strength) DESC, request_id))::INTEGER
        AS place,
    request_id, strength, prediction, abs(prediction - strength) AS abs_error
FROM strength_pairs QUALIFY place <= 10
"""

STRENGTH_SAFETY_MARGINS = f"""
WITH {OUTCOMES_CTE}
SELECT {class_name("prediction")} AS predicted_class, count(*) AS n_pairs,
    list_sort(list(prediction - strength))[(count(*) * 95 + 99) // 100] AS margin
FROM strength_pairs GROUP BY predicted_class
"""

LAB_RESULT_COVERAGE = f"""
WITH {OUTCOMES_CTE}
SELECT model, date_trunc('week', msg_ts)::DATE AS week_start, count(*) AS n_requests, count(result_id) AS n_reported,
    count(*) FILTER (isfinite(strength)) AS n_measured,
    avg((epoch_us(reported_at) - epoch_us(msg_ts)) / 86400e6) FILTER (isfinite(strength)) AS mean_wait_days
FROM last_replies LEFT JOIN last_results USING (request_id)
WHERE model IS NOT NULL AND request_id IS NOT NULL GROUP BY model, week_start
"""

CLASS_PRECISION_RECALL = f"""
WITH {OUTCOMES_CTE},
actual AS (
    SELECT actual_class AS concrete_class, count(*) AS n, count(*) FILTER (actual_class = predicted_class) AS hits
    FROM class_pairs GROUP BY ALL),
predicted AS (SELECT predicted_class AS concrete_class, count(*) AS n FROM class_pairs GROUP BY ALL)
SELECT concrete_class, coalesce(actual.n, 0) AS n_actual, coalesce(predicted.n, 0) AS n_predicted,
    coalesce(hits, 0) AS n_hits, coalesce(hits / predicted.n, 0) AS class_precision,
    coalesce(hits / actual.n, 0) AS class_recall,
    CASE WHEN hits > 0 THEN 2 * class_precision * class_recall / (class_precision + class_recall) ELSE 0 END AS f1
FROM actual FULL JOIN predicted USING (concrete_class)
"""

CLASSIFICATION_METRICS = f"""
SELECT coalesce(sum(n_actual), 0)::BIGINT AS n_pairs, sum(n_hits) / sum(n_actual) AS accuracy,
    sum(class_precision * n_actual) / sum(n_actual) AS weighted_precision,
    sum(class_recall * n_actual) / sum(n_actual) AS weighted_recall, sum(f1 * n_actual) / sum(n_actual) AS weighted_f1
FROM ({CLASS_PRECISION_RECALL})
"""

CONFUSION_MATRIX = f"""
WITH {OUTCOMES_CTE}
SELECT actual_class, predicted_class, count(*) AS n_pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY actual_class) AS share,
    ({rank_of_class("predicted_class")} - {rank_of_class("actual_class")})::INTEGER AS class_gap
FROM class_pairs GROUP BY actual_class, predicted_class
"""

CONFIDENCE_CALIBRATION = f"""
WITH {OUTCOMES_CTE}
SELECT least(floor(confidence * 10), 9)::INTEGER AS bin_no, count(*) AS n_pairs, avg(confidence) AS mean_confidence,
    avg((actual_class = predicted_class)::DOUBLE) AS accuracy
FROM (SELECT *, list_max(probability) AS confidence FROM class_pairs) WHERE confidence BETWEEN 0 AND 1 GROUP BY bin_no
"""
