"""DuckDB reference queries for the output of the reply monitors once all input is processed."""

from castline.sources.tables_sql import OUTCOMES_CTE, REPLIES_CTE

STREAM_LATEST_REPLY_UPSERT = f"""
WITH {REPLIES_CTE}
SELECT model, request_id, msg_ts, msg_partition, msg_offset, decode(msg_value) AS reply_value,
    count(*) OVER (PARTITION BY model, request_id) AS n_replies
FROM replies WHERE model IS NOT NULL AND request_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model, request_id ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
"""

STREAM_DAILY_ERROR = f"""
WITH {OUTCOMES_CTE}
SELECT msg_ts::DATE AS reply_day, count(*) AS n_pairs, avg(prediction) AS mean_prediction,
    avg(strength) AS mean_strength, sqrt(avg((prediction - strength) ** 2)) AS rmse
FROM strength_pairs GROUP BY reply_day
"""
