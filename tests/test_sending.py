import json
import math

import pytest
from pyspark.sql.functions import col

from castline.domain import concrete
from castline.operators.columns import DataError
from castline.operators.messages import decode_requests
from castline.plans import sending
from castline.sources.topics import FolderTopic
from tests.support import read_stored_rows


@pytest.mark.parametrize("tables", ["data", "odd_data", "empty_data"])
def test_request_encoding_round_trips(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    messages_df = sending.request_encode(spark, data_dir).withColumn(
        "msg_value", col("request_value").cast("binary")
    )
    decoded = decode_requests(messages_df, concrete.PAYLOAD_NAMES).collect()
    assert all(
        row.request_key == row.request_id and row.model == concrete.REGRESSOR_NAME
        for row in decoded
    )

    def format_features(row) -> str:
        return repr(
            [
                None if row[name] is None else float(row[name])
                for name in concrete.FEATURES
            ]
        )

    expected = sorted(
        (str(test["test_id"]), format_features(test))
        for test in read_stored_rows(data_dir, "concrete_tests")
    )
    assert sorted((row.request_id, format_features(row)) for row in decoded) == expected


def test_send_requests_appends_messages_and_omits_non_numeric_fields(spark, tmp_path):
    df = spark.createDataFrame(
        [(7, 300, math.nan, None, "text")],
        "id int, cement int, a double, b double, c string",
    )
    topic = FolderTopic(str(tmp_path))
    for _ in range(2):
        sending.send_requests(df, "id", "some model", topic)
    sent = [
        (row.msg_key, json.loads(row.msg_value)) for row in topic.read(spark).collect()
    ]
    assert (
        sent
        == [
            (
                b"7",
                {
                    "request_id": "7",
                    "model": "some model",
                    "payload": {"Cement": 300, "a": "NaN"},
                },
            )
        ]
        * 2
    )
    with pytest.raises(DataError, match="missing: mix"):
        sending.send_requests(df, "mix", "some model", topic)
