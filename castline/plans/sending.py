"""Request producer: publish table rows as scoring requests for the running workers."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from castline.domain import concrete
from castline.domain.naming import outside_names
from castline.functions.numeric import quoted
from castline.operators.columns import require_columns
from castline.operators.messages import encode_requests, decode_utf8
from castline.sources.tables import read_table
from castline.sources.topics import Topic


def send_requests(df: DataFrame, id_column: str, model_name: str, topic: Topic) -> None:
    """Publish one request per row to the topic, with `id_column` as its ID and all other columns as its payload."""
    require_columns(df.columns, [id_column])
    payload_names = outside_names(name for name in df.columns if name != id_column)
    topic.append(
        encode_requests(df, col(quoted(id_column)), model_name, payload_names),
        f"sent-{uuid.uuid4().hex}",
    )


def request_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each concrete test as a regressor request, for replaying known mixes against a worker."""
    tests_df = read_table(spark, data_dir, "concrete_tests")
    messages_df = encode_requests(
        tests_df, col("test_id"), concrete.REGRESSOR_NAME, concrete.PAYLOAD_NAMES
    )
    return messages_df.select(
        decode_utf8("msg_key").alias("request_key"),
        decode_utf8("msg_value").alias("request_value"),
    )
