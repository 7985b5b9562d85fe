"""Message topics backed by Kafka or by directories of Parquet files with the same columns."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from castline.sources import storage
from castline.sources.tables import (
    MAX_BATCH_BYTES,
    MESSAGE_SCHEMA,
    publish_batch_once,
    read_files,
    create_small_dataframe,
    stream_files,
    table_path,
)

_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes.

    `options` are passed to Spark's Kafka connector (e.g. `kafka.security.protocol`) and override the defaults set here.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_batch_messages: int = 500_000_000
    max_task_messages: int = 500_000
    connector: str = "kafka"

    can_start_at_end = True

    def stream(self, spark: SparkSession, from_latest: bool = False) -> DataFrame:
        """Stream the topic's messages. `from_latest` only applies to a query without a checkpoint."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest" if from_latest else "earliest",
            "maxOffsetsPerTrigger": self.max_batch_messages,
            # Split a Kafka partition skewed by a hot key across multiple tasks.
            "maxRecordsPerPartition": self.max_task_messages,
        }
        records = (
            spark.readStream.format(self.connector)
            .options(**options)
            .options(**self.options)
            .load()
        )
        return records.select(
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
            col("partition").alias("msg_partition"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("msg_ts"),
        )

    def append(self, messages: DataFrame, batch_name: str) -> None:
        self._records(messages).write.format(self.connector).options(
            **self._write_options
        ).mode("append").save()

    def writer(self, messages: DataFrame, producer: str) -> DataStreamWriter:
        return (
            self._records(messages)
            .writeStream.format(self.connector)
            .options(**self._write_options)
        )

    @property
    def _write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
            **self.options,
        }

    @staticmethod
    def _records(messages: DataFrame) -> DataFrame:
        return messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of message files. Batch writes are atomic and idempotent.

    Readers list the directory on every trigger and track each file. To bound both costs, expire old batches
    in storage and set `max_file_age` to the retention period, e.g. `7d`. Without it, late files are never skipped.
    """

    path: str
    max_batch_bytes: int = MAX_BATCH_BYTES
    max_file_age: str | None = None

    can_start_at_end = False

    def stream(self, spark: SparkSession, from_latest: bool = False) -> DataFrame:
        """Stream all messages. Files have no latest offset to seek to, so the consumer must skip any backlog."""
        return stream_files(
            spark,
            self.path,
            MESSAGE_SCHEMA,
            "parquet",
            self.max_batch_bytes,
            self.max_file_age,
        )

    def append(self, messages: DataFrame, batch_name: str) -> None:
        publish_batch_once(messages, f"{self.path}/{batch_name}")

    def writer(self, messages: DataFrame, producer: str) -> DataStreamWriter:
        """Return a writer that appends under `producer`. Unlike with Spark's file sink, streams can share the topic."""
        return messages.writeStream.foreachBatch(
            lambda batch, batch_id: self.append(batch, f"{producer}/{batch_id}")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored messages. Replies include the `model_version`, `n_trees` and `features` used for scoring."""
        schema = (
            f"{MESSAGE_SCHEMA}, model_version int, n_trees int, features array<double>"
        )
        if not storage.exists(spark, self.path):
            return create_small_dataframe(spark, [], schema)
        return read_files(spark, self.path, schema)


Topic = KafkaTopic | FolderTopic


def topic_at(address: str) -> Topic:
    """Parse a topic address: `kafka://host:port[,host:port]/name[?option=value&...]` or `directory[?maxFileAge=7d]`."""
    if not address.startswith(_KAFKA_SCHEME):
        path, _, max_file_age = address.partition("?maxFileAge=")
        return FolderTopic(path, max_file_age=max_file_age or None)
    base_url, _, query_string = address.partition("?")
    servers, _, name = base_url.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/topic, got {base_url}")
    return KafkaTopic(servers, name, dict(parse_qsl(query_string)))


def stream_messages(
    spark: SparkSession, data_dir: str, table: str, topic: Topic | None = None
) -> DataFrame:
    """Stream from the earliest message of `topic` if given, otherwise of `table` in the data directory."""
    return (topic or FolderTopic(table_path(data_dir, table))).stream(spark)
