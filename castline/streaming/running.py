"""Start streaming queries and restart them on failure."""

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger(__name__)

# Per-request state would outgrow the executor heap, where Spark's default state store keeps it.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()

# Every micro-batch lists the source and writes files, so use a long trigger interval when latency is not critical.
MONITOR_INTERVAL = 60.0


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query. Every start resumes from the checkpoint directory `progress`.

    When following its source, it triggers a micro-batch at most once every `interval` seconds.
    """

    spark: SparkSession
    writer: DataStreamWriter
    progress: str
    large_state: bool = False
    interval: float = 0.0

    def start(self, until_caught_up: bool = False) -> StreamingQuery:
        trigger_interval = f"{round(1000 * self.interval)} milliseconds"
        trigger = (
            {"availableNow": True}
            if until_caught_up
            else {"processingTime": trigger_interval}
        )
        writer = self.writer.option("checkpointLocation", self.progress).trigger(
            **trigger
        )
        # A query copies the session config at startup; state store settings already on the session take precedence.
        with _start_lock:
            conf = self.spark.conf
            temp_keys = [
                key
                for key in _ROCKSDB_STATE_SETTINGS
                if self.large_state and conf.get(key, None) is None
            ]
            try:
                for key in temp_keys:
                    conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
                return writer.start()
            finally:
                for key in temp_keys:
                    conf.unset(key)

    def run(self, follow: bool = False) -> None:
        """Process all available data, or with `follow` keep running until the query is stopped."""
        if follow:
            run_with_restarts(self.start)
        else:
            self.start(until_caught_up=True).awaitTermination()


def run_with_restarts(
    start_query: Callable[[], StreamingQuery],
    stop_event: threading.Event | None = None,
    max_failures: int = 8,
    first_pause: float = 1.0,
) -> int:
    """Run a streaming query until it is stopped or `stop_event` is set, restarting it on failure.

    Restarts use exponential backoff, and a failed restart also counts as a failure. After `max_failures`
    failures with no completed batch in between, the error is treated as permanent and re-raised. An error
    while first starting the query is raised immediately. Returns the number of restarts.
    """
    stop_event = stop_event or threading.Event()
    restarts = failures = 0
    while not stop_event.is_set():
        query = None
        try:
            query = start_query()
            while not stop_event.is_set() and not query.awaitTermination(0.2):
                pass
            break
        except Exception as exc:
            failures = 1 if query and query.lastProgress else failures + 1
            if failures >= max_failures or not (query or restarts):
                raise
            log.warning("The stream failed and will be restarted: %s", exc)
            restarts += 1
        finally:
            if query:
                query.stop()
        stop_event.wait(first_pause * 2 ** (failures - 1))
    return restarts
