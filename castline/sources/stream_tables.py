"""Plain Parquet tables maintained by a streaming query.

Each write goes to a new directory named after its micro-batch and becomes visible only once committed.
Readers therefore never see a partial update, and replaying a batch after a crash is idempotent.
Superseded directories are deleted one batch later, and only if the same run wrote them.
"""

import math
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from castline.sources import storage
from castline.sources.tables import (
    is_write_complete,
    create_small_dataframe,
    write_batch_once,
)

_BATCH_RANGE_FOLDER_PATTERN = re.compile(r"batches-(\d+)-(\d+)")


class _BatchFolders:
    """Base class for tables stored as one directory per range of consecutive batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._own = storage.TempFolderRegistry(spark)

    def _folder(self, batch_range: tuple[int, int]) -> str:
        return f"{self._path}/batches-{batch_range[0]}-{batch_range[1]}"

    def _live_spans(self, before: float = math.inf) -> list[tuple[int, int]]:
        """Return the latest committed ranges that together cover each batch ID below `before` exactly once."""
        matches = filter(
            None,
            map(
                _BATCH_RANGE_FOLDER_PATTERN.fullmatch,
                storage.entries(self._spark, self._path),
            ),
        )
        active_ranges = []
        for last_id, first_id in sorted(
            ((int(match[2]), int(match[1])) for match in matches), reverse=True
        ):
            if last_id < before and is_write_complete(
                self._spark, self._folder((first_id, last_id))
            ):
                active_ranges.append((first_id, last_id))
                before = first_id
        return active_ranges

    def _rows(self, batch_ranges: list[tuple[int, int]]) -> DataFrame:
        if not batch_ranges:
            return create_small_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *map(self._folder, batch_ranges)
        )

    def _write(
        self,
        df: DataFrame,
        batch_range: tuple[int, int],
        previous_ranges: list[tuple[int, int]],
    ) -> None:
        write_batch_once(df, self._own.create(self._folder(batch_range)))
        self._own.keep_only(
            {
                self._folder(retained)
                for retained in [*previous_ranges, *self._live_spans()]
            }
        )


class SnapshotTable(_BatchFolders):
    """A small table, such as daily counts, that is fully rewritten by each batch."""

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the latest snapshot, or the last one preceding batch ID `before`."""
        return self._rows(self._live_spans(before))

    def update(
        self, batch_id: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the snapshot preceding this batch and write the result as a new snapshot."""
        previous_ranges = self._live_spans(before=batch_id)
        self._write(
            transform(self._rows(previous_ranges)), (0, batch_id), previous_ranges
        )


class UpsertTable(_BatchFolders):
    """A large merge-on-read table. Rows with the same key are combined by the associative aggregation `merge_fn`.

    A full rewrite per batch would get more expensive as the table grows, so each batch writes only its
    own keys. Every `fan_in` directories covering equally many batches are compacted into one, which keeps
    both write amplification and the number of directories read logarithmic in the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
    ) -> None:
        super().__init__(spark, path, schema)
        self._merge = merge_fn
        self._fan_in = fan_in

    def read(self) -> DataFrame:
        batch_ranges = self._live_spans()
        return (
            self._merge(self._rows(batch_ranges))
            if len(batch_ranges) > 1
            else self._rows(batch_ranges)
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        range_length = 1
        while (batch_id + 1) % (range_length * self._fan_in) == 0:
            range_length *= self._fan_in
        first_id = batch_id + 1 - range_length
        previous_ranges = self._live_spans(before=batch_id)
        rows_to_compact = self._rows(
            [
                batch_range
                for batch_range in previous_ranges
                if batch_range[0] >= first_id
            ]
        )
        self._write(
            self._merge(df.unionByName(rows_to_compact)),
            (first_id, batch_id),
            previous_ranges,
        )
