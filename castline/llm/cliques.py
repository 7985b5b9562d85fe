"""Find cliques of mutually similar sets in large components without pairwise comparison.

Jaccard distance is a metric, so by the triangle inequality two sets match if both are within half the maximum distance
of any common centre. A good centre is the shingles shared by most of the component's texts, such as the template of
pages that differ only by date. It is estimated from a small sample, which affects performance but never correctness.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, pmod, xxhash64

from castline.llm import frames, shingles, tasks

_TEXTS_PER_CENTRE = 15
# Well above the floating-point error of a similarity. Sets this close to the cutoff fall back to pairwise comparison.
_ROUNDING_MARGIN = 1e-9


def find_cliques(sets: DataFrame, n_words: int, threshold: float) -> DataFrame:
    """Return sets (`component`, `set_id`, `copies`) whose pairwise similarity within a component meets `threshold`.

    `sets` must be materialized, with those columns, a `text` of at least one word, and the component size `n_sets`.
    """
    tasks.prepare_executors(sets.sparkSession)

    def compute_centre(sample: pa.Table) -> pa.Table:
        all_hashes = np.concatenate(
            list(_iter_shingle_sets(sample["text"].combine_chunks(), n_words))
        )
        hashes, counts = np.unique(all_hashes, return_counts=True)
        return pa.table(
            {
                "component": sample["component"][:1],
                "centre": [hashes[2 * counts > len(sample)].tobytes()],
            }
        )

    @arrow_udf("double")
    def similarity(texts: pa.Array, centres: pa.Array) -> pa.Array:
        pairs = zip(_iter_shingle_sets(texts, n_words), centres.to_pylist())
        return pa.array(
            [
                _jaccard(hashes, np.frombuffer(centre, np.uint64))
                for hashes, centre in pairs
            ],
            pa.float64(),
        )

    sample = sets.filter(pmod(xxhash64("set_id"), "n_sets") < _TEXTS_PER_CENTRE).select(
        "component", "text"
    )
    centres = sample.groupBy("component").applyInArrow(
        compute_centre, "component long, centre binary"
    )
    is_close = similarity("text", "centre") >= (1 + threshold) / 2 + _ROUNDING_MARGIN
    return (
        frames.join_aggregates(sets, centres, "component")
        .filter(is_close)
        .select("component", "set_id", "copies")
    )


def clique_links(cliques: DataFrame) -> DataFrame:
    """Return each `set_id` with its clique's `root` and the other members' row count (`partners`). Skips singletons."""
    totals = cliques.groupBy("component").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("n_rows")
    )
    partners = (col("n_rows") - col("copies")).alias("partners")
    return (
        frames.join_aggregates(cliques, totals, "component")
        .select("set_id", "root", partners)
        .filter("partners > 0")
    )


def _iter_shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    for chunk_slice in tasks.iter_chunk_slices(texts):
        hashes, offsets = shingles.shingle_hashes(texts[chunk_slice], n_words)
        yield from (np.unique(hashes[start:stop]) for start, stop in pairwise(offsets))


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    n_common = len(np.intersect1d(left, right, assume_unique=True))
    return n_common / (len(left) + len(right) - n_common)
