"""Near-duplicate detection and removal using a Jaccard similarity self-join on word shingles.

1. Compute a MinHash signature for every text in one pass. Any number of exact duplicates collapse into one shingle set.
2. Run Chosen Path hashing on the signatures to collect potentially similar sets into candidate groups.
3. Re-read only the candidate texts and compute exact similarities within each group, in tiles of bounded size. A tile
   emits a link count and one edge per set, so large clusters never produce a row per pair. In a large group, the sets
   close to the center form a clique, whose internal links are counted without pairwise comparison.
4. Take the connected components of those edges as the clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from castline.llm import frames, ragged, shingles, tasks
from castline.llm.chosen_paths import find_candidate_edges
from castline.llm.cliques import clique_links, find_cliques
from castline.llm.components import connected_components, union_edges
from castline.sources import storage

_TILE_KEYS = ("component", "first_block", "second_block")
# Clique detection shuffles a group's texts about as many times as comparing this many blocks does.
_CLIQUE_COST_IN_BLOCKS = 3


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. Documents are linked if their `n_words`-word shingles have Jaccard similarity >= `threshold`.

    Every link is verified exactly. `recall` is the target probability of finding a link exactly at the threshold.
    The other settings only tune performance: buckets of up to `bucket_limit` sets are not split, a tile compares two
    blocks capped at roughly `block_sets` sets and `block_shingles` shingles, and at most `max_broadcast_rows` keys are
    broadcast.
    """

    n_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    bucket_limit: int = 1024
    block_sets: int = 1024
    block_shingles: int = 400_000
    max_broadcast_rows: int = frames.MAX_BROADCAST_ROWS

    def __post_init__(self) -> None:
        if not (self.n_words >= 1 and 0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "n_words must be at least 1, threshold in (0, 1] and recall in (0, 1)"
            )


def cluster_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the minimum id in its cluster) and `n_links` (links to other rows).

    Text is lowercased and split on whitespace; a text shorter than one shingle becomes a single shingle. Texts that
    are null, empty or have no words form singleton clusters. Repeated rows count as duplicates of each other. Rows
    with a null id are linked as usual; `class_id` is null only if every id in the cluster is null. Other columns are
    ignored.
    """
    signatures = storage.materialize(
        _build_signature_rows(docs, settings, doc_id, text), "signatures"
    )
    texts = docs.select(_row_key(doc_id, text), col(text).alias("text"))
    linked_sets = _find_linked_sets(signatures, texts, settings)
    return signatures.join(linked_sets, "fingerprint", "left").select(
        "row.doc_id",
        coalesce("head.doc_id", "row.doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per `cluster_near_duplicates` cluster, the one with the minimum id, with all its columns."""
    with storage.staged(
        _build_signature_rows(docs, settings, doc_id, text), "signatures"
    ) as signatures:
        texts = docs.select(_row_key(doc_id, text), col(text).alias("text"))
        clustered = signatures.join(
            _find_linked_sets(signatures, texts, settings), "fingerprint"
        )
        key_counts = clustered.groupBy(
            "row", (col("row") == col("head")).alias("is_head")
        ).count()
        # Keys of the rows to drop, plus those of cluster representatives that occur more than once.
        duplicate_keys = storage.materialize(
            key_counts.filter("not is_head or count > 1").drop("count"), "duplicates"
        )

    keyed_docs = docs.select(_row_key(doc_id, text), struct("*").alias("document"))
    deduplicated = frames.join_lookup(
        keyed_docs, duplicate_keys, "row", "anti", settings.max_broadcast_rows
    )
    repeated_heads = duplicate_keys.filter("is_head")
    if not repeated_heads.isEmpty():
        repeated_docs = frames.join_lookup(
            keyed_docs, repeated_heads, "row", "semi", settings.max_broadcast_rows
        )
        deduplicated = deduplicated.unionByName(repeated_docs.dropDuplicates(["row"]))
    return deduplicated.select("document.*")


def _row_key(doc_id: str, text: str) -> Column:
    """Build a key that distinguishes rows even with null or duplicate ids, and sorts by id with nulls last."""
    fields = (
        isnull(doc_id).alias("has_no_id"),
        col(doc_id).alias("doc_id"),
        xxhash64(text).alias("text_hash"),
    )
    return struct(*fields).alias("row")


def _build_signature_rows(
    docs: DataFrame, settings: JoinSettings, doc_id: str, text: str
) -> DataFrame:
    hash_fn = partial(_compute_text_signatures, n_words=settings.n_words)
    hashed = tasks.apply_to_text(
        docs.sparkSession,
        hash_fn,
        text,
        "fingerprint binary, n_shingles long, signature binary",
    )
    return docs.select(_row_key(doc_id, text), hashed.alias("signed")).select(
        "row", "signed.*"
    )


def _compute_text_signatures(texts: pa.Array, n_words: int) -> pa.Array:
    hashes, offsets = shingles.shingle_hashes(texts, n_words)
    fingerprints = [
        xxhash.xxh3_128_digest(hashes[start:stop]) for start, stop in pairwise(offsets)
    ]
    signatures = [
        signature.tobytes()
        for signature in shingles.minhash_signatures(hashes, offsets)
    ]
    names = "fingerprint", "n_shingles", "signature"
    return pa.StructArray.from_arrays(
        [fingerprints, np.diff(offsets), signatures], names
    )


def _find_linked_sets(
    signatures: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the `fingerprint`, link count (`n_links`) and cluster representative (`head`) of each linked text."""
    with frames.scratch_tables("jaccard-join") as materialize:
        by_fingerprint = signatures.filter("n_shingles > 0").groupBy(
            "fingerprint", "n_shingles", "signature"
        )
        sets = by_fingerprint.agg(count("*").alias("copies"), F.min("row").alias("row"))
        sets = materialize(sets.withColumn("set_id", monotonically_increasing_id()))

        minhashes = sets.select("set_id", "signature")
        edges = materialize(
            find_candidate_edges(
                minhashes,
                settings.threshold,
                settings.recall,
                settings.bucket_limit,
                materialize,
            )
        )
        groups = connected_components(edges, materialize).withColumnRenamed(
            "node", "set_id"
        )
        candidates = materialize(
            groups.join(sets.select("set_id", "row", "copies", "n_shingles"), "set_id")
        )
        links = materialize(_links(candidates, texts, settings, materialize))

        clusters = connected_components(
            links.select(col("set_id").alias("a"), col("root").alias("b")), materialize
        )
        link_counts = links.groupBy("set_id").agg(F.sum("partners").alias("partners"))
        linked = sets.join(
            link_counts.join(clusters.withColumnRenamed("node", "set_id"), "set_id"),
            "set_id",
            "left",
        )
        linked = linked.select(
            "fingerprint",
            "row",
            coalesce("component", "set_id").alias("component"),
            (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
        )
        linked = materialize(linked.filter("n_links > 0"))
        heads = linked.groupBy("component").agg(F.min("row").alias("head"))
        return storage.materialize(
            frames.join_aggregates(linked, heads, "component").drop("component", "row"),
            "classes",
        )


def _links(
    candidates: DataFrame,
    texts: DataFrame,
    settings: JoinSettings,
    materialize: frames.Materializer,
) -> DataFrame:
    """Return (`set_id`, `root`, `partners`) rows that count each link within a group once per endpoint."""
    groups = candidates.groupBy("component").agg(
        count("*").alias("n_sets"), _n_blocks(settings)
    )
    large_groups = frames.join_aggregates(
        candidates, groups.filter(col("n_blocks") > _CLIQUE_COST_IN_BLOCKS), "component"
    )
    large_group_texts = materialize(
        _join_texts(materialize(large_groups), texts, settings)
    )
    cliques = materialize(
        find_cliques(large_group_texts, settings.n_words, settings.threshold)
    )
    members = _join_texts(
        materialize(_assign_blocks(candidates, cliques, settings)), texts, settings
    )
    return _verify(_tiles(members), settings).unionByName(clique_links(cliques))


def _n_blocks(settings: JoinSettings) -> Column:
    size_in_blocks = greatest(
        count("*") / settings.block_sets, F.sum("n_shingles") / settings.block_shingles
    )
    return least(ceil(size_in_blocks), count("*")).alias("n_blocks")


def _join_texts(sets: DataFrame, texts: DataFrame, settings: JoinSettings) -> DataFrame:
    joined = frames.join_lookup(
        texts, sets, "row", "inner", settings.max_broadcast_rows
    ).drop("row")
    return joined.dropDuplicates(["set_id"]).withColumn(
        "text", tasks.sanitize_text("text")
    )


def _assign_blocks(
    candidates: DataFrame, cliques: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Hash-partition each group into blocks, with clique blocks last.

    Each set's `block` must be compared with the group's first `n_to_meet` blocks.
    """
    in_clique = col("in_clique")
    n_blocks = col("n_blocks")
    n_non_clique = col("n_loose_blocks")
    sets = candidates.join(
        cliques.select("set_id", lit(True).alias("in_clique")), "set_id", "left"
    )
    block_counts = sets.groupBy("component", "in_clique").agg(_n_blocks(settings))
    groups = block_counts.groupBy("component").agg(
        F.sum(n_blocks).alias("n_blocks"),
        F.sum(when(in_clique, 0).otherwise(n_blocks)).alias("n_loose_blocks"),
    )
    id_hash = xxhash64("set_id")
    block = when(
        in_clique, n_non_clique + pmod(id_hash, n_blocks - n_non_clique)
    ).otherwise(pmod(id_hash, n_non_clique))
    n_to_compare = when(in_clique, n_non_clique).otherwise(n_blocks)
    members = frames.join_aggregates(sets, groups, "component").filter(n_to_compare > 0)
    return members.select(
        "component",
        "set_id",
        "row",
        "copies",
        block.alias("block"),
        n_to_compare.alias("n_to_meet"),
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate each set once per block it is compared with, so every pair to be compared shares one tile."""
    exploded = members.withColumn(
        "other_block", explode(sequence(lit(0), col("n_to_meet") - 1))
    ).drop("n_to_meet")
    block_cols = "block", "other_block"
    return exploded.withColumns(
        {"first_block": least(*block_cols), "second_block": greatest(*block_cols)}
    )


def _verify(tiles: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compare the sets in each tile, returning each linked set's matching row count (`partners`) and component `root`."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in tasks.rebatch_by_group(batches, *_TILE_KEYS):
            text_offsets = ragged.from_strings(batch["text"])[1]
            for first, last in ragged.iter_row_ranges(
                text_offsets[offsets], tasks.MAX_CHUNK_BYTES
            ):
                bounds = offsets[first : last + 1]
                yield _find_links_in_tiles(
                    batch[bounds[0] : bounds[-1]], bounds - bounds[0], settings
                )

    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block"
    )
    return sorted_tiles.mapInArrow(
        compare_tiles, "set_id long, root long, partners long"
    )


def _find_links_in_tiles(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, settings: JoinSettings
) -> pa.RecordBatch:
    hashes, offsets = shingles.shingle_hashes(batch["text"], settings.n_words)
    ids, copies, block, other_block = (
        batch[name].to_numpy() for name in ("set_id", "copies", "block", "other_block")
    )
    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    for start, stop in pairwise(tile_offsets):
        tile = slice(start, stop)
        # When a block is compared with itself, both slices cover the whole tile.
        left = slice(np.count_nonzero(block[tile] <= other_block[tile]))
        right = slice(np.count_nonzero(block[tile] < other_block[tile]), None)
        bounds = offsets[start : stop + 1]
        similarity = shingles.jaccard_matrix(
            hashes[bounds[0] : bounds[-1]], bounds - bounds[0], left, right
        )
        adjacency = np.triu(similarity >= settings.threshold, 1 - right.start)
        link_counts[tile][left] += adjacency @ copies[tile][right]
        link_counts[tile][right] += copies[tile][left] @ adjacency
        a, b = np.nonzero(adjacency)
        union_edges(roots, start + a, start + right.start + b)
    return pa.record_batch(
        {"set_id": ids, "root": ids[roots], "partners": link_counts}
    ).filter(link_counts > 0)
