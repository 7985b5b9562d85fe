"""Random forest regression trained on cached blocks of binned rows.

In MLlib every partition shuffles a histogram for every node of every tree, which for a deep forest far exceeds the
size of the input. Here each task processes a tile, made of a group of partitions (a stripe) and a subset of the trees
(a share), and aggregates its histograms locally. Thresholds, row and feature sampling and split selection match MLlib.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.ml import Transformer, regression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from castline.operators.binning import (
    bin_features,
    cached,
    find_split_thresholds,
    is_continuous,
    settle_worker,
    variance,
)
from castline.operators.forest_draws import (
    FeatureSubsetSampler,
    bagged_row_dtype,
    build_bagged_rows,
    decode_bagged_rows,
    get_tree_iteration_order,
)
from castline.sources.ensembles import NODE_SCHEMA, read_large_forest, write_ensemble
from castline.sources.shipping import ship_package
from castline.sources.storage import create_scratch_folder

# Measured as rows times trees. Smaller fits finish quickly in MLlib, without the cost of building blocks and storing nodes.
MIN_DRAWS_FOR_BLOCKS = 5_000_000
# Approximate maximum number of rows a task scans. It holds one input partition in memory at a time.
STRIPE_ROWS = 8_000_000

# Bin indices must fit in one byte.
_MAX_BINS = 256

# Rows whose `feature` bin is at most `cut` go to node `left`, and the rest go to `left + 1`. A leaf points
# to itself. `moments` holds the count, sum and sum of squares of the node's labels.
_NODE_DTYPE = np.dtype(
    [
        ("left", "i4"),
        ("feature", "i4"),
        ("cut", "u1"),
        ("depth", "u1"),
        ("gain", "f8"),
        ("moments", "f8", (3,)),
    ]
)


@dataclass(frozen=True)
class _RowBlock:
    """Consecutive rows of a partition. `bins` has shape (rows, features); `counts` holds bootstrap counts per tree."""

    partition: int
    bins: np.ndarray
    labels: np.ndarray
    counts: dict[int, np.ndarray]


@dataclass(frozen=True)
class _TreeState:
    """A tree's `nodes`, the indices of those to try splitting in this pass (`places`), and their sampled `features`."""

    nodes: np.ndarray
    places: np.ndarray
    features: np.ndarray


class RandomForestRegressor(regression.RandomForestRegressor):
    """MLlib's estimator with a fast path for bootstrapped trees that sample one third of the continuous features.

    Small fits and other settings, such as weights, fall back to MLlib. The fast path returns large forests
    as a `StoredForest`, which supports scoring and pipeline persistence like MLlib's model.
    """

    def _fit(self, dataset: DataFrame) -> Transformer:
        n_rows = dataset.count()
        if n_rows * self.getNumTrees() < MIN_DRAWS_FOR_BLOCKS or not self._suits_blocks(
            dataset
        ):
            return super()._fit(dataset)
        spark = dataset.sparkSession
        path = create_scratch_folder(spark, "bagged")
        ship_package(spark)
        n_features = len(dataset.select(self.getFeaturesCol()).first()[0])
        label = coalesce(col(self.getLabelCol()).cast("double"), lit(math.nan))
        df = dataset.select(
            concat(vector_to_array(col(self.getFeaturesCol())), array(label)).alias(
                "cells"
            )
        )
        features_df = df.select(*(col("cells")[k] for k in range(n_features)))
        cuts = find_split_thresholds(
            features_df, n_rows, self.getMaxBins(), self.getSeed()
        )
        n_stripes = min(math.ceil(n_rows / STRIPE_ROWS), df.rdd.getNumPartitions())
        with cached(self._tiles(df, cuts, n_stripes)) as tiles:
            trees = self._grow(
                spark,
                tiles,
                np.array([len(thresholds) + 1 for thresholds in cuts]),
                n_stripes,
            )
        nodes = spark.sparkContext.parallelize(enumerate(trees)).flatMap(
            partial(_to_mllib_node_rows, cuts)
        )
        nodes = spark.createDataFrame(nodes, NODE_SCHEMA, verifySchema=False)
        del trees
        write_ensemble(
            nodes,
            [1.0] * self.getNumTrees(),
            "RandomForestRegressionModel",
            self,
            n_features,
            path,
        )
        return read_large_forest(
            spark, path
        ) or regression.RandomForestRegressionModel.load(path)

    def _suits_blocks(self, dataset: DataFrame) -> bool:
        return (
            is_continuous(dataset, self.getFeaturesCol())
            and self.getBootstrap()
            and self.getNumTrees() > 1
            and self.getFeatureSubsetStrategy() in ("auto", "onethird")
            and self.getImpurity() == "variance"
            and not (self.isSet("weightCol") or self.getLeafCol())
            and self.getMinWeightFractionPerNode() == 0
            and min(
                self.getMaxDepth(),
                self.getMinInstancesPerNode(),
                self.getMaxMemoryInMB(),
            )
            > 0
            and self.getMinInfoGain() >= 0
            and 0 < self.getSubsamplingRate() <= 1
            and 1 < self.getMaxBins() <= _MAX_BINS
        )

    def _tiles(self, df: DataFrame, cuts: list[list[float]], n_stripes: int) -> RDD:
        """Build one partition of blocks per stripe and tree subset, with just enough subsets to use all cores."""
        n_shares = min(
            math.ceil(df.sparkSession.sparkContext.defaultParallelism / n_stripes),
            self.getNumTrees(),
        )
        # A pass that cannot fit a whole level takes consecutive trees in this order, so round-robin balances the load.
        tree_order = get_tree_iteration_order(
            df.sparkSession, range(self.getNumTrees())
        )
        shares = [tree_order[share_idx::n_shares] for share_idx in range(n_shares)]
        layout = bagged_row_dtype(len(cuts) + 1, self.getNumTrees())
        stripe_id = floor(
            spark_partition_id().cast("long") * n_stripes / df.rdd.getNumPartitions()
        )
        return (
            build_bagged_rows(df, layout, self.getSubsamplingRate(), self.getSeed())
            .select(
                stripe_id, spark_partition_id(), monotonically_increasing_id(), "bag"
            )
            .mapInArrow(
                partial(_pack_blocks, cuts, layout, shares),
                "tile int, position long, block binary",
            )
            .repartitionById(n_stripes * n_shares, "tile")
            .sortWithinPartitions("position")
            .rdd.map(lambda row: pickle.loads(row.block))
        )

    def _grow(
        self, spark: SparkSession, tiles: RDD, n_bins: np.ndarray, n_stripes: int
    ) -> list[np.ndarray]:
        """Grow each tree's nodes. A pass pops as many nodes off the stack as have histograms within `maxMemoryInMB`."""
        trees = [
            _make_leaves(0, np.zeros(1), np.zeros((1, 3)))
            for _ in range(self.getNumTrees())
        ]
        node_stack = np.array([(tree_id, 0) for tree_id in reversed(range(len(trees)))])
        sampler = FeatureSubsetSampler(
            len(n_bins), math.ceil(len(n_bins) / 3), self.getSeed()
        )
        max_total_bins = (
            self.getMaxMemoryInMB() * 2**20 // _NODE_DTYPE["moments"].itemsize
        )
        while len(node_stack):
            features = sampler.peek(len(node_stack))
            n_selected = max(
                1,
                np.searchsorted(
                    n_bins[features].sum(axis=1).cumsum(), max_total_bins, "right"
                ),
            )
            # The first node that does not fit consumes a feature sample and is resampled in a later pass.
            sampler.skip(min(n_selected + 1, len(node_stack)))
            (tree_ids, node_idx), features = (
                node_stack[:n_selected].T,
                features[:n_selected],
            )
            growths = {
                tree_id: _TreeState(
                    trees[tree_id],
                    node_idx[tree_ids == tree_id],
                    features[tree_ids == tree_id],
                )
                for tree_id in get_tree_iteration_order(
                    spark, np.unique(tree_ids).tolist()
                )
            }
            updated_trees = self._pass(tiles, growths, n_bins, n_stripes)
            next_nodes = []
            for tree_id in growths:
                n_before, trees[tree_id] = len(trees[tree_id]), updated_trees[tree_id]
                leaves = trees[tree_id][n_before:]
                can_split = (leaves["depth"] < self.getMaxDepth()) & (
                    abs(variance(leaves["moments"].T)) >= math.ulp(1.0)
                )
                next_nodes.append(
                    np.column_stack(
                        [np.full(can_split.sum(), tree_id), leaves["left"][can_split]]
                    )
                )
            node_stack = np.concatenate(
                [np.concatenate(next_nodes)[::-1], node_stack[n_selected:]]
            )
        return trees

    def _pass(
        self,
        tiles: RDD,
        growths: dict[int, _TreeState],
        n_bins: np.ndarray,
        n_stripes: int,
    ) -> dict:
        """Run one training pass and return the updated trees. Histograms are shuffled only with multiple stripes."""
        states_bc = tiles.context.broadcast(growths)
        try:
            histograms = tiles.mapPartitionsWithIndex(
                partial(_compute_histograms, states_bc, max(2, n_bins.max()))
            )
            parts = (
                histograms.groupByKey(len(growths))
                if n_stripes > 1
                else histograms.mapValues(lambda part: [part])
            )
            split = partial(
                _split_nodes,
                states_bc,
                n_bins > 1,
                self.getMinInstancesPerNode(),
                self.getMinInfoGain(),
            )
            return parts.map(split).collectAsMap()
        finally:
            states_bc.destroy()


def _make_leaves(start_idx: int, depths: np.ndarray, moments: np.ndarray) -> np.ndarray:
    leaves = np.zeros(len(depths), _NODE_DTYPE)
    leaves["left"], leaves["cut"] = start_idx + np.arange(len(leaves)), _MAX_BINS - 1
    leaves["depth"], leaves["moments"] = depths, moments
    return leaves


def _pack_blocks(
    cuts: list[list[float]],
    layout: np.dtype,
    shares: list[list[int]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stripe_id, partition_id, position = (
            column[0].as_py() for column in batch.columns[:3]
        )
        values, counts = decode_bagged_rows(batch["bag"], layout)
        bins = bin_features(values[:-1], values[-1], cuts).T.copy()
        labels = values[-1].copy()
        for share_idx, tree_ids in enumerate(shares):
            block = _RowBlock(
                partition_id,
                bins,
                labels,
                {tree_id: counts[tree_id] for tree_id in tree_ids},
            )
            tile = pa.array([stripe_id * len(shares) + share_idx], pa.int32())
            yield pa.record_batch(
                [tile, [position], [pickle.dumps(block)]], ["tile", "position", "block"]
            )


def _compute_histograms(
    growths: Broadcast, n_bins: int, tile: int, blocks: Iterable[_RowBlock]
) -> Iterator[tuple]:
    """Yield label statistics for each active tree's sampled rows, indexed by moment, sampled feature, node and bin.

    Floating-point rounding breaks ties between splits, so partitions are summed separately and then added in order.
    """
    settle_worker()
    counts, sums = {}, {}
    for _, partition_blocks in groupby(blocks, lambda block: block.partition):
        partition_blocks = list(partition_blocks)
        for tree_id in partition_blocks[0].counts.keys() & growths.value.keys():
            state = growths.value[tree_id]
            shape = (state.features.shape[1], len(state.places) * n_bins)
            if tree_id not in counts:
                counts[tree_id], sums[tree_id] = np.zeros(shape), np.zeros(
                    shape, complex
                )
            sums[tree_id] += _tally(partition_blocks, tree_id, state, counts[tree_id])
    for tree_id in list(counts):
        packed_sums = sums.pop(tree_id)
        moments = np.array([counts.pop(tree_id), packed_sums.real, packed_sums.imag])
        yield tree_id, (tile, moments.reshape(3, len(packed_sums), -1, n_bins))


def _tally(
    blocks: list[_RowBlock], tree_id: int, state: _TreeState, counts: np.ndarray
) -> np.ndarray:
    """Add a tree's sampled rows to `counts` in place, and return the per-bin sums of labels and squared labels."""
    left, feature = (state.nodes[name].astype(np.intp) for name in ("left", "feature"))
    cut = state.nodes["cut"].copy()
    sampled_features = state.features.astype(np.intp)
    slots = np.full(len(left), -1)
    slots[state.places] = np.arange(len(state.places))
    depth = state.nodes["depth"][state.places].max()
    sums = np.zeros(counts.shape, complex)
    for block in blocks:
        rows = np.flatnonzero(block.counts[tree_id] > 0)
        bins = block.bins.ravel()
        starts = rows * block.bins.shape[1]
        node_idx = np.zeros(len(rows), np.intp)
        for _ in range(depth):
            node_idx = _take_unchecked(left, node_idx) + (
                _take_unchecked(bins, starts + _take_unchecked(feature, node_idx))
                > _take_unchecked(cut, node_idx)
            )
        node_idx = _take_unchecked(slots, node_idx)
        if len(active_idx := np.flatnonzero(node_idx >= 0)) < len(rows):
            rows = _take_unchecked(rows, active_idx)
            starts = _take_unchecked(starts, active_idx)
            node_idx = _take_unchecked(node_idx, active_idx)
        weights = _take_unchecked(block.counts[tree_id], rows).astype(float)
        labels = _take_unchecked(block.labels, rows)
        # Pack each label and its square into a complex number to accumulate both in one operation.
        packed_moments = np.empty(len(rows), complex)
        packed_moments.real = weighted_labels = weights * labels
        packed_moments.imag = weighted_labels * labels
        offsets = node_idx * (counts.shape[1] // len(state.places))
        # Gather all of a row's sampled bins together, since a block of wide rows does not fit in the CPU cache.
        flat_idx = sampled_features.take(node_idx, axis=0)
        flat_idx += starts.repeat(sampled_features.shape[1]).reshape(flat_idx.shape)
        for feature_idx, feature_bins in enumerate(_take_unchecked(bins, flat_idx).T):
            histogram_idx = offsets + feature_bins
            np.add.at(counts[feature_idx], histogram_idx, weights)
            np.add.at(sums[feature_idx], histogram_idx, packed_moments)
    return sums


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at indices known to be in range. NumPy's wrap mode is faster than bounds checking."""
    return values.take(indices, mode="wrap")


def _split_nodes(
    growths: Broadcast,
    has_cuts: np.ndarray,
    min_rows: int,
    min_gain: float,
    parts: tuple,
) -> tuple:
    """Split each active node at the threshold that most reduces variance, if any, and return the updated tree."""
    tree_id, histograms = parts
    state = growths.value[tree_id]
    nodes, slots = state.nodes.copy(), np.arange(len(state.places))
    cumulative = (
        reduce(add, (histogram for _, histogram in sorted(histograms)))
        .swapaxes(1, 2)
        .cumsum(axis=3)
    )
    left = cumulative[..., :-1]
    right = cumulative[..., -1:] - cumulative[..., :-1]
    can_split = has_cuts[state.features]
    # Reuse the moments from the parent's split, unless the node is the root or sampled only constant features.
    to_recompute = slots[(state.places == 0) | ~can_split.any(axis=1)]
    nodes["moments"][state.places[to_recompute]] = (left[..., 0] + right[..., 0])[
        :, to_recompute, can_split[to_recompute].argmax(axis=1)
    ].T
    moments = nodes["moments"][state.places].T[..., None, None]
    n_rows = np.maximum(moments[0], 1)
    gains = (
        variance(moments)
        - left[0] / n_rows * variance(left)
        - right[0] / n_rows * variance(right)
    )
    gains = np.where(
        (np.minimum(left[0], right[0]) >= min_rows) & (gains >= min_gain), gains, 0
    )
    best_splits = (
        slots,
        *divmod(gains.reshape(len(slots), -1).argmax(axis=1), gains.shape[2]),
    )
    slots, feature_idx, cuts = (index[gains[best_splits] > 0] for index in best_splits)
    node_idx = state.places[slots]
    nodes["left"][node_idx], nodes["gain"][node_idx] = (
        len(nodes) + 2 * np.arange(len(slots)),
        gains[slots, feature_idx, cuts],
    )
    nodes["feature"][node_idx], nodes["cut"][node_idx] = (
        state.features[slots, feature_idx],
        cuts,
    )
    child_moments = np.hstack(
        [side[:, slots, feature_idx, cuts].T for side in (left, right)]
    ).reshape(-1, 3)
    return tree_id, np.concatenate(
        [
            nodes,
            _make_leaves(
                len(nodes), nodes["depth"][node_idx].repeat(2) + 1, child_moments
            ),
        ]
    )


def _to_mllib_node_rows(
    cuts: list[list[float]], tree: tuple[int, np.ndarray]
) -> Iterator[tuple]:
    """Yield nodes in MLlib's storage format: numbered depth first, merging sibling leaves with equal predictions."""
    tree_id, nodes = tree
    left_children, features, bins, _, gains, moments = (
        nodes[name].tolist() for name in _NODE_DTYPE.names
    )
    means = [total / count if count else 0.0 for count, total, _ in moments]
    variances = variance(nodes["moments"].T).tolist()
    subtree_sizes = [1] * len(nodes)
    for idx, left in reversed(list(enumerate(left_children))):
        if (
            left != idx
            and subtree_sizes[left] == subtree_sizes[left + 1] == 1
            and means[left] == means[left + 1]
        ):
            means[idx] = means[left]
        elif left != idx:
            subtree_sizes[idx] += subtree_sizes[left] + subtree_sizes[left + 1]
    node_stack = [(0, 0)]
    while node_stack:
        idx, node_id = node_stack.pop()
        summary = (
            node_id,
            means[idx],
            variances[idx],
            moments[idx],
            int(moments[idx][0]),
        )
        if subtree_sizes[idx] == 1:
            yield tree_id, (*summary, -1.0, -1, -1, (-1, [], -1))
        else:
            left, feature = left_children[idx], features[idx]
            right_id = node_id + 1 + subtree_sizes[left]
            yield tree_id, (
                *summary,
                gains[idx],
                node_id + 1,
                right_id,
                (feature, [cuts[feature][bins[idx]]], -1),
            )
            node_stack += [(left + 1, right_id), (left, node_id + 1)]
