"""In-memory components of the vector index: balanced clustering, centroid graph search, and posting list assignment.

Vectors and centroids are L2-normalized. Distances are cosine distances, equal to half the squared Euclidean distance.
"""

import numpy as np

from castline.llm import ragged

_NEAR_LINKS, _FAR_LINKS = 16, 4
_SPLIT_STEPS, _REFINE_STEPS = 4, 6
_MAX_CHUNK_ELEMENTS = 2**21
# Added to every distance so that distance ratios stay defined when a vector equals a centroid.
_MIN_DISTANCE = 1e-3


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def fit_balanced_centroids(
    sample: np.ndarray, n_lists: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centroids whose clusters are roughly equal in size.

    The sample is recursively bisected using 2-means with fixed split sizes. K-means then refines the leaf centroids,
    adding a distance penalty to large clusters to keep them balanced.
    """
    leaves = []
    stack = [(np.arange(len(sample)), min(n_lists, len(sample)))]
    while stack:
        members, n_leaves = stack.pop()
        vectors = sample[members]
        if n_leaves == 1:
            leaves.append(vectors.mean(axis=0))
            continue
        split = len(members) * (n_leaves // 2) // n_leaves
        direction = rng.standard_normal(sample.shape[1], np.float32)
        for _ in range(_SPLIT_STEPS):
            order = np.argpartition(vectors @ direction, split)
            direction = vectors[order[split:]].mean(axis=0) - vectors[
                order[:split]
            ].mean(axis=0)
        stack += [
            (members[order[:split]], n_leaves // 2),
            (members[order[split:]], n_leaves - n_leaves // 2),
        ]

    centroids, penalty = normalize_rows(np.array(leaves)), np.zeros(
        len(leaves), np.float32
    )
    for _ in range(_REFINE_STEPS):
        chunks = _chunk_vectors(sample, len(centroids))
        nearest = np.concatenate(
            [(chunk @ centroids.T - penalty).argmax(axis=1) for chunk in chunks]
        )
        sums = centroids.copy()
        np.add.at(sums, nearest, sample)
        relative_sizes = (
            np.bincount(nearest, minlength=len(centroids))
            * len(centroids)
            / len(sample)
        )
        centroids, penalty = normalize_rows(sums), (
            0.02 * np.minimum(relative_sizes, 3)
        ).astype(np.float32)
    return centroids


class CentroidGraph:
    """Graph linking each centroid to its nearest neighbours, a few random ones, and the next one (for connectivity)."""

    def __init__(self, centroids: np.ndarray, rng: np.random.Generator) -> None:
        self.centroids = centroids
        n = len(centroids)
        n_near = min(_NEAR_LINKS + 1, n)
        near = [
            np.argpartition(chunk @ centroids.T, -n_near)[:, -n_near:].copy()
            for chunk in _chunk_vectors(centroids, n)
        ]
        far = rng.integers(n, size=(n, _FAR_LINKS))
        self._links = np.column_stack(
            [np.concatenate(near), far, np.roll(np.arange(n), -1)]
        )

    def search(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's `beam_width` approximate nearest centroids and their distances, nearest first."""
        beam_width = min(beam_width, len(self.centroids))
        row_size = (
            len(self.centroids)
            + min(self._links.shape[1] * beam_width // 4, len(self.centroids))
            * vectors.shape[1]
        )
        results = [
            self._walk(chunk.astype(np.float32), beam_width)
            for chunk in _chunk_vectors(vectors, row_size)
        ]
        return tuple(map(np.concatenate, zip(*results)))

    def _walk(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched beam search, expanding each vector's best unexpanded centroids on every iteration."""
        n = len(self.centroids)
        all_rows = np.arange(len(vectors))[:, None]
        entries = np.arange(beam_width) * n // beam_width
        beam = np.tile(entries, (len(vectors), 1))
        cosines = np.einsum("ij,kj->ik", vectors, self.centroids[entries])
        visited, expanded = np.zeros((2, len(vectors), n), bool)
        visited[:, entries] = True
        while True:
            order = np.argsort(-cosines, axis=1, kind="stable")[:, :beam_width]
            beam = beam[all_rows, order]
            cosines = cosines[all_rows, order]
            frontier = ~expanded[all_rows, beam]
            rows, cols = np.nonzero(
                frontier & (frontier.cumsum(axis=1) <= max(beam_width // 4, 1))
            )
            if not len(rows):
                return beam, np.maximum(1 - cosines, 0) + _MIN_DISTANCE
            expanded[rows, beam[rows, cols]] = True

            flat_indices = (rows[:, None] * n + self._links[beam[rows, cols]]).ravel()
            flat_indices = np.sort(flat_indices[~visited.ravel()[flat_indices]])
            rows, neighbours = np.divmod(
                flat_indices[ragged.find_run_offsets(flat_indices)[:-1]], n
            )
            visited[rows, neighbours] = True
            n_neighbours = np.bincount(rows, minlength=len(vectors))
            cols = beam_width + ragged.concat_ranges(0, n_neighbours)
            padding = ((0, 0), (0, n_neighbours.max()))
            beam = np.pad(beam, padding)
            cosines = np.pad(cosines, padding, constant_values=-np.inf)
            beam[rows, cols] = neighbours
            cosines[rows, cols] = np.einsum(
                "ij,ij->i", vectors[rows], self.centroids[neighbours]
            )

    def home_lists(
        self, vectors: np.ndarray, replicas: int, max_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each vector to posting lists, returned as values and offsets.

        A vector goes to up to `replicas` lists: the nearest, then others within `max_ratio` times that distance. A list
        is skipped if its centroid is closer to a selected one than to the vector, as a query would probe both anyway.
        """
        candidates, distances = self.search(vectors, max(4 * replicas, 16))
        selected = np.zeros(candidates.shape, bool)
        eligible = distances <= max_ratio * distances[:, :1]
        for _ in range(replicas):
            rows = np.flatnonzero(eligible.any(axis=1))
            nearest = eligible[rows].argmax(axis=1)
            selected[rows, nearest], eligible[rows, nearest] = True, False
            last_selected = self.centroids[candidates[rows, nearest]]
            for col in range(candidates.shape[1]):
                centroid_distances = 1 - np.einsum(
                    "ij,ij->i", last_selected, self.centroids[candidates[rows, col]]
                )
                eligible[rows, col] &= (
                    centroid_distances + _MIN_DISTANCE >= distances[rows, col]
                )
        return candidates[selected], ragged.lengths_to_offsets(selected.sum(axis=1))


def _chunk_vectors(vectors: np.ndarray, elements_per_vector: int) -> list[np.ndarray]:
    chunk_size = max(_MAX_CHUNK_ELEMENTS // elements_per_vector, 1)
    return [
        vectors[start : start + chunk_size]
        for start in range(0, max(len(vectors), 1), chunk_size)
    ]
