import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from castline.llm import frames, jaccard_join, queries, queries_sql, shingles
from castline.llm.components import connected_components
from castline.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql

# Force the large-data code paths: buckets are split, groups are tiled, and nothing is broadcast.
LOW_LIMIT_SETTINGS = JoinSettings(bucket_limit=25, block_sets=8, max_broadcast_rows=0)


def shingle_set(text: str | None, n: int = 5) -> set[tuple]:
    words = (text or "").lower().split()
    return (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def brute_force(docs: list[tuple]) -> list[tuple]:
    """Compare all pairs and return (id, lowest id in cluster, link count, index of cluster's first row) per row."""
    sets, clusters, n_links = (
        [shingle_set(text) for _, text in docs],
        list(range(len(docs))),
        Counter(),
    )
    for i, j in combinations(range(len(docs)), 2):
        if sets[i] and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8:
            n_links.update((i, j))
            low, high = sorted((clusters[i], clusters[j]))
            clusters = [low if cluster == high else cluster for cluster in clusters]
    ids = [
        [
            doc[0]
            for doc, other in zip(docs, clusters)
            if other == cluster and doc[0] is not None
        ]
        for cluster in clusters
    ]
    return [
        (doc[0], min(ids[i], default=None), n_links[i], clusters[i])
        for i, doc in enumerate(docs)
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(0)
    template = generate_text(rng, 200)
    passage = generate_text(rng, 30)
    chain = [generate_text(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    numbers = [str(n) for n in range(15)]
    texts = [
        *chain,
        *(apply_random_edits(rng, template, rng.randint(1, 4)) for _ in range(40)),
        *(f"{passage} {generate_text(rng, 60)}" for _ in range(60)),
        *[generate_text(rng, 50)] * 100,
        # Pairs with Jaccard similarities of exactly 8/10 and 8/11.
        *(" ".join(numbers[:n]) for n in (12, 14)),
        *(" x".join(["", *numbers[:n]]) for n in (12, 15)),
        *["Few words", "few\n  WORDS ", "few words more"],
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    return [
        *rows,
        *rows[:30],
        (None, chain[0]),
        (None, "only null ids"),
        (None, "Only null ids"),
        (3, "id twice"),
    ]


@pytest.mark.parametrize("settings", [JoinSettings(), LOW_LIMIT_SETTINGS])
def test_clusters_and_link_counts_match_brute_force(spark, docs, settings):
    actual = cluster_near_duplicates(
        with_conflicting_columns(
            make_dataframe(spark, docs), "row", "class_id", "signed"
        ),
        settings,
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(row[:3] for row in brute_force(docs))


def test_dense_clusters_are_counted_exactly_and_verified_only_against_borderline_docs(
    spark, monkeypatch
):
    rng = random.Random(2)
    form = generate_text(rng, 150)
    letter = generate_text(rng, 150)
    forms, letters = (
        [f"{template} number {n}" for n in range(200)] for template in (form, letter)
    )
    borderline_texts = [
        apply_random_edits(rng, letter, n_edits) for n_edits in (2, 2, 3, 3, 4, 4, 5)
    ]
    docs = list(
        enumerate(
            [
                *forms,
                *forms[:20],
                *letters,
                *letters[:5],
                *borderline_texts,
                *borderline_texts[:2],
            ]
        )
    )
    n_tiles = Counter()
    original_verify = jaccard_join._verify

    def spy_on_verify(tiles, settings):
        n_tiles.update(row.text for row in tiles.collect())
        return original_verify(tiles, settings)

    monkeypatch.setattr(jaccard_join, "_verify", spy_on_verify)
    actual = cluster_near_duplicates(
        make_dataframe(spark, docs), JoinSettings(block_sets=8)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(row[:3] for row in brute_force(docs))
    assert {n_tiles[text] for text in forms} == {0}
    assert {n_tiles[text] for text in letters} == {1}


def test_deduplication_keeps_one_row_per_cluster(spark, docs):
    input_df = with_conflicting_columns(
        make_dataframe(spark, docs), "row", "document", "is_head"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    cluster_ids = {
        first_row: cluster_id for _, cluster_id, _, first_row in brute_force(docs)
    }
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        cluster_ids.values()
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_dataframe(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data):
    assert_matches_sql(
        queries.near_duplicate_classes(spark, data),
        data,
        queries_sql.NEAR_DUPLICATE_CLASSES,
    )


@pytest.mark.parametrize("n_words", [1, 5])
def test_jaccard_matrix_is_exact_and_minhash_approximates_it(n_words):
    rng = random.Random(1)
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 3))
        for text in [generate_text(rng, n) for n in (3, 9, 40, 900)] * 5
    ]
    sets = [shingle_set(text, n_words) for text in texts]
    expected = np.array([[len(a & b) / len(a | b) for b in sets] for a in sets])
    hashes, offsets = shingles.shingle_hashes(pa.array(texts), n_words)
    assert (
        shingles.jaccard_matrix(hashes, offsets, slice(None), slice(None)) == expected
    ).all()
    signatures = shingles.minhash_signatures(hashes, offsets)
    np.testing.assert_allclose(
        (signatures[:, None] == signatures).mean(axis=2), expected, atol=0.15
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    groups = [range(60), range(1000, 1100), range(2000, 2002)]
    edges = [*pairwise(groups[0]), *((1099, leaf) for leaf in groups[1]), (2001, 2000)]
    with frames.scratch_tables("test") as materialize:
        component_by_node = dict(
            connected_components(
                make_dataframe(spark, edges, "a long, b long"),
                materialize,
                task_edges=20,
            ).collect()
        )
    component_ids = [{component_by_node[node] for node in group} for group in groups]
    assert all(
        len(ids) == 1 and min(ids) in group for ids, group in zip(component_ids, groups)
    )


@pytest.mark.parametrize("setting", [{"threshold": 0}, {"recall": 1}, {"n_words": 0}])
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        JoinSettings(**setting)
