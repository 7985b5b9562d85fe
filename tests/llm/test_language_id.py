import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when, xxhash64

from castline.llm import queries, samples
from castline.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_dataframe,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support import read_stored_rows


def make_labelled_documents(
    n_per_language: int, seed: int, n_words: int = 30
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (i, generate_text(rng, n_words, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * n_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "tari noke", "aa"),
        (900, None, "aa"),
        (901, "123", "zz"),
        (902, "schung", None),
    ]
    return train_language_model(
        with_conflicting_columns(
            make_dataframe(spark, make_labelled_documents(60, 0) * 2 + edge_cases),
            "label",
            "draw",
            "place",
        )
    )


def test_unseen_texts_are_identified_and_accepted(model):
    assert model.languages == ("aa", "bb", "cc")
    predictions = [
        (model.verdict(text), lang)
        for _, text, lang in make_labelled_documents(100, 1, n_words=8)
    ]
    assert all(
        predicted == lang and not rejected
        for (predicted, _, rejected), lang in predictions
    )


def test_single_word_scores_are_calibrated(model):
    predictions = [
        (model.verdict(text), lang)
        for _, text, lang in make_labelled_documents(300, 2, n_words=1)
    ]
    accuracy = np.mean([predicted == lang for (predicted, _, _), lang in predictions])
    assert np.mean([score for (_, score, _), _ in predictions]) == pytest.approx(
        accuracy, abs=0.1
    )


def test_prediction_uses_full_text_not_just_prefix(model):
    rng = random.Random(3)
    assert (
        model.verdict(
            generate_text(rng, 10_000, "aa") + " " + generate_text(rng, 40_000, "bb")
        )[0]
        == "bb"
    )


def test_unknown_script_is_assigned_known_language_but_rejected(model):
    lang, _, rejected = model.verdict(
        "Это совсем другой язык, которого модель никогда не видела"
    )
    assert lang in model.languages and rejected


def test_edge_case_rows_get_predictions(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15 🙂", "\N{COMBINING ACUTE ACCENT}"] * 2
    docs = with_conflicting_columns(
        make_dataframe(spark, [(None, text) for text in texts]), "score", "rejected"
    )
    rows = identify_languages(docs, model).collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    identified_df = drop_unidentified(docs, model)
    assert identified_df.schema == docs.schema
    assert [row.text for row in identified_df.collect()] == [
        row.text for row in rows if not row.rejected
    ]


def test_model_without_training_data_rejects_only_texts_without_letters(spark):
    empty_df = make_dataframe(spark, [])
    model = train_language_model(empty_df)
    assert [model.verdict("words"), model.verdict("123")] == [
        ("und", 0, False),
        ("und", 0, True),
    ]
    assert identify_languages(empty_df, model).collect() == []


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    label = when(col("id") < 7, "rare").otherwise("common").alias("label")
    results = []
    for n_partitions in (1, 5):
        df = spark.range(0, 20_000, 1, n_partitions).select(
            "id", label, xxhash64("id").alias("draw")
        )
        results.append(
            sorted(samples.balanced_sample(df, samples.label_counts(df), 400).collect())
        )
    assert results[0] == results[1]
    assert [row.label for row in results[0]] == ["rare"] * 7 + ["common"] * 200


def test_query_excludes_held_out_rows_from_training(spark, tmp_path):
    is_held_out = [zlib.crc32(str(i).encode()) % 4 == 2 for i in range(120)]
    docs = make_labelled_documents(40, 4)
    mislabelled = [
        (i, text, "xx" if is_held_out[i] else lang) for i, text, lang in docs
    ]
    write_table(tmp_path, "documents", mislabelled, DOCUMENTS_SCHEMA)
    actual = (
        queries.document_languages(spark, str(tmp_path))
        .select("doc_id", "held_out", "lang_pred")
        .collect()
    )
    assert sorted(actual) == [(i, is_held_out[i], lang) for i, _, lang in docs]


def test_held_out_accuracy_on_sample_corpus(spark, data):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(data, "documents")
    }
    rows = queries.document_languages(spark, data).collect()
    assert (
        len(rows) == len(true_labels) and np.mean([row.rejected for row in rows]) < 0.01
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
