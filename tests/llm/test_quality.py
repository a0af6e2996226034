import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from tastegrid.llm.boosting import fit_forest
from tastegrid.llm.quality import assess_quality, fit_quality_model, filter_by_quality
from tastegrid.llm.queries import document_quality
from tastegrid.llm.queries_sql import BASE_QUALITY_COUNTS
from tastegrid.llm.tables import read_table
from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    documents,
    make_edge_case_documents,
    prose,
    table,
    split_words,
)
from tests.support.compare import assert_rows, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * repeats > len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def test_job_counts_match_reference_sql(spark, sample):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    result_df = document_quality(spark, sample)
    assert_rows(
        result_df.select("doc_id", *COUNT_COLUMNS),
        conn.execute(BASE_QUALITY_COUNTS).fetchall(),
    )
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("mapped(") == 1
    )


def test_edge_case_counts_and_base_rule_fallback_without_valid_labels(
    spark, configured
):
    rng = random.Random(2)
    noisy_texts = (
        "".join(rng.choices(["a", "b|", "É", " ", "\n", "\r"], k=200))
        for _ in range(40)
    )
    half_repeated = "p q r s t " * 6 + " ".join(map(str, range(30)))
    rows = [
        *make_edge_case_documents(),
        *enumerate([*noisy_texts, half_repeated, half_repeated[:-3], "a b c", "a b c"]),
    ]
    docs_df = documents(spark, rows)
    with configured(SMALL_BATCH_CONF):
        invalid_labels_df = table(
            spark, [(None, 1), (1, None), (2, 7), (-1, 0)], LABELS_SCHEMA
        )
        model = fit_quality_model(docs_df, invalid_labels_df)
        result_df = assess_quality(docs_df, model)
        expected = [
            (i, *reference_quality_counts(text), not reference_quality_counts(text)[-1])
            for i, text in rows
        ]
        assert_rows(result_df.select("doc_id", *COUNT_COLUMNS, "kept"), expected)
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert filter_by_quality(docs_df, model).schema == docs_df.schema


def test_predicts_held_out_labels(spark, sample):
    docs_df, labels_df = (
        read_table(spark, sample, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df.where("doc_id % 3 > 0"))
    scored_df = assess_quality(docs_df, model).join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    )
    confusion = Counter(
        collect_rows(scored_df.where("NOT base_failed").select("quality", "kept"))
    )
    assert confusion[1, True] >= 0.97 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, False] > confusion[0, True]


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    rng = random.Random(3)
    rows = [
        (i, prose(rng, 60) if i % 2 else prose(rng, 60).upper()) for i in range(200)
    ]
    labels_df = table(spark, [(i, i % 2) for i in range(200)] * 2, LABELS_SCHEMA)
    model, reversed_model = (
        fit_quality_model(documents(spark, ordered_rows), labels_df, max_examples=41)
        for ordered_rows in (rows, rows[::-1])
    )
    assert all(np.array_equal(a, b) for a, b in zip(model, reversed_model))
    assert 43 / (1 + np.exp(model.bias)) == pytest.approx(
        round(43 / (1 + np.exp(model.bias)))
    )
    filtered_df = filter_by_quality(documents(spark, rows), model)
    assert_rows(filtered_df.select("doc_id"), zip(range(1, 200, 2)))


def test_forest_learns_interactions_and_respects_monotonic_constraints():
    rng = np.random.default_rng(4)
    features = rng.random((4_000, 3))
    increasing, decreasing, unconstrained = features.T
    labels = (
        increasing + np.sin(12 * increasing) / 5 - decreasing + abs(unconstrained - 0.5)
        > 0.25
    ).astype(float)
    forest = fit_forest(features[:3_000], labels[:3_000], np.array([1, -1, 0]))
    assert (
        np.mean((forest.probabilities(features[3_000:]) > 0.5) == labels[3_000:]) > 0.9
    )

    def compute_deltas(model, feature_idx):
        sweeps = np.repeat(features[:50], 101, axis=0)
        sweeps[:, feature_idx] = np.tile(np.linspace(0, 1, 101), 50)
        return np.diff(model.probabilities(sweeps).reshape(50, 101))

    assert (
        compute_deltas(forest, 0).min() >= -1e-12
        and compute_deltas(forest, 1).max() <= 1e-12
    )
    assert (
        compute_deltas(fit_forest(features, labels, np.zeros(3, int)), 0).min() < -0.1
    )


def test_empty_input(spark, no_rows):
    assert_rows(document_quality(spark, no_rows), [])
