import random
from collections import defaultdict

import numpy as np
import pytest

from tastegrid.llm import near_duplicates
from tastegrid.llm.components import connected_components
from tastegrid.llm.hyperminhash import HyperMinHash
from tastegrid.llm.linking import BlockConfig
from tastegrid.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from tastegrid.llm.queries import near_duplicate_components
from tastegrid.runtime.frames import create_small_dataframe
from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    prose,
    read_rows,
    split_words,
)
from tests.support.compare import assert_rows
from tests.support.settings import NO_BROADCAST_CONF


def brute_force_groups(rows, width):
    """Return ``(doc_id, n_shingles, component_id)`` by comparing all overlapping shingle sets."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    groups = [[i] for i in range(len(rows))]
    for i, (_, text) in enumerate(rows):
        words = split_words(text, lower=True)
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingle_sets.append(
            shingles := {tuple(words[start : start + width]) for start in starts}
        )
        for j in {j for shingle in shingles for j in inverted_index[shingle]}:
            is_similar = 100 * len(shingles & shingle_sets[j]) >= 80 * len(
                shingles | shingle_sets[j]
            )
            if is_similar and groups[j] is not groups[i]:
                merged_group = groups[j] + groups[i]
                for member in merged_group:
                    groups[member] = merged_group
        for shingle in shingles:
            inverted_index[shingle].append(i)
    member_ids = ([rows[member][0] for member in group] for group in groups)
    min_ids = (
        min((i for i in group if i is not None), default=None) for group in member_ids
    )
    return [
        (row[0], len(shingles), min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def assert_groups(spark, rows, block_config=BlockConfig()):
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(words=4), block_config
    )
    assert_rows(
        groups_df.select("doc_id", "n_shingles", "component_id"),
        brute_force_groups(rows, 4),
    )


def test_job_matches_brute_force(spark, sample):
    expected = brute_force_groups(read_rows(sample, "documents", "doc_id", "text"), 4)
    assert_rows(
        near_duplicate_components(spark, sample), [(*r, r[0] == r[2]) for r in expected]
    )


def test_edge_cases_transitive_chains_and_exact_threshold_without_broadcast(
    spark, configured
):
    rng = random.Random(5)
    numbers = [str(n) for n in range(400)]
    chain = [" ".join(numbers[start : start + 103]) for start in range(0, 290, 10)]
    at_threshold = ["a b c d e f g", "A B C D E F G h", "q r s t u v", "q r s t u v w"]
    rows = [
        *make_edge_case_documents(),
        *enumerate([*rng.sample(chain, len(chain)), *at_threshold]),
    ]
    rows.append(
        (
            77,
            apply_random_edits(
                rng, max((text or "" for _, text in rows), key=len), 500
            ),
        )
    )
    with configured(NO_BROADCAST_CONF | SMALL_BATCH_CONF):
        assert_groups(spark, rows)


def test_regrouping_oversized_groups_preserves_components(spark, monkeypatch):
    rng = random.Random(6)
    original = prose(rng, 150)
    passage = prose(rng, 100)
    copies = [apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(150)]
    prefixed_texts = [f"{passage} {prose(rng, rng.randint(8, 60))}" for _ in range(150)]
    regroup_calls = []
    prefix_groups = near_duplicates._prefix_groups
    monkeypatch.setattr(
        near_duplicates,
        "_prefix_groups",
        lambda *a: regroup_calls.append(1) or prefix_groups(*a),
    )
    texts = [
        *copies,
        *prefixed_texts,
        *(apply_random_edits(rng, text, 1) for text in prefixed_texts[:20]),
    ]
    assert_groups(
        spark, list(enumerate(texts)), BlockConfig(members=16, stray_blocks=4)
    )
    assert regroup_calls


@pytest.mark.parametrize("size", [20, 300, 50_000])
@pytest.mark.parametrize("shared", [0.0, 0.5, 0.9])
def test_jaccard_estimates_are_corrected_for_collisions(size, shared):
    rng = np.random.default_rng(size)
    sketch = HyperMinHash(mantissa_bits=1)
    estimates = []
    num_unshared = round(size * (1 - shared))
    for _ in range(60):
        hashes = rng.integers(2**64, size=size + num_unshared, dtype=np.uint64)
        hash_sets = np.concatenate(
            [np.sort(hashes[:size]), np.sort(hashes[num_unshared:])]
        )
        registers = sketch.registers(hash_sets, np.array([size, size]))
        estimates.append(sketch.similarities(registers[:1], registers[1:]).item())
    assert np.mean(estimates) == pytest.approx(
        (size - num_unshared) / (size + num_unshared), abs=0.015
    )


def test_connected_components_across_tasks(spark):
    rng = random.Random(7)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2_000, leaf) for leaf in range(1_000, 1_200)),
        (5, 5),
    ]
    edges_df = create_small_dataframe(spark, edges * 2, "a bigint, b bigint")
    expected = [(i, 0) for i in range(1, 300)] + [
        (i, 1_000) for i in [*range(1_001, 1_200), 2_000]
    ]
    assert_rows(connected_components(edges_df, links_per_task=200), expected)


def test_empty_input(spark, no_rows):
    assert_rows(near_duplicate_components(spark, no_rows), [])
