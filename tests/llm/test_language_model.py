import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.llm.key_codes import KeyDictionary
from tastegrid.llm.language_model import TreeConfig, fit_language_model, score_documents
from tastegrid.llm.queries import language_model_scores
from tastegrid.runtime.limits import BROADCAST_BYTES
from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    documents,
    make_edge_case_documents,
    read_rows,
    split_words,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.settings import NO_BROADCAST_CONF


class ReferenceContextTree:
    """Pure-Python reference for the context tree model. ``None`` marks document boundaries."""

    def __init__(self, texts, settings=TreeConfig()):
        self.settings = settings
        self.runs = Counter()
        self.listed = defaultdict(set)
        for text, copies in Counter(texts).items():
            for context, word in self.steps(text):
                self.runs.update(
                    {(*context[i:], word): copies for i in range(len(context) + 1)}
                )
        self.words = {
            ngram[0]: count for ngram, count in self.runs.items() if len(ngram) == 1
        }
        self.tokens = sum(self.words.values())
        for (*context, word), count in self.runs.items():
            if context and count >= settings.min_count:
                self.listed[tuple(context)].add(word)
        self.rests = cache(self.rests)
        divergent = filter(self.diverges, list(self.listed))
        self.retained = {
            context[i:] for context in divergent for i in range(len(context))
        } | {()}

    def steps(self, text):
        tokens = [None, *split_words(text, lower=True), None]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(i - self.settings.depth, 0) : i]), tokens[i]

    def probability(self, context, word):
        alpha = self.settings.pseudo_count
        weight = self.settings.prior_weight
        if not context:
            return (self.words.get(word, 0) + alpha) / (
                self.tokens + alpha * (len(self.words) + 1)
            )
        backoff_prob = self.probability(context[1:], word)
        if word in self.listed[context]:
            return (self.runs[*context, word] + weight * backoff_prob) / (
                self.runs[context] + weight
            )
        residual_mass, parent_residual_mass = self.rests(context)
        return backoff_prob * residual_mass / parent_residual_mass

    def rests(self, context):
        words = self.listed[context]
        return [
            1 - sum(self.probability(c, w) for w in words)
            for c in (context, context[1:])
        ]

    def diverges(self, context):
        words = self.listed[context]
        pairs = [
            (self.probability(context, w), self.probability(context[1:], w))
            for w in words
        ]
        divergence = sum(p * math.log(p / q) for p, q in [*pairs, self.rests(context)])
        return self.runs[context] * divergence > self.settings.min_divergence * len(
            words
        )

    def scores(self, text):
        """Return ``(n_tokens, n_known, base_score, score)`` for the text."""
        steps = list(self.steps(text))
        base_score = 0.0
        score = 0.0
        for context, word in steps:
            while context not in self.retained:
                context = context[1:]
            base_score += math.log10(self.probability((), word))
            score += math.log10(self.probability(context, word))
        return (
            len(steps),
            sum(word in self.words for _, word in steps),
            base_score,
            score,
        )


def generate_markov_text(rng):
    """Sample letters uniformly, except that "a b" is always followed by "c", and "d b" by "a"."""
    words = []
    while len(words) < 200:
        words.append(
            {"ab": "c", "db": "a"}.get("".join(words[-2:])) or rng.choice("abcd")
        )
    return " ".join(words)


def test_job_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample
):
    rows = read_rows(sample, "documents", "doc_id", "text")
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in rows}
    tree = ReferenceContextTree(text for i, text in rows if not held_out[i])
    scores = {i: tree.scores(text) for i, text in rows}
    expected = [
        (i, held_out[i], *stats[:2], tree.tokens, *stats[2:])
        for i, stats in scores.items()
    ]
    assert_rows(language_model_scores(spark, sample), expected)
    assert (
        sum(score - base for i, (*_, base, score) in scores.items() if held_out[i]) > 0
    )


def test_prunes_uninformative_contexts_and_scores_edge_cases(spark, configured):
    rng, config = random.Random(15), TreeConfig()
    train_rows = [
        (i, generate_markov_text(rng)) for i in range(100)
    ] + make_edge_case_documents()[:10]
    rows = [(1, generate_markov_text(rng)), *make_edge_case_documents()]
    tree = ReferenceContextTree([text for _, text in train_rows], config)
    assert {("a", "b"), ("d", "b"), ("b",)} <= tree.retained
    assert not {("a", "c"), ("c", "a", "b")} & tree.retained
    for context in tree.retained:
        total = sum(
            tree.probability(context, word) for word in [*tree.words, "unknown"]
        )
        assert total == pytest.approx(1)

    with configured(NO_BROADCAST_CONF | SMALL_BATCH_CONF):
        model = fit_language_model(documents(spark, train_rows), config)
        scores_df = score_documents(documents(spark, rows), model)
        assert_rows(scores_df, [(i, *tree.scores(text)) for i, text in rows])
    assert 1 + model.gains.where("is_context").count() == len(tree.retained)


def test_retains_context_seen_five_times_in_millions_of_tokens(spark, configured):
    texts = [" ".join(map(str, range(1_000)))] * 6_000 + ["1 rare phrase 2"] * 5
    rows = list(enumerate(["1 rare phrase 2", "rare 2 3 4", "0 1 rare"]))
    tree = ReferenceContextTree(texts)
    assert ("rare",) in tree.retained and "rare" in tree.listed["1",]
    # The broadcast budget fits the n-grams of the long text, but not the rare n-grams.
    with configured({BROADCAST_BYTES: str(3_005 * 128)}):
        model = fit_language_model(documents(spark, list(enumerate(texts))))
        scores_df = score_documents(documents(spark, rows), model)
        assert_rows(scores_df, [(i, *tree.scores(text)) for i, text in rows])


@pytest.mark.parametrize(("room", "bytes_per_key"), [(1 << 20, 4), (0, 12)])
def test_key_dictionary_compresses_and_round_trips(
    spark, configured, room, bytes_per_key
):
    key_counts_df = spark.range(1, 200).selectExpr(
        "xxhash64(id) AS key", "2000 DIV id AS count"
    )
    with configured({BROADCAST_BYTES: str(room)}):
        dictionary = KeyDictionary.of(key_counts_df)
    keys = np.append(
        np.repeat(*zip(*key_counts_df.collect())), [0, -1, 2**63 - 1, -(2**63)]
    )
    packed = dictionary.pack(np.array([5, 0, len(keys) - 5]), keys)
    assert packed.nbytes < bytes_per_key * len(keys)
    assert (
        dictionary.unpack(pa.chunked_array([packed[:1], packed[1:]])).tolist()
        == keys.tolist()
    )


def test_empty_input(spark, no_rows):
    assert_rows(language_model_scores(spark, no_rows), [])
    empty_model = fit_language_model(documents(spark, []))
    assert collect_rows(
        score_documents(documents(spark, [(1, "a b")]), empty_model)
    ) == [(1, 3, 0, 0, 0)]
