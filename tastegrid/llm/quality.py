"""Quality filtering: two fixed rules, then boosted trees over document-level text statistics."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.draws import DEFAULT_SEED, random_bits
from tastegrid.kernels.batches import to_array, to_matrix, to_vectors
from tastegrid.llm.boosting import BoostingConfig, Forest, fit_forest
from tastegrid.llm.tables import join_lookup
from tastegrid.llm.texts import (
    Words,
    byte_lengths,
    joined_bytes,
    map_texts,
    segment_ids,
    segment_remaining_lengths,
    segment_sums,
    split_lines,
    split_words,
    to_structs,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

# Each feature is (numerator, denominator, monotonic constraint). A higher ratio may only raise the
# quality score (1), only lower it (-1), or do either (0).
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_digits", "word_chars", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_shouted_words", "n_words", -1),
    ("n_letterless_words", "n_words", -1),
    ("n_distinct_words", "n_words", 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 1),
)

_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_OUTCOME_COLUMNS = {
    "base_failed": "boolean",
    "kept": "boolean",
    "quality_score": "double",
}
_OUTPUT_COLUMNS = dict.fromkeys(_REPORTED_COUNTS, "bigint") | _OUTCOME_COLUMNS
_REPEAT_WINDOW = 3


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    boosting: BoostingConfig = BoostingConfig(),
    seed: int = DEFAULT_SEED,
) -> Forest:
    """Train a ``quality`` classifier (1 good, 0 bad) on up to ``max_examples`` labelled documents.

    Examples are sampled by a hash of their ids, so the model does not depend on partitioning or
    row order. Labels with a null or invalid value or an unknown id are ignored, and multiple labels
    for one id are averaged. Texts that fail the base rules are excluded, since they are rejected
    regardless of score. With no training examples, the model is neutral and keeps every text.
    """
    sample_key = random_bits(seed, F.col("doc_id"))
    sampled_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_key)
        .limit(max_examples)
    )

    def extract_features(texts: pa.StringArray) -> pa.StructArray:
        counts = compute_text_statistics(texts)
        return to_structs(
            features=to_vectors(_build_features(counts)),
            passes=~_fails_base_rules(counts),
        )

    feature_struct = map_texts(
        extract_features, "features array<double>, passes boolean"
    )
    examples = (
        join_lookup(documents.select("doc_id", "text"), sampled_labels, "doc_id")
        .select("doc_id", "label", feature_struct.alias("text"))
        .select("doc_id", "label", "text.*")
        .orderBy(sample_key, "features")
        .limit(max_examples)
        .toArrow()
    )
    examples = examples.filter(examples["passes"])
    monotonic_constraints = np.array([constraint for *_, constraint in FEATURES])
    feature_matrix = to_matrix(examples["features"], len(FEATURES))
    return fit_forest(
        feature_matrix, to_array(examples["label"]), monotonic_constraints, boosting
    )


def assess_quality(
    documents: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Add the main text statistics, ``base_failed``, ``kept`` and ``quality_score``.

    A text fails the base rules if it has fewer than 50 words, or if more than half of its words
    are in repeated trigrams. Otherwise it is kept if its predicted probability of being good is at
    least ``min_score``. Null and empty texts have no words, so they fail. Rows are scored
    independently, regardless of id, and existing columns with these names are overwritten.
    """
    assessment = _build_assessment_column(model, min_score)
    return documents.withColumns({name: assessment[name] for name in _OUTPUT_COLUMNS})


def filter_by_quality(
    documents: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with their columns unchanged."""
    return documents.where(_build_assessment_column(model, min_score)["kept"])


def compute_text_statistics(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """Compute the per-text counts used by the base rules and the model features."""
    words = split_words(texts)
    vocabulary = words.vocabulary

    def sum_per_text(word_values: pa.Array | np.ndarray) -> np.ndarray:
        return segment_sums(np.asarray(word_values)[words.codes], words.counts)

    def count_characters(characters: bytes) -> np.ndarray:
        is_match = np.isin(joined_bytes(vocabulary), list(characters), kind="table")
        return sum_per_text(segment_sums(is_match, byte_lengths(vocabulary)))

    per_text_codes, n_distinct_words = _encode_words_per_text(words)
    lines = split_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": count_characters(SYMBOLS),
        "n_exclamations": count_characters(b"!"),
        "n_digits": count_characters(b"0123456789"),
        "n_shouted_words": sum_per_text(pc.utf8_is_upper(vocabulary)),
        "n_letterless_words": words.counts
        - sum_per_text(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_distinct_words": n_distinct_words,
        "n_repeat_words": _count_repeated_words(per_text_codes, words.counts),
        "n_lines": lines.counts,
        "n_dup_lines": lines.counts - _encode_words_per_text(lines)[1],
    }


def _build_assessment_column(model: Forest, min_score: float) -> Column:
    def assess(texts: pa.StringArray) -> pa.StructArray:
        counts = compute_text_statistics(texts)
        failed = _fails_base_rules(counts)
        scores = model.probabilities(_build_features(counts))
        return to_structs(
            **{name: counts[name] for name in _REPORTED_COUNTS},
            base_failed=failed,
            kept=~failed & (scores >= min_score),
            quality_score=scores,
        )

    return map_texts(
        assess, ", ".join(f"{name} {dtype}" for name, dtype in _OUTPUT_COLUMNS.items())
    )


def _fails_base_rules(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _build_features(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [counts[a] / np.maximum(counts[b], 1) for a, b, _ in FEATURES]
    )


def _encode_words_per_text(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return codes that identify each (text, word) pair, and the distinct word count per text."""
    vocab_size = max(len(words.vocabulary), 1)
    pairs, codes = np.unique(
        segment_ids(words.counts) * vocab_size + words.codes, return_inverse=True
    )
    return codes, np.bincount(pairs // vocab_size, minlength=len(words.counts))


def _count_repeated_words(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts = np.flatnonzero(segment_remaining_lengths(counts) >= _REPEAT_WINDOW)
    ngram_ids = codes[starts]
    for offset in range(1, _REPEAT_WINDOW):
        extended_ids = ngram_ids * len(codes) + codes[starts + offset]
        _, ngram_ids, frequencies = np.unique(
            extended_ids, return_inverse=True, return_counts=True
        )
        is_repeated = frequencies[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(codes), bool)
    is_covered[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return segment_sums(is_covered, counts)
