"""Score documents with a probabilistic suffix tree language model trained on a corpus.

The root of the tree is the unigram count table. It and the higher-order n-gram levels grow with the
corpus, so they stay distributed. For scoring, the most frequent words and n-grams are broadcast up
to a size limit, and the rest are looked up with a join.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.batches import (
    Batches,
    flatten_lists,
    to_array,
    to_batch,
    to_lists,
)
from tastegrid.kernels.sparse import run_starts
from tastegrid.llm.key_codes import PACKED_SCHEMA, KeyDictionary
from tastegrid.llm.key_filter import KeyFilter
from tastegrid.llm.key_sums import sum_values, lookup_values
from tastegrid.llm.suffix_tree import (
    NgramCursor,
    pruned_gains,
    ngram_keys,
    smooth_level,
    tokenize,
)
from tastegrid.llm.texts import (
    hash_buckets,
    clean_text,
    to_binary_array,
    map_texts,
    to_list_array,
    release_memory,
    segment_ids,
    segment_sums,
    slice_batches,
    sort_hashes,
    to_structs,
)
from tastegrid.operators.lookups import look_up
from tastegrid.runtime.broadcasts import shared_for_pass
from tastegrid.runtime.limits import Limits, pieces
from tastegrid.runtime.scratch import materialize, materialize_result

_TOKENS_PER_SHARD = 2_000_000
# Every Python worker on an executor holds its own copy of the frequent words and n-grams.
_BROADCAST_DIVISOR = 8
# Fine-grained count buckets leave little of the broadcast budget unused.
_BUCKETS_PER_DOUBLING = 16


@dataclass(frozen=True)
class TreeConfig:
    """Size, smoothing and pruning parameters for the suffix tree.

    Contexts have up to ``depth`` words. An n-gram is a candidate if it occurs at least
    ``min_count`` times, regardless of corpus size. The root adds ``pseudo_count`` to every word and
    to one unknown word. See ``smooth_level`` and ``pruned_gains`` for the other parameters.
    """

    depth: int = 3
    min_count: int = 5
    pseudo_count: float = 0.1
    prior_weight: float = 20.0
    min_divergence: float = 3.0


@dataclass(frozen=True)
class LanguageModel:
    """A suffix tree and its ``vocabulary`` (``word, count``), trained on ``tokens`` tokens.

    A word with count c has unigram probability (c + ``pseudo_count``) / ``mass``. The tree is
    stored as the output of ``pruned_gains``, with a filter for each level that has contexts.
    """

    vocabulary: DataFrame
    tokens: int
    pseudo_count: float
    mass: float
    gains: DataFrame
    filters: list[KeyFilter]


def fit_language_model(
    documents: DataFrame, config: TreeConfig = TreeConfig()
) -> LanguageModel:
    """Fit the model on the full ``text`` of every row, with one pass per level and exact counts.

    A null or empty text contributes only the end token, and duplicate rows are all counted.
    If the input is empty, every token is treated as the unknown word, with probability 1.
    """
    texts = documents.select(clean_text())
    spark = documents.sparkSession
    filters = []
    counts = texts.mapInArrow(_count_words, "word string, count bigint")
    vocabulary = _materialize_eagerly(
        counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_words, n_tokens = vocabulary.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    mass = n_tokens + config.pseudo_count * (n_words + 1)
    n_shards = max(Limits.of(spark).shuffle_tasks, pieces(n_tokens, _TOKENS_PER_SHARD))

    def build_next_level(level: DataFrame) -> DataFrame:
        filters.append(KeyFilter.of(level))
        ngrams = _count_next_level(
            texts, filters, KeyDictionary.of(level), config.min_count, n_shards
        )
        return smooth_level(ngrams, level, config.prior_weight)

    def build_tree() -> DataFrame:
        unigrams = vocabulary.where(F.col("count") >= config.min_count).select(
            F.xxhash64("word").alias("key"),
            F.lit(None).cast("bigint").alias("suffix"),
            "count",
            ((F.col("count") + config.pseudo_count) / mass).alias("probability"),
        )
        levels = [materialize(unigrams)]
        while len(levels) <= config.depth and not levels[-1].isEmpty():
            levels.append(
                materialize_result(spark, partial(build_next_level, levels[-1]))
            )
        return pruned_gains(levels, config.min_divergence)

    gains = materialize_result(spark, build_tree)
    return LanguageModel(
        vocabulary, n_tokens, config.pseudo_count, mass, gains, filters
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for each input row.

    ``score`` is the log10 probability of the full text and its end token, with each token
    conditioned on its longest retained context. ``base_score`` is the unigram-only score, and
    ``n_known`` counts the tokens seen in training. Null text is treated as empty. Rows with null or
    duplicate ids are scored independently, and other columns are ignored.
    """
    pseudo_count = model.pseudo_count
    mass = model.mass

    def zero_if_null(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    unigram_log_prob = F.log10((zero_if_null("count") + pseudo_count) / mass)
    is_top_word = _fits_broadcast(model.vocabulary)
    is_top_ngram = _fits_broadcast(model.gains)
    frequent_words = model.vocabulary.where(is_top_word)
    rare_gains = model.gains.where(~is_top_ngram).selectExpr("key", "gain AS value")
    broadcast_tree = documents.sparkSession.sparkContext.broadcast(
        (
            _collect_sorted_entries(
                frequent_words.select(F.xxhash64("word"), unigram_log_prob)
            ),
            _collect_sorted_entries(
                model.gains.where(is_top_ngram).select("key", "gain")
            ),
            KeyFilter.of(rare_gains),
            model.filters,
        )
    )

    def score_frequent(texts: pa.StringArray) -> pa.StructArray:
        unigrams, frequent_gains, rare_filter, filters = broadcast_tree.value
        tokens = tokenize(texts)
        cursor = NgramCursor(tokens)
        rows = segment_ids(tokens.counts)
        base, is_rare = (
            array[tokens.codes] for array in lookup_values(cursor.words, *unigrams)
        )
        gains = np.zeros(len(rows))
        rare_rows = []
        rare_keys = []
        for level_filter in [*filters, None]:
            level_gains, needs_join = lookup_values(cursor.lookups, *frequent_gains)
            gains[cursor.places] += level_gains[cursor.spread]
            missing = np.flatnonzero(needs_join)
            needs_join[missing] = rare_filter.passes(cursor.lookups[missing])
            candidates = np.flatnonzero(needs_join[cursor.spread])
            rare_rows.append(rows[cursor.places[candidates]])
            rare_keys.append(cursor.keys[candidates])
            if level_filter is not None:
                cursor.descend(level_filter)
        rare_rows = np.concatenate(rare_rows)
        rare_keys = np.concatenate(rare_keys)
        order = np.argsort(rare_rows, kind="stable")
        rare_tokens = tokens.vocabulary.take(tokens.codes[is_rare])
        return to_structs(
            n_tokens=tokens.counts,
            base=segment_sums(base, tokens.counts),
            gain=segment_sums(gains, tokens.counts),
            rare=to_list_array(segment_sums(is_rare, tokens.counts), rare_tokens),
            runs=to_binary_array(
                np.bincount(rare_rows, minlength=len(texts)), rare_keys[order]
            ),
        )

    schema = (
        "n_tokens bigint, base double, gain double, rare array<string>, runs binary"
    )
    partial_score = map_texts(score_frequent, schema)
    scored = materialize(
        documents.select("doc_id", partial_score.alias("part")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "part.*"
        )
    )
    rare_words = scored.select("row", F.explode("rare").alias("word"))
    rare_word_scores = _materialize_eagerly(
        look_up(rare_words, model.vocabulary.where(~is_top_word), "word", "left")
        .groupBy("row")
        .agg(
            F.count_if(F.col("count").isNull()).alias("unknown"),
            F.sum(unigram_log_prob).alias("rare_base"),
        )
    )
    rare_ngrams = scored.selectExpr("row", "runs AS keys")
    rare_ngram_scores = sum_values(rare_ngrams, rare_gains).toDF("row", "rare_gain")
    base_score = F.col("base") + zero_if_null("rare_base")
    joined = scored.join(rare_word_scores, "row", "left").join(
        rare_ngram_scores, "row", "left"
    )
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - zero_if_null("unknown")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("gain") + zero_if_null("rare_gain")).alias("score"),
    )


def _materialize_eagerly(df: DataFrame) -> DataFrame:
    """Materialize ``df`` now, so its shuffle files are deleted before the next step shuffles."""
    return materialize_result(df.sparkSession, lambda: df)


def _count_words(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        tokens = tokenize(batch["text"])
        yield to_batch(word=tokens.vocabulary, count=np.bincount(tokens.codes))


def _count_next_level(
    texts: DataFrame,
    filters: list[KeyFilter],
    codes: KeyDictionary,
    min_count: int,
    n_shards: int,
) -> DataFrame:
    """Count next-order n-grams and materialize those occurring at least ``min_count`` times.

    Most n-grams are rare, so their counts are shuffled as one set of arrays per shard, not as rows.
    Their contexts and suffixes are mostly frequent, so they are dictionary-encoded with ``codes``.
    """

    def count_ngrams(batches: Batches) -> Batches:
        level_filters, dictionary = broadcast_lookups.value
        for batch in slice_batches(batches):
            cursor = NgramCursor(tokenize(batch["text"]))
            for level_filter in level_filters:
                cursor.descend(level_filter)
            indices, counts = _sum_counts_by_key(
                cursor.keys, np.ones(len(cursor.keys), np.int8)
            )
            shard_ids = hash_buckets(cursor.keys[indices], n_shards).astype(
                np.min_scalar_type(n_shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            indices = indices[order]
            sizes = np.bincount(shard_ids)
            nonempty_shards = np.flatnonzero(sizes)
            sizes = sizes[sizes > 0]
            yield to_batch(
                shard=nonempty_shards.astype(np.int32),
                contexts=dictionary.pack(sizes, cursor.contexts[indices]),
                suffixes=dictionary.pack(sizes, cursor.suffixes[indices]),
                counts=to_lists(sizes, counts[order].astype(np.int32)),
            )

    def merge_counts(shard: pa.Table) -> pa.Table:
        _, dictionary = broadcast_lookups.value
        contexts, suffixes = (
            dictionary.unpack(shard[name]) for name in ("contexts", "suffixes")
        )
        frequent = _filter_frequent_ngrams(
            contexts, suffixes, flatten_lists(shard["counts"]), min_count
        )
        release_memory()
        return frequent

    shard_schema = f"shard int, contexts {PACKED_SCHEMA}, suffixes {PACKED_SCHEMA}, counts array<int>"
    ngram_schema = "key bigint, context bigint, suffix bigint, count bigint"
    with shared_for_pass(texts.sparkSession, (filters, codes)) as broadcast_lookups:
        by_shard = (
            texts.mapInArrow(count_ngrams, shard_schema)
            .repartitionById(n_shards, "shard")
            .groupBy("shard")
        )
        return materialize(by_shard.applyInArrow(merge_counts, ngram_schema))


def _filter_frequent_ngrams(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray, min_count: int
) -> pa.Table:
    keys = ngram_keys(contexts, suffixes)
    indices, totals = _sum_counts_by_key(keys, counts)
    ngrams = pa.table({"key": keys, "context": contexts, "suffix": suffixes})
    return ngrams.take(indices[totals >= min_count]).append_column(
        "count", [totals[totals >= min_count]]
    )


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative index and the total count for each distinct key."""
    order, sorted_keys = sort_hashes(keys)
    starts = run_starts(sorted_keys)
    return order[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)


def _fits_broadcast(entries: DataFrame) -> Column:
    """Return a ``count`` predicate selecting the most frequent entries that fit in a broadcast."""
    row_budget = Limits.of(entries.sparkSession).broadcast_rows(1) // _BROADCAST_DIVISOR
    bucket = F.floor(F.log2("count") * _BUCKETS_PER_DOUBLING)
    histogram = entries.groupBy(bucket).agg(F.max("count"), F.count("*"))
    for _, max_count, n_rows in sorted(histogram.collect(), reverse=True):
        if (row_budget := row_budget - n_rows) < 0:
            return F.col("count") > max_count
    return F.lit(True)


def _collect_sorted_entries(entries: DataFrame) -> tuple[np.ndarray, ...]:
    return tuple(
        map(to_array, entries.toDF("key", "value").toArrow().sort_by("key").columns)
    )
