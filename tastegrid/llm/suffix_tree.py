"""A probabilistic suffix tree over words (Ron, Singer and Tishby, Machine Learning 1996).

The tree is built from one table per level: level 0 holds unigrams and level d holds (d + 1)-grams.
Each n-gram represents a word following its ``context`` and also serves as a context for the next
level. Its ``key`` is a 64-bit hash of the keys of its context and its ``suffix``, which is the
n-gram without its first word.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.key_filter import KeyFilter
from tastegrid.llm.texts import Words, hash_strings, mix64, split_words
from tastegrid.operators.lookups import HotKeys, look_up
from tastegrid.runtime.scratch import materialize

# End-of-text token, also used as the context of the first word. It cannot collide with a word.
END_TOKEN = " "

_EPSILON = 1e-300


def tokenize(texts: pa.StringArray) -> Words:
    """Split each text into ASCII-lowercased words and append ``END_TOKEN``."""
    vocabulary, codes, counts = split_words(pc.ascii_lower(texts))
    extended_vocab = pa.concat_arrays(
        [vocabulary, pa.array([END_TOKEN], vocabulary.type)]
    )
    return Words(
        extended_vocab, np.insert(codes, np.cumsum(counts), len(vocabulary)), counts + 1
    )


def ngram_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Hash pairs of context and suffix keys into n-gram keys."""
    return mix64(mix64(contexts.view(np.uint64)) + suffixes.view(np.uint64)).view(
        np.int64
    )


class NgramCursor:
    """Traverses the n-grams of tokenised texts level by level, keeping those the tree may contain.

    ``keys`` holds the current level's n-gram keys and ``places`` holds their end positions. The
    keys equal ``lookups[spread]``, so each distinct word is looked up only once.
    """

    def __init__(self, tokens: Words):
        self._is_end = tokens.codes == len(tokens.vocabulary) - 1
        self.words = hash_strings(tokens.vocabulary)
        self.places, self.keys = np.arange(len(tokens.codes)), self.words[tokens.codes]
        self.lookups = self.words
        self.spread = tokens.codes
        self.contexts = self.suffixes = None

    def descend(self, key_filter: KeyFilter) -> None:
        """Advance to the n-grams whose context and suffix both pass the current level's filter.

        Contexts never cross a text boundary, except for the previous text's end token on its own.
        """
        keys = np.zeros(len(self._is_end), np.int64)
        passes = np.zeros(len(self._is_end), bool)
        keys[self.places], passes[self.places] = (
            self.keys,
            key_filter.passes(self.lookups)[self.spread],
        )
        is_context = passes if self.contexts is None else passes & ~self._is_end
        self.places = np.flatnonzero(passes & np.roll(is_context, 1))
        self.contexts, self.suffixes = keys[self.places - 1], keys[self.places]
        self.keys = ngram_keys(self.contexts, self.suffixes)
        self.lookups, self.spread = self.keys, slice(None)


def smooth_level(
    ngrams: DataFrame, lower_order: DataFrame, prior_weight: float
) -> DataFrame:
    """Add the ``probability`` of each n-gram's last word, given the smoothed lower-order level.

    ``seen`` is the context's count. Its n-gram counts are smoothed with ``prior_weight``
    pseudo-counts from its ``parent``, the context without its first word. ``inherited`` is the
    word's probability under that parent.
    """
    contexts = lower_order.selectExpr(
        "key AS context", "count AS seen", "suffix AS parent"
    )
    suffixes = lower_order.selectExpr("key AS suffix", "probability AS inherited")
    with_context = look_up(ngrams, contexts, "context")
    joined = look_up(with_context, suffixes, "suffix", hot=HotKeys(ngrams, "suffix"))
    smoothed = (F.col("count") + prior_weight * F.col("inherited")) / (
        F.col("seen") + prior_weight
    )
    return joined.withColumn("probability", smoothed)


def pruned_gains(levels: list[DataFrame], min_divergence: float) -> DataFrame:
    """Return ``key, count, gain, is_context`` for the retained contexts and their n-grams.

    A context is retained if its count times its Kullback-Leibler divergence from the parent exceeds
    ``min_divergence`` nats per listed word. Its suffixes are retained with it.

    The gains of a text's n-grams sum to its log10 probability minus its unigram log10 probability.
    Each context contributes its backoff weight, as if an unlisted word followed, and each listed
    n-gram contributes the remaining difference.
    """
    gain_tables = [
        levels[0]
        .selectExpr("key", "count", "0D AS gain", "false AS is_context")
        .limit(0)
    ]
    retained = None
    for level in reversed(levels[1:]):
        contexts = _test_context_divergence(level, min_divergence)
        if retained is not None:
            parents = retained.selectExpr(
                "parent AS context", "true AS is_parent"
            ).distinct()
            contexts = contexts.join(parents, "context", "left")
            contexts = contexts.withColumn("passes", F.expr("passes OR is_parent"))
        retained = materialize(contexts.where("passes").drop("passes", "is_parent"))
        ngrams = look_up(level, retained.select("context", "unlisted"), "context")
        gain_tables += [
            retained.selectExpr("context", "seen", "unlisted", "true"),
            ngrams.selectExpr(
                "key", "count", "log10(probability / inherited) - unlisted", "false"
            ),
        ]
    by_key = reduce(DataFrame.union, gain_tables).groupBy("key")
    return by_key.agg(F.max("count"), F.sum("gain"), F.max("is_context")).toDF(
        *gain_tables[0].columns
    )


def _test_context_divergence(level: DataFrame, min_divergence: float) -> DataFrame:
    """Compute each context's backoff weight and whether it passes the KL divergence threshold.

    Unlisted words share the remaining probability mass in the same proportions as in the parent.
    """
    prob = F.col("probability")
    parent_prob = F.col("inherited")
    residual, parent_residual = (
        F.greatest(1 - F.sum(p), F.lit(_EPSILON)) for p in (prob, parent_prob)
    )
    divergence = F.sum(prob * F.ln(prob / parent_prob)) + residual * F.ln(
        residual / parent_residual
    )
    return level.groupBy("context").agg(
        F.max("seen").alias("seen"),
        F.max("parent").alias("parent"),
        F.log10(residual / parent_residual).alias("unlisted"),
        (F.max("seen") * divergence > min_divergence * F.count("*")).alias("passes"),
    )
