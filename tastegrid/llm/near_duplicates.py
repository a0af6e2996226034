"""Near-duplicate detection using HyperMinHash sketches, verified against full shingle sets.

1. Documents with identical shingle sets are collapsed into one equivalence *class*, so exact
   duplicates add no cost to later stages.
2. Classes that share an LSH band are compared by their collision-corrected Jaccard estimate.
   Candidate pairs that could meet the threshold are connected into *clusters*.
3. Full shingle sets are fetched once, only for clustered classes, and linked by exact similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.kernels.batches import to_lists, to_vectors
from tastegrid.llm.hyperminhash import HyperMinHash
from tastegrid.llm.linking import BlockConfig, Linker
from tastegrid.llm.shingles import intersection_sizes, shingle_sets
from tastegrid.llm.tables import (
    join_lookup,
    document_key,
    to_keyed_rows,
    from_keyed_rows,
)
from tastegrid.llm.texts import (
    to_binary_array,
    joined_bytes,
    map_texts,
    mix64,
    segment_sums,
    to_structs,
)
from tastegrid.runtime.scratch import materialize, materialize_result


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``words``) and minimum Jaccard similarity (``percent``) for linking texts.

    For a much lower threshold, configure ``sketch`` with shorter bands.
    """

    words: int = 5
    percent: int = 80
    sketch: HyperMinHash = HyperMinHash()

    def estimated(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the sketch pairs that could meet the similarity threshold."""
        a, b = (
            np.frombuffer(b"".join(s), np.uint16).reshape(len(s), -1)
            for s in (left, right)
        )
        return self.sketch.similarities(a, b) >= self.sketch.lowest_estimate(
            self.percent / 100
        )

    def confirmed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the shingle set pairs whose exact similarity meets the threshold."""
        a = [np.frombuffer(payload, np.uint64) for payload in left]
        b = (
            a
            if right is left
            else [np.frombuffer(payload, np.uint64) for payload in right]
        )
        intersection = intersection_sizes(a, b)
        union = np.add.outer([len(s) for s in a], [len(s) for s in b]) - intersection
        return 100 * intersection >= self.percent * union


def find_near_duplicate_groups(
    documents: DataFrame,
    nearness: SimilarityConfig = SimilarityConfig(),
    block_config: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, document, first_document`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, including its own.
    ``document`` is the row's ``document_key`` and ``first_document`` is the smallest key in the
    component. Texts that are null or contain no words have no shingles and are never linked. Rows
    with null or duplicate ids are processed normally; the component id is null only if every id in
    the component is null. Other input columns are ignored.
    """
    return materialize_result(
        documents.sparkSession,
        lambda: _compute_groups(
            documents.select("doc_id", "text"), nearness, block_config
        ),
    )


def drop_near_duplicates(
    documents: DataFrame,
    nearness: SimilarityConfig = SimilarityConfig(),
    block_config: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Null ids sort last, ties are broken by text hash, and rows with the same id and text are
    deduplicated. Rows without words belong to no group and are always kept.
    """
    groups = find_near_duplicate_groups(documents, nearness, block_config).where(
        "n_shingles > 0"
    )
    is_first = (F.col("document") == F.col("first_document")).alias("is_first")
    key_counts = groups.groupBy("document", is_first).count()
    duplicate_keys = materialize(key_counts.where("NOT is_first OR count > 1"))
    keyed_rows = to_keyed_rows(documents)
    repeated_first_keys = duplicate_keys.where("is_first")
    result = join_lookup(keyed_rows, duplicate_keys, "document", "left_anti")
    if not repeated_first_keys.isEmpty():
        deduplicated = join_lookup(
            keyed_rows, repeated_first_keys, "document", "left_semi"
        ).dropDuplicates(["document"])
        result = result.unionByName(deduplicated)
    return from_keyed_rows(result)


def _compute_groups(
    documents: DataFrame, nearness: SimilarityConfig, block_config: BlockConfig
) -> DataFrame:
    summaries = documents.select(
        document_key(), "doc_id", _summarize_shingles(nearness).alias("set")
    )
    summaries = materialize(summaries.select("document", "doc_id", "set.*"))
    classes = materialize(
        summaries.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(*(F.min(name).alias(name) for name in ("document", "doc_id", "sketch")))
        .withColumn("id", F.monotonically_increasing_id())
    )
    texts = documents.select(document_key(), "text")
    components = _link_classes(classes, texts, nearness, block_config)

    labelled = join_lookup(
        classes.drop("sketch", "n_shingles"), components, "id", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "id"))
    )
    representatives = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min("document").alias("first_document")
    )
    assignments = join_lookup(
        labelled.select("digest", "component"), representatives, "component"
    )
    return join_lookup(summaries.drop("sketch"), assignments, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        "document",
        F.coalesce("first_document", "document").alias("first_document"),
    )


def _link_classes(
    classes: DataFrame,
    texts: DataFrame,
    nearness: SimilarityConfig,
    block_config: BlockConfig,
) -> DataFrame:
    def fetch_texts(ids: DataFrame) -> DataFrame:
        document_keys = join_lookup(classes.select("id", "document"), ids, "id")
        return join_lookup(texts, document_keys, "document").dropDuplicates(["id"])

    def group_by_rare_shingles(ids: DataFrame) -> DataFrame:
        return _prefix_groups(fetch_texts(ids), nearness)

    def serialize_shingle_sets(texts: pa.StringArray) -> pa.BinaryArray:
        hashes, sizes = shingle_sets(texts, nearness.words)
        return to_binary_array(sizes, hashes)

    sketches = classes.select("id", F.col("sketch").alias("payload"))
    sketch_linker = Linker(
        sketches, nearness.estimated, block_config, group_by_rare_shingles
    )
    clusters = sketch_linker.components(_shared_bands(classes, nearness))

    roots = clusters.select(F.col("component").alias("id"), "component").distinct()
    candidates = fetch_texts(clusters.union(roots).toDF("id", "group"))
    payload = map_texts(serialize_shingle_sets, "binary").alias("payload")
    sets = materialize(candidates.select("group", "id", payload))
    exact_linker = Linker(
        sets.drop("group"), nearness.confirmed, block_config, group_by_rare_shingles
    )
    return exact_linker.components(
        sets.select("group", "id", F.length("payload").alias("bytes"))
    )


def _summarize_shingles(nearness: SimilarityConfig) -> Column:
    """Compute the size, 128-bit digest and sketch of each text's shingle set."""

    def summarize(texts: pa.StringArray) -> pa.StructArray:
        hashes, sizes = shingle_sets(texts, nearness.words)
        digest_halves = [
            segment_sums(values.view(np.int64), sizes)
            for values in (hashes, mix64(hashes))
        ]
        registers = nearness.sketch.registers(hashes, sizes)
        return to_structs(
            n_shingles=sizes,
            digest=to_binary_array(
                np.full(len(sizes), 2), np.column_stack(digest_halves)
            ),
            sketch=to_binary_array(
                np.full(len(sizes), nearness.sketch.buckets), registers
            ),
        )

    return map_texts(summarize, "n_shingles bigint, digest binary, sketch binary")


def _shared_bands(classes: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    """Return membership rows for the LSH band keys shared by more than one class."""
    sketch = nearness.sketch

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(sketches: pa.Array) -> pa.Array:
        registers = joined_bytes(sketches).view(np.uint16).reshape(-1, sketch.buckets)
        return to_vectors(sketch.band_keys(registers))

    # A set of n shingles has a Jaccard similarity of at most n / (n + 1) with any different set.
    can_link = 100 * F.col("n_shingles") >= nearness.percent * (F.col("n_shingles") + 1)
    bands = materialize(
        classes.where(can_link).select(
            "id", F.explode(compute_band_keys("sketch")).alias("group")
        )
    )
    shared_keys = bands.groupBy("group").count().where("count > 1").select("group")
    members = join_lookup(bands, shared_keys, "group", "left_semi")
    return materialize(members.withColumn("bytes", F.lit(2 * sketch.buckets)))


def _prefix_groups(texts: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    """Split a large group of texts by prefix filtering, so every matching pair shares a group.

    With shingles sorted rarest first, matching sets share a shingle in a short prefix of the
    smaller set and a longer prefix of the larger one (Xiao, Wang, Lin and Yu, WWW 2008). Texts
    that share only common boilerplate are therefore never compared.
    """

    def to_shingle_lists(texts: pa.StringArray) -> pa.ListArray:
        hashes, sizes = shingle_sets(texts, nearness.words)
        return to_lists(sizes, hashes.view(np.int64))

    shingle = F.explode(map_texts(to_shingle_lists, "array<bigint>")).alias("group")
    shingles = materialize(texts.select("id", shingle))
    frequencies = shingles.groupBy("group").count().where("count > 1")
    with_counts = join_lookup(shingles, frequencies, "group", "left")
    set_window = Window.partitionBy("id")
    frequency_window = set_window.orderBy(F.desc_nulls_last("count"), "group")
    ranked = with_counts.withColumns(
        {
            "left": F.row_number().over(frequency_window).cast("bigint"),
            "size": F.count("*").over(set_window),
        }
    )
    suffix_length = F.col("left")
    size = F.col("size")
    percent = nearness.percent
    prefixes = materialize(
        ranked.where((F.col("count") > 1) & (100 * suffix_length >= percent * size))
    )
    short_prefix_keys = (
        prefixes.where((100 + percent) * suffix_length >= 2 * percent * size)
        .select("group")
        .distinct()
    )
    return join_lookup(
        prefixes.select("group", "id"), short_prefix_keys, "group", "left_semi"
    )
