"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

Spark tokenizes the documents, then counts and ranks the chunks of each length. The packing plan is
built from that histogram and maps each length and rank to a position in a sequence, so chunks are
never collected to the driver.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.kernels.batches import Batches, to_batch
from tastegrid.llm.packing_plan import GROUPS, PackingPattern, plan_patterns
from tastegrid.llm.tables import read_tokenizer_file
from tastegrid.llm.texts import (
    SLICE_BYTES,
    clean_text,
    to_binary_array,
    segment_ids,
    segment_remaining_lengths,
    slice_batches,
)
from tastegrid.llm.token_ids import TextEncoder, append_end_token
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.runtime.limits import Limits, pieces
from tastegrid.runtime.scratch import materialize

TOKENIZER = "byte_bpe_50k.json"
CAPACITY = 1_024
END_ID = 2

_SHARDS_PER_TASK = 8
_PLACEMENT_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, copies bigint, first_sequence bigint,"
    " first_offset bigint"
)


def chunk_documents(
    documents: DataFrame,
    capacity: int = CAPACITY,
    tokenizer: str = TOKENIZER,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize full texts and split them into ``doc_id, piece, start, length, ids`` chunks.

    ``end_id`` is appended to every document, so a null or empty text yields just that token. Only
    documents longer than ``capacity`` are split: the first chunk holds the remainder and the rest
    are full. ``ids`` are little-endian unsigned 32-bit integers. Each row is chunked independently,
    even if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer_file = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(tokenizer)
    )

    def tokenize_and_chunk(batches: Batches) -> Batches:
        encoder = None
        # Use smaller slices to leave memory for the tokenizer and its word cache.
        for batch in slice_batches(batches, SLICE_BYTES // 2):
            encoder = encoder or TextEncoder(tokenizer_file.value)
            ids, token_counts = append_end_token(encoder.encode(batch["text"]), end_id)
            chunk_counts = -(-token_counts // capacity)
            rows = segment_ids(chunk_counts)
            remaining = segment_remaining_lengths(chunk_counts)
            ends = token_counts[rows] - capacity * (remaining - 1)
            lengths = np.minimum(ends, capacity)
            yield to_batch(
                doc_id=batch["doc_id"].take(rows),
                piece=(chunk_counts[rows] - remaining).astype(np.int32),
                start=ends - lengths,
                length=lengths,
                ids=to_binary_array(lengths, ids.astype("<u4")),
            )

    texts = documents.select(F.col("doc_id").cast("bigint"), clean_text())
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(tokenize_and_chunk, schema)


def pack_pieces(
    chunks: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS
) -> DataFrame:
    """Bin-pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Increasing ``groups``
    reduces length rounding. Chunks of the same length are ranked by a hash of their columns, and
    duplicate rows each get their own position. Existing ``sequence_id`` and ``offset`` columns are
    replaced. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    spark = chunks.sparkSession
    materialized = materialize(chunks.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    placements = create_small_dataframe(
        spark,
        _generate_placements(plan_patterns(histogram, capacity, groups)),
        _PLACEMENT_SCHEMA,
    )

    joined = _rank_within_length(materialized, histogram).join(
        F.broadcast(placements), "length"
    )
    return joined.where("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Combine packed chunks into ``sequence_id, length, ids, parts`` (the chunk boundaries)."""
    part = F.struct("offset", "length", "doc_id", "piece", "ids")
    grouped = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(part)).alias("parts"),
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    boundaries = F.transform("parts", lambda x: x.dropFields("ids"))
    return grouped.select(
        "sequence_id", "length", ids.alias("ids"), boundaries.alias("parts")
    )


def _generate_placements(
    patterns: Iterable[PackingPattern],
) -> Iterator[tuple[int, ...]]:
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.copies.items():
            end_rank = next_rank[length] + copies * pattern.sequences
            yield length, next_rank[length], end_rank, copies, first_sequence, offset
            next_rank[length], offset = end_rank, offset + copies * length
        first_sequence += pattern.sequences


def _rank_within_length(chunks: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Return ``length, rank, row``, sharding frequent lengths into consecutive rank ranges."""
    spark = chunks.sparkSession
    shard_rows = pieces(
        sum(histogram.values()), _SHARDS_PER_TASK * Limits.of(spark).shuffle_tasks
    )
    shard_counts = (
        (length, pieces(count, shard_rows)) for length, count in histogram.items()
    )
    sharded = (
        chunks.select(F.col("length").cast("bigint"), F.struct("*").alias("row"))
        .join(
            F.broadcast(
                create_small_dataframe(
                    spark, shard_counts, "length bigint, shards bigint"
                )
            ),
            "length",
        )
        .withColumn("draw", F.xxhash64("row"))
        .withColumn("shard", F.pmod("draw", "shards"))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_sizes = sharded.groupBy("length", "shard").count()
    shard_offsets = shard_sizes.select(
        "length", "shard", (running_total - F.col("count")).alias("before")
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("draw")
    )
    numbered = sharded.withColumn("number", rank_in_shard).join(
        shard_offsets, ["length", "shard"]
    )
    return numbered.selectExpr("length", "before + number - 1 AS rank", "row")
