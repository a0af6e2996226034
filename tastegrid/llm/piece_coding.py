"""SentencePiece encoding and decoding of whole documents.

Texts are pre-tokenized into *words* at boundaries that no piece can span, and each distinct word
in the corpus is segmented once, by ``piece_lattice`` or ``long_words``. Token ids of frequent words
are broadcast, up to a size limit. Token ids of the remaining words are joined to their documents.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.batches import (
    Batches,
    list_lengths,
    to_array,
    to_batch,
    to_lists,
)
from tastegrid.llm.long_words import segment_long_words
from tastegrid.llm.piece_lattice import segment_words
from tastegrid.llm.piece_model import PieceModel
from tastegrid.llm.tables import document_key, read_tokenizer_file
from tastegrid.llm.texts import (
    SLICE_BYTES,
    Words,
    byte_lengths,
    clean_text,
    to_binary_array,
    split_at_boundaries,
    hash_strings,
    joined_bytes,
    map_texts,
    segment_sums,
    slice_batches,
    text_slices,
)
from tastegrid.runtime.limits import Limits, pieces
from tastegrid.runtime.scratch import materialize, materialize_result

MODEL = "piece_bpe_32k.model"

# Lattice segmentation is quadratic in word length, so longer words use the linear algorithm.
_LONG_WORD_BYTES = 1_024
_WORD_BYTES_PER_TASK = 400_000
# Each Python worker on an executor holds its own copy of the broadcast frequent words.
_BROADCAST_DIVISOR = 4

Splitter = Callable[[pa.StringArray], Words]


def load_model(path: str = MODEL) -> PieceModel:
    """Load a lossless unigram or BPE model. Raises ``ValueError`` for any other kind."""
    return PieceModel.parse(read_tokenizer_file(path))


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each row as ``doc_id``, ``ids`` and ``round_trip`` (whether ids decode to the text).

    The ids match the SentencePiece library, except that U+2581, which the library treats as a
    space, is encoded as bytes. A null or empty text yields no ids. Null and duplicate document ids
    are passed through, and other columns are ignored.
    """
    spark = documents.sparkSession
    split = partial(_pretokenize, prefix=model.prefix, joinable=model.joinable_bytes())
    lexicon = materialize_result(spark, lambda: _build_lexicon(documents, model, split))
    is_frequent = F.col("count") >= _min_broadcast_count(lexicon)
    frequent_words = (
        lexicon.where(is_frequent).select("hash", "ids").toArrow().sort_by("hash")
    )
    broadcast_hashes = spark.sparkContext.broadcast(to_array(frequent_words["hash"]))
    broadcast_ids = spark.sparkContext.broadcast(frequent_words["ids"].combine_chunks())
    decode = _build_decoder(model)

    def find_rare_hashes(texts: pa.StringArray) -> pa.ListArray:
        words = split(texts)
        word_hashes = hash_strings(words.vocabulary)
        is_rare = (_search_sorted(broadcast_hashes.value, word_hashes) < 0)[words.codes]
        return to_lists(
            segment_sums(is_rare, words.counts), word_hashes[words.codes[is_rare]]
        )

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(_decompress_batches(batches)):
            words = split(batch["text"])
            word_hashes = hash_strings(words.vocabulary)
            rare_words = batch["rare"].flatten()
            indices = _search_sorted(broadcast_hashes.value, word_hashes)
            frequent_ids = broadcast_ids.value.take(pa.array(indices, mask=indices < 0))
            rare_ids = rare_words.field("ids").take(
                pc.index_in(word_hashes, rare_words.field("hash"))
            )
            ids = words.spell(
                pc.coalesce(frequent_ids, rare_ids.cast(frequent_ids.type))
            )
            round_trip = pc.equal(decode(ids), batch["text"].cast(pa.binary()))
            yield to_batch(doc_id=batch["doc_id"], ids=ids, round_trip=round_trip)

    rare_hashes = map_texts(find_rare_hashes, "array<bigint>").alias("hashes")
    document_hashes = documents.select(document_key(), rare_hashes)
    rare_word_lookup = (
        document_hashes.select(
            "document", F.explode(F.array_distinct("hashes")).alias("hash")
        )
        .join(lexicon.where(~is_frequent), "hash")
        .groupBy("document")
        .agg(F.collect_set(F.struct("hash", "ids")).alias("rare"))
    )
    # Compress texts before the shuffle; they end up about half the size Spark's own codec achieves.
    compressed = documents.select(
        document_key(),
        F.col("doc_id").cast("bigint"),
        map_texts(_compress_texts, "binary").alias("text"),
    )
    joined = compressed.join(
        materialize_result(spark, lambda: rare_word_lookup), "document", "left"
    )
    schema = "doc_id bigint, ids array<int>, round_trip boolean"
    return joined.select("doc_id", "text", "rare").mapInArrow(encode_batches, schema)


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string.

    Null, control and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode = _build_decoder(model)

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return decode(id_lists)

    return F.make_valid_utf8(decode_udf(ids).cast("string"))


def _pretokenize(texts: pa.StringArray, prefix: str, joinable: np.ndarray) -> Words:
    def find_word_starts(data: np.ndarray) -> np.ndarray:
        return ~joinable.ravel()[np.roll(data, 1).astype(np.uint16) << 8 | data]

    texts = texts.cast(pa.string())
    texts = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise(prefix, texts, "")
    )
    return split_at_boundaries(texts, find_word_starts)


def _build_lexicon(
    documents: DataFrame, model: PieceModel, split: Splitter
) -> DataFrame:
    """Return ``hash, count, ids`` for each distinct word."""

    def count_words(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words = split(batch["text"])
            yield to_batch(word=words.vocabulary, count=np.bincount(words.codes))

    counts = documents.select(clean_text()).mapInArrow(
        count_words, "word string, count bigint"
    )
    words = materialize(counts.groupBy("word").agg(F.sum("count").alias("count")))
    size_stats = words.agg(
        F.sum(F.octet_length("word")), F.max(F.octet_length("word"))
    ).first()
    total_bytes, max_word_bytes = (value or 0 for value in size_stats)
    num_tasks = max(
        Limits.of(words.sparkSession).cores, pieces(total_bytes, _WORD_BYTES_PER_TASK)
    )
    is_long = F.octet_length("word") > _LONG_WORD_BYTES
    short_words, long_words = (
        words.where(condition).repartition(num_tasks, "word")
        for condition in (~is_long, is_long)
    )
    segmented = segment_words(short_words.sortWithinPartitions("word"), model)
    if max_word_bytes > _LONG_WORD_BYTES:
        segmented = segmented.union(segment_long_words(long_words, model))
    return segmented.select(F.xxhash64("word").alias("hash"), "count", "ids")


def _min_broadcast_count(lexicon: DataFrame) -> int:
    """Return the minimum count for a word to be broadcast: a power of two, at least 2."""
    remaining_bytes = (
        Limits.of(lexicon.sparkSession).broadcast_bytes // _BROADCAST_DIVISOR
    )
    bucket_sizes = lexicon.groupBy(F.length(F.bin("count"))).agg(
        F.sum(12 + 4 * F.size("ids"))
    )
    for bits, size in sorted(bucket_sizes.collect(), reverse=True):
        if (remaining_bytes := remaining_bytes - size) < 0:
            return 1 << bits
    return 2


def _search_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each target's index, or -1 if absent. Searches in order for CPU cache locality."""
    order = np.argsort(targets)
    indices = np.empty(len(targets), np.int64)
    indices[order] = sorted_values.searchsorted(targets[order], "right") - 1
    return (
        np.where(sorted_values[indices] == targets, indices, -1)
        if len(sorted_values)
        else indices
    )


def _compress_texts(texts: pa.StringArray) -> pa.BinaryArray:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [compress(text) for text in to_array(texts.cast(pa.binary()))], pa.binary()
    )


def _decompress_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for rows in text_slices(batch["text"], SLICE_BYTES // 4):
            texts = pa.array(
                [decompress(text) for text in to_array(batch["text"][rows])],
                pa.string(),
            )
            yield batch[rows].set_column(
                batch.schema.get_field_index("text"), "text", texts
            )


def _build_decoder(model: PieceModel) -> Callable[[pa.ListArray], pa.BinaryArray]:
    surfaces = pa.array([*model.surfaces, b""], pa.binary())
    prefix = model.prefix

    def decode(id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = to_array(id_lists.flatten().fill_null(-1))
        empty_id = len(surfaces) - 1
        parts = surfaces.take(np.where((ids >= 0) & (ids < empty_id), ids, empty_id))
        texts = to_binary_array(
            segment_sums(byte_lengths(parts), list_lengths(id_lists)),
            joined_bytes(parts),
        )
        without_prefix = pc.binary_replace_slice(texts, 0, len(prefix), "")
        return pc.if_else(pc.starts_with(texts, prefix), without_prefix, texts)

    return decode
