import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastegrid.llm.packing import (
    TOKENIZER,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from tastegrid.llm.packing_plan import best_fit, plan_patterns
from tastegrid.llm.queries import packed_pieces
from tastegrid.llm.tables import read_tokenizer_file
from tastegrid.llm.token_ids import TextEncoder
from tests.llm.corpus import (
    MULTI_TASK_CONF,
    documents,
    make_edge_case_documents,
    read_rows,
    table,
)
from tests.support.compare import assert_rows, collect_rows


def split_into_chunks(rows, capacity):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = list(range(len(ids), 0, -capacity))[::-1]
        for chunk_idx, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_idx, start, end - start, ids[start:end].tobytes()


def assert_tightly_packed(packed_df, capacity, slack):
    """Assert sequences are gapless, fit ``capacity`` and number within ``slack`` of the minimum."""
    seq_lengths = defaultdict(int)
    placements = collect_rows(packed_df.select("sequence_id", "offset", "length"))
    for sequence_id, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert max(seq_lengths.values()) <= capacity and list(seq_lengths) == list(
        range(len(seq_lengths))
    )
    assert len(seq_lengths) <= math.ceil(
        sum(seq_lengths.values()) / capacity * (1 + slack)
    )


def sequences(patterns):
    return sum(pattern.sequences for pattern in patterns)


def test_job_packs_all_chunks(spark, sample):
    packed_df = packed_pieces(spark, sample)
    chunks = split_into_chunks(read_rows(sample, "documents", "doc_id", "text"), 1_024)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in chunks]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert_tightly_packed(packed_df, 1_024, slack=0.005)


def test_edge_case_documents_round_trip_through_packed_sequences(spark, configured):
    rows = [
        *make_edge_case_documents(),
        *((n, " a" * n) for n in (62, 63, 64, 127, 128)),
    ]
    with configured(MULTI_TASK_CONF):
        packed_df = pack_pieces(
            chunk_documents(documents(spark, rows), capacity=64), capacity=64
        )
        assert_tightly_packed(packed_df, 64, slack=0.005)
        actual = [
            (
                part.doc_id,
                part.piece,
                bytes(row.ids[4 * part.offset :][: 4 * part.length]),
            )
            for row in assemble_sequences(packed_df).collect()
            for part in row.parts
        ]
    assert Counter(actual) == Counter(
        (*chunk[:2], chunk[4]) for chunk in split_into_chunks(rows, 64)
    )


def test_packs_duplicate_rows_without_overlap_and_rejects_invalid_lengths(spark):
    def make_lengths_df(*lengths):
        df = table(spark, list(zip(lengths)), "n bigint")
        return df.drop("length").withColumnRenamed("n", "length")

    assert_tightly_packed(
        pack_pieces(make_lengths_df(*[3] * 50, *[7] * 50), capacity=10), 10, slack=0
    )
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(make_lengths_df(3, 11), capacity=10)


@pytest.mark.parametrize("file", [TOKENIZER, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_reference_tokenizer(file):
    rng = random.Random(13)
    contents = read_tokenizer_file(file)
    parts = [*"abZ1.,é漢🙂'\n\t\r\x1c\x85\xa0 　   ", "'s", " the", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3_000)]
    expected = Tokenizer.from_buffer(contents).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = TextEncoder(contents)
    for batch in (slice(1), slice(2_000), slice(1_000, None), slice(5)):
        assert encoder.encode(pa.array(texts[batch])).to_pylist() == [
            e.ids for e in expected[batch]
        ]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**11)), st.integers(1, 30))
def test_packing_plan_preserves_length_histogram(histogram, num_groups):
    planned = Counter()
    for pattern in plan_patterns(histogram, 40, num_groups):
        assert 0 < pattern.tokens <= 40 and pattern.sequences > 0
        planned.update(
            {length: n * pattern.sequences for length, n in pattern.copies.items()}
        )
    assert planned == histogram


def test_packing_plan_beats_best_fit_on_its_worst_case():
    histogram = {520: 6_000, 272: 6_000, 264: 6_000, 240: 12_000}
    assert sequences(best_fit([], Counter(histogram), 1_024)) == 11_000
    assert (
        sequences(plan_patterns(histogram, 1_024, groups=10, small_share=0.2)) == 9_000
    )


def test_packing_plan_is_near_optimal_for_billions_of_chunks():
    lengths = (
        np.random.default_rng(14).lognormal(6.4, 1, 500_000).astype(int) % 1_024 + 1
    )
    histogram = {
        length: 10_000 * count for length, count in Counter(lengths.tolist()).items()
    }
    assert (
        sequences(plan_patterns(histogram, 1_024))
        < 1.002 * 10_000 * lengths.sum() / 1_024
    )


def test_empty_input(spark, no_rows):
    assert_rows(packed_pieces(spark, no_rows), [])
