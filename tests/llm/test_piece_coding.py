import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from tastegrid.llm.piece_coding import MODEL, decode_ids, encode_documents, load_model
from tastegrid.llm.piece_model import PieceModel
from tastegrid.llm.queries import sentencepiece_ids
from tastegrid.llm.tables import read_tokenizer_file
from tastegrid.runtime.frames import create_small_dataframe
from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    documents,
    make_edge_case_documents,
    read_rows,
)
from tests.support.compare import assert_rows
from tests.support.settings import NO_BROADCAST_CONF


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_tokenizer_file(MODEL))


@pytest.fixture(scope="module")
def model():
    return load_model()


def build_unigram_model_file(scores, collapses_spaces=False):
    """Serialize a synthetic SentencePiece unigram model, one protobuf field at a time."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        score_and_type = b"\x15" + struct.pack("<f", score) + bytes([24, piece_type])
        return encode_field(1, encode_field(1, text.encode()) + score_and_type)

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{value:02X}>", 0, 6) for value in range(256)),
    ]
    pieces += [encode_piece(text, score, 1) for text, score in scores.items()]
    unigram_byte_fallback = b"\x18\x01\x98\x02\x01"
    no_prefix = b"\x18\x00"
    specs = encode_field(2, unigram_byte_fallback) + encode_field(
        3, no_prefix + bytes([32, collapses_spaces])
    )
    return b"".join(pieces) + specs


def test_job_token_ids_match_sentencepiece(spark, sample, library):
    texts = read_rows(sample, "documents", "doc_id", "text")
    rows = [(i, library.encode(text)) for i, text in texts]
    actual = sorted(map(tuple, sentencepiece_ids(spark, sample).collect()))
    assert actual == [(i, len(ids), ids, True) for i, ids in sorted(rows)]


def test_edge_cases_and_adversarial_merges_without_broadcast(
    spark, configured, library, model
):
    rng = random.Random(11)
    vocab = [piece.piece for piece in model.pieces]
    vocab_subsets = (vocab[: rng.choice([300, 3_000, None])] for _ in range(300))
    concatenated_pieces = [
        "".join(rng.choices(subset, k=40)) for subset in vocab_subsets
    ]
    char_runs = [
        f"a{character * n}b" for character in " -=.*_a\t" for n in range(1, 50)
    ]
    long_words = [unit * 3_001 for unit in ("-", "=", " ", "the", "éa", "🙂")]
    long_words += [
        "".join(rng.choices(letters, k=5_000)) for letters in ("ACGT", "aenrst")
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(concatenated_pieces + char_runs + long_words),
    ]
    with configured(NO_BROADCAST_CONF | SMALL_BATCH_CONF):
        actual = encode_documents(documents(spark, rows), model).collect()
    expected = [(i, library.encode(text or ""), True) for i, text in rows]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_long_words_and_whitespace_marker_round_trip(spark, model):
    rows = list(enumerate(["x" * 100_000, "éa" * 2_000, "a▁b ▁", None]))
    encoded_df = encode_documents(documents(spark, rows), model)
    decoded_df = encoded_df.select("doc_id", decode_ids("ids", model), "round_trip")
    assert_rows(decoded_df, [(i, text or "", True) for i, text in rows])


def test_unigram_model_selects_most_probable_segmentation(spark):
    rng = random.Random(12)
    vocab = {"".join(rng.choices("abc▁", k=rng.randint(1, 5))) for _ in range(150)}
    model_file = build_unigram_model_file(
        {piece: -rng.randrange(1, 2**14) / 1_024 for piece in sorted(vocab)}
    )
    rows = [(i, "".join(rng.choices("aabbcc é", k=40))) for i in range(100)]
    rows += [(100, "".join(rng.choices("abc", k=20_000)))]
    processor = SentencePieceProcessor(model_proto=model_file)
    actual = encode_documents(
        documents(spark, rows), PieceModel.parse(model_file)
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (i, processor.encode(text), True) for i, text in rows
    ]


def test_rejects_lossy_model():
    with pytest.raises(ValueError, match="unnormalised"):
        PieceModel.parse(build_unigram_model_file({"a": -1.0}, collapses_spaces=True))


def test_decode_handles_null_special_and_out_of_range_ids(spark, library, model):
    token_ids = library.encode("hello there")
    cases = [
        (None, ""),
        ([], ""),
        ([1, None, *token_ids, -5, 10**6, 2], "hello there"),
        ([258], "�"),
    ]
    df = create_small_dataframe(spark, cases, "ids array<int>, text string")
    assert_rows(df.select(decode_ids("ids", model), "text"), [(t, t) for _, t in cases])


def test_empty_input(spark, no_rows):
    assert_rows(sentencepiece_ids(spark, no_rows), [])
