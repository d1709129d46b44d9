"""Test the transducer against the SentencePiece library, and encode/decode round trips in Spark."""

import os
import random
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from helpers import get_data_dir
from odd_corpus import EDGE_CASE_ROWS, documents, sort_rows, collect_sorted_tuples
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tillhouse.llm import transducer
from tillhouse.llm.pieces import (
    DEFAULT_MODEL,
    decode_token_ids,
    encode_documents,
    load_piece_model,
)
from tillhouse.llm.queries import piece_tokens
from tillhouse.llm.transducer import (
    BPE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
    Transducer,
)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


def encode_protobuf_field(field_number, payload):
    return bytes([field_number * 8 + 2, len(payload)]) + payload


def user_pieces(texts):
    """Return protobuf bytes that add user-defined pieces when appended to a model file."""
    return b"".join(
        encode_protobuf_field(
            1, encode_protobuf_field(1, text.encode()) + bytes([24, USER_DEFINED])
        )
        for text in texts
    )


def build_normaliser_spec(rule_name):
    """Return protobuf bytes to append to a model file to override its normaliser (the last one takes precedence)."""
    settings = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": True,
    }
    return SentencePieceNormalizer(
        rule_name=rule_name, **settings
    ).serialized_model_proto()


def build_toy_model(model_type, squeeze_spaces, rng):
    """Return a serialised model over a three-letter alphabet, with random scores and no byte fallback."""
    words = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(60)
    }
    pieces = [
        ("<unk>", UNKNOWN),
        ("<s>", CONTROL),
        *((word, NORMAL) for word in sorted(words | {*"abc▁", "a▁"})),
    ]
    model_proto = b""
    for text, piece_type in pieces:
        score = (
            -rng.randint(1, 6) if model_type == BPE else -rng.randint(1, 2**12) / 2**8
        )
        model_proto += encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )
    return (
        model_proto
        + encode_protobuf_field(2, bytes([24, model_type]))
        + encode_protobuf_field(3, bytes([32, squeeze_spaces]))
    )


def assert_agrees_with_library(model_proto, texts, rng):
    tokenizer = Transducer(PieceModel.parse(model_proto))
    reference = SentencePieceProcessor(model_proto=model_proto)
    for text, actual_ids in zip(texts, tokenizer.encode(texts), strict=True):
        ids = reference.encode(text)
        assert actual_ids.tolist() == ids, repr(text)
        assert tokenizer.decode(ids) == reference.decode(ids), repr(text)
    for _ in range(500):
        ids = rng.choices(range(min(reference.vocab_size(), 400)), k=rng.randint(0, 6))
        assert tokenizer.decode(ids) == reference.decode(ids), ids


def test_shortest_path_encoding_matches_sentencepiece(model_file, monkeypatch):
    monkeypatch.setattr(transducer, "_GATHERED_BYTES", 30_000)
    rng = random.Random(10)
    pieces = [text for text, _, _ in PieceModel.parse(model_file).pieces]
    edge_cases = [
        *" \n\r\t\x00▁aae=-.0é😀\U0001fae8",
        "  ",
        " " * 7,
        "<s>",
        "<0x41>",
        "the",
        "ing",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12)))
        for fragments in [pieces, edge_cases] * 3000
    ]
    assert_agrees_with_library(
        model_file, texts + [char * n for char in " a=" for n in range(70)], rng
    )
    assert_agrees_with_library(model_file, [""], rng)


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
@pytest.mark.parametrize("squeeze_spaces", [False, True])
def test_unigram_and_bpe_models_match_sentencepiece(model_type, squeeze_spaces):
    rng = random.Random(11)
    texts = [
        "".join(rng.choices("aabbc  x", k=rng.randint(0, 16))) for _ in range(1000)
    ]
    assert_agrees_with_library(
        build_toy_model(model_type, squeeze_spaces, rng), texts, rng
    )


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
def test_unicode_normalisation_matches_sentencepiece(model_file, rules):
    rng = random.Random(12)
    model_proto = model_file + build_normaliser_spec(rules)
    alphabet = (
        "aeAÉß  \t\n\x00\x01\u00a0\u3000\u200b\u0301\u0308¨ﬁ①Ｗｶﾞ\u1112\u1161\u11ab▁😀"
    )
    assert_agrees_with_library(
        model_proto,
        ["".join(rng.choices(alphabet, k=n % 12)) for n in range(3000)],
        rng,
    )


@pytest.mark.parametrize("rules", [None, "nfkc_cf"])
def test_user_defined_pieces_are_not_normalised_or_merged(model_file, rules):
    rng = random.Random(13)
    tags = ["<Turn>", "<Turn><End>", "><End", "▁<b>", "\n", "\n\n", "ﬁ①", "heq"]
    model_proto = (
        model_file
        + user_pieces(tags)
        + (build_normaliser_spec(rules) if rules else b"")
    )
    fragments = [*tags, *"<>t ﬁ①😀", "<b>", "<End>", "Turn", "the", "queen", "  "]
    assert_agrees_with_library(
        model_proto,
        ["".join(rng.choices(fragments, k=n % 10)) for n in range(3000)],
        rng,
    )


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
def test_user_defined_piece_precedence_matches_sentencepiece(model_type):
    rng = random.Random(14)
    model_proto = build_toy_model(model_type, False, rng) + user_pieces(
        ["ay", "ybc", "c▁yé", "abcab"]
    )
    texts = [
        "".join(rng.choices([*"abcy x", "ab", "bc", " yé"], k=n % 14))
        for n in range(2000)
    ]
    assert_agrees_with_library(model_proto, texts, rng)


def test_word_model_type_is_rejected():
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel.parse(build_toy_model(3, True, random.Random(0)))


def test_sample_corpus_token_ids_match_sentencepiece(spark, model_file):
    reference = SentencePieceProcessor(model_proto=model_file)
    docs = pq.read_table(f"{get_data_dir('sf0.01')}/documents.parquet").to_pylist()
    actual = piece_tokens(spark, get_data_dir("sf0.01")).toArrow().to_pydict()
    assert dict(zip(actual["doc_id"], actual["token_ids"])) == {
        d["doc_id"]: reference.encode(d["text"]) for d in docs
    }
    assert all(actual["round_trip"]) and actual["n_tokens"] == list(
        map(len, actual["token_ids"])
    )


def test_edge_case_rows_round_trip(spark):
    model = load_piece_model(spark)
    rows = [*EDGE_CASE_ROWS, (1, "long text " * 100_000 + "x" * 50_000), (2, "a▁b")]
    encoded_df = encode_documents(documents(spark, rows), model)
    decoded_df = encoded_df.select(
        "doc_id", decode_token_ids(F.col("token_ids"), model), "round_trip"
    )
    assert collect_sorted_tuples(decoded_df) == sort_rows(
        (n, (text or "").replace("▁", " "), n != 2) for n, text in rows
    )
    assert encode_documents(documents(spark, []), model).collect() == []


def test_decode_handles_null_and_out_of_range_ids(spark):
    ids_df = spark.createDataFrame(
        [(1, None), (2, [None, -1, 10**6]), (3, [])], "n int, ids array<int>"
    )
    decoded_df = ids_df.select(
        "n", decode_token_ids(F.col("ids"), load_piece_model(spark))
    )
    assert collect_sorted_tuples(decoded_df) == [(1, None), (2, " ⁇ " * 3), (3, "")]
