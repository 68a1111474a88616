import os
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grantline.llm import jobs, piece_lattice
from grantline.llm.sentence_pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    load_piece_model,
)
from tests.llm.made_up import EDGE_CASE_ROWS, as_multiset, random_text


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def enumerate_segmentations(processor, text):
    if not text:
        return [()]
    prefixes = [
        (end, processor.piece_to_id(text[:end])) for end in range(1, len(text) + 1)
    ]
    in_vocab_prefixes = [
        (end, piece_id) for end, piece_id in prefixes if piece_id != processor.unk_id()
    ]
    return [
        (piece_id, *rest)
        for end, piece_id in in_vocab_prefixes
        for rest in enumerate_segmentations(processor, text[end:])
    ]


@pytest.mark.parametrize("alpha", [0.0, 0.1, 0.5, 50.0])
def test_sampled_segmentations_match_exact_distribution(model, library, alpha):
    segmentations = enumerate_segmentations(library, "▁thé▁rest")
    n_samples = 40_000
    log_weights = np.array(
        [alpha * model.log_probabilities[list(ids)].sum() for ids in segmentations]
    )
    expected = np.exp(log_weights - np.logaddexp.reduce(log_weights))

    samples = model.encode(
        pa.array(["thé rest".encode()] * n_samples),
        np.arange(n_samples, dtype=np.uint64),
        alpha,
    )

    counts = Counter(map(tuple, samples.to_pylist()))
    assert counts.keys() <= set(segmentations)
    errors = np.abs([counts[ids] / n_samples for ids in segmentations] - expected)
    assert (errors <= 4.5 * np.sqrt(expected / n_samples) + 1 / n_samples).all()


@settings(deadline=None, database=None)
@given(
    st.lists(st.text() | st.text(" ▁\n\0aé<s>") | st.none(), min_size=1),
    st.integers(0, 2**64 - 1),
)
def test_encoding_round_trips_and_is_batch_independent(model, library, texts, seed):
    text_bytes = pa.array(texts, pa.string()).cast(pa.binary())
    ids = model.encode(text_bytes, np.full(len(texts), seed, np.uint64), 0.1)
    assert model.decode(ids) == text_bytes
    assert all(
        library.decode(token_ids) == text
        for token_ids, text in zip(ids.to_pylist(), texts)
        if text
    )
    assert model.encode(text_bytes[-1:], np.array([seed], np.uint64), 0.1)[0] == ids[-1]


def test_chunked_lattice_produces_same_ids_for_long_text(model, monkeypatch):
    text = pa.array([random_text(0, 2_000).encode()])
    seed = np.array([7], np.uint64)
    unchunked_ids = model.encode(text, seed, 0.1)
    monkeypatch.setattr(piece_lattice, "_BYTES_PER_LATTICE", 500)
    assert model.encode(text, seed, 0.1) == unchunked_ids


def write_unigram_model(path, scores, with_bytes=True):
    """Write a synthetic vocabulary in SentencePiece's protobuf model format."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialise_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal_type = 1
    unknown_type = 2
    byte_type = 6
    byte_fallback = encode_field(2, b"\x98\x02\x01")
    pieces = [
        serialise_piece("<unk>", 0, unknown_type),
        *[serialise_piece(text, score, normal_type) for text, score in scores.items()],
    ]
    fallback_fields = [
        *[serialise_piece(f"<0x{code:02X}>", 0, byte_type) for code in range(256)],
        byte_fallback,
    ]
    path.write_bytes(b"".join(pieces + fallback_fields * with_bytes))
    return str(path)


def test_unigram_sampling_uses_model_scores(tmp_path):
    scores = {
        "▁": -2.1,
        "a": -1.9,
        "b": -2.3,
        "ab": -3.1,
        "▁a": -3.3,
        "ba": -3.7,
        "▁aba": -6.2,
    }
    model_path = write_unigram_model(tmp_path / "unigram.model", scores)
    text = "abab ba"
    n_samples = 40_000
    model = load_piece_model(model_path)
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    segmentations = processor.nbest_encode_as_ids(text, 500)
    weights = np.exp([sum(processor.get_score(ids)) for ids in segmentations])

    samples = model.encode(
        pa.array([text.encode()] * n_samples),
        np.arange(n_samples, dtype=np.uint64),
        1.0,
    )

    counts = Counter(map(tuple, samples.to_pylist()))
    assert counts.keys() == set(map(tuple, segmentations))
    assert [counts[tuple(ids)] / n_samples for ids in segmentations] == pytest.approx(
        weights / weights.sum(), abs=0.01
    )
    best_ids = model.encode(
        pa.array(["abab é?ba".encode()]), np.zeros(1, np.uint64), 500.0
    )
    assert best_ids.to_pylist() == [processor.encode("abab é?ba")]


def test_rejects_model_without_byte_pieces(tmp_path):
    with pytest.raises(ValueError, match="byte pieces"):
        load_piece_model(
            write_unigram_model(tmp_path / "lossy.model", {"a": -0.5}, with_bytes=False)
        )


def test_job_is_lossless_and_reproducible(spark, corpus_dir, documents, model, library):
    def collect_token_ids(encoded_df):
        return dict(encoded_df.select("doc_id", "token_ids").collect())

    ids = collect_token_ids(
        jobs.sampled_pieces(spark, corpus_dir).filter(
            "lossless AND n_tokens = size(token_ids)"
        )
    )
    texts = dict(documents.select("doc_id", "text").collect())
    assert {
        doc_id: library.decode(token_ids) for doc_id, token_ids in ids.items()
    } == texts
    assert (
        collect_token_ids(encode_pieces(documents.repartition(3, "lang"), model)) == ids
    )
    reseeded_ids = collect_token_ids(encode_pieces(documents, model, seed=1))
    assert np.mean([reseeded_ids[doc_id] != ids[doc_id] for doc_id in ids]) > 0.9


def test_handles_edge_cases(odd_docs, model):
    actual = (
        encode_pieces(odd_docs, model)
        .withColumn("decoded", decode_pieces(F.col("token_ids"), model))
        .collect()
    )
    assert as_multiset([row[:-4] for row in actual]) == as_multiset(EDGE_CASE_ROWS)
    assert all(
        row.lossless
        and row.decoded == row.text
        and row.n_tokens == len(row.token_ids or [])
        for row in actual
    )
    ids = {
        doc_id: [row.token_ids for row in actual if row.doc_id == doc_id]
        for doc_id in (1, 2, 3, 4)
    }
    assert (
        ids[1][0] == ids[1][1] != ids[2][0]
        and ids[3] == [None, None]
        and ids[4] == [[]]
    )
    assert encode_pieces(odd_docs.limit(0), model).collect() == []


def test_decodes_native_sentencepiece_ids(spark, model, library):
    ids_with_bos_eos = [
        library.bos_id(),
        *library.encode("Two  spaces\n🙂"),
        None,
        library.eos_id(),
    ]
    rows = [(ids_with_bos_eos,), ([library.piece_to_id("<0xFF>")],)]
    decoded = (
        spark.createDataFrame(rows, "ids array<int>")
        .select(decode_pieces(F.col("ids"), model))
        .collect()
    )
    assert [text for (text,) in decoded] == ["Two  spaces\n🙂", "�"]
