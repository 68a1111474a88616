"""SentencePiece encoding with reproducible segmentation sampling, and lossless decoding.

As in SentencePiece, each text is prefixed with a space, and out-of-vocabulary characters fall back to byte pieces.
No normalisation is applied. A literal space marker (U+2581) in the input is also encoded as byte pieces, so every
text round-trips exactly. The token ids are the model's own and are compatible with its decoder.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantline.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    flatten_strings,
    to_list_array,
    chunk_slices,
)
from grantline.llm.corpus import spread, with_struct_fields
from grantline.llm.piece_lattice import PieceTrie, sample_pieces

DEFAULT_MODEL = "piece_bpe_32k.model"
ALPHA = 0.5
_SPACE_MARK = "▁"
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary: the bytes and log-probability of each token id, and a trie for matching pieces in a text."""

    spellings: pa.Array
    log_probabilities: np.ndarray
    trie: PieceTrie

    def encode(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.Array:
        """Sample a segmentation of each binary text and return its token ids."""
        prefix = pc.if_else(pc.equal(texts, b""), b"", b" ")
        data, offsets = flatten_strings(pc.binary_join_element_wise(prefix, texts, b""))
        ids, offsets = sample_pieces(
            self.trie, alpha * self.log_probabilities, data, offsets, seeds
        )
        return to_list_array(ids, offsets, texts.is_null())

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to binary text."""
        data, offsets = flatten_strings(self.spellings.take(token_ids.flatten()))
        texts = to_binary_array(
            data,
            offsets[
                counts_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        texts = pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )
        return pc.if_else(token_ids.is_null(), None, texts)


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model with byte fallback; defaults to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``.

    Unigram scores are already log-probabilities. BPE scores are integers that only rank the pieces, so they are
    converted to probabilities using Zipf's law. Executors do not need access to the file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = list(range(model.get_piece_size()))
    fallback_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(model.is_byte(fallback_ids)):
        raise ValueError(
            "a model without byte pieces cannot encode every text without loss"
        )
    is_special = np.any(
        [
            predicate(ids)
            for predicate in (
                model.is_byte,
                model.is_control,
                model.is_unknown,
                model.is_unused,
            )
        ],
        0,
    )
    piece_to_id = {
        model.id_to_piece(id_).replace(_SPACE_MARK, " ").encode(): id_
        for id_ in ids
        if not is_special[id_]
    }
    id_to_piece = {id_: piece for piece, id_ in piece_to_id.items()} | {
        id_: bytes([n]) for n, id_ in enumerate(fallback_ids)
    }

    scores = np.array(model.get_score(ids))
    if (scores == np.floor(scores)).all():
        ranks = np.argsort(np.lexsort((-scores, is_special))) + 1
        scores = -np.log(ranks * (1 / ranks).sum())
    piece_bytes = pa.array(
        [id_to_piece.get(id_, b"") for id_ in ids], pa.large_binary()
    )
    return PieceModel(piece_bytes, scores, PieceTrie.build(piece_to_id, fallback_ids))


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = ALPHA,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Add ``token_ids`` (a sampled segmentation of the full text), ``n_tokens`` and a ``lossless`` flag.

    A segmentation is sampled in proportion to its probability raised to ``alpha``: 0 samples uniformly, and a high
    value picks the most likely one. Sampling depends only on the text, the row's ``key`` and ``seed``; change the
    seed for each epoch. Duplicate rows get the same ids, and a null key is treated like any other key. An empty text
    has no ids, and a null text has null ids and 0 tokens. ``lossless`` is the result of a round-trip check.
    """
    if not 0 <= alpha < np.inf:
        raise ValueError("alpha must be finite and not negative")

    @F.arrow_udf("token_ids array<int>, n_tokens long, lossless boolean")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch_texts, seeds in batches:
            for chunk in chunk_slices(flatten_strings(batch_texts)[1], _CHUNK_BYTES):
                texts = batch_texts[chunk].cast(pa.binary())
                ids = model.encode(
                    texts, seeds[chunk].to_numpy().view(np.uint64), alpha
                )
                n_tokens = ids.value_lengths().fill_null(0).cast(pa.int64())
                lossless = pc.equal(model.decode(ids), texts).fill_null(True)
                yield pa.StructArray.from_arrays(
                    [ids, n_tokens, lossless], ["token_ids", "n_tokens", "lossless"]
                )

    row_seed = F.xxhash64(F.col(key).cast("string"), F.lit(seed).cast("long"))
    return with_struct_fields(
        spread(docs), encode(F.col("text").cast("binary"), row_seed)
    )


def decode_pieces(token_ids: Column, model: PieceModel) -> Column:
    """Decode a list of token ids to text, or to null for a null list. Control ids and null ids are skipped.

    An out-of-vocabulary id raises an error. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return F.make_valid_utf8(decode(token_ids).cast("string"))
