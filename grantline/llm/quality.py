"""A quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only the bag is labelled. Each passage is encoded, gated attention assigns
it a weight, and a logistic layer scores the weighted mean of the encodings. A single bad passage can therefore
determine the score of a long document, and the attention weights identify that passage.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    flatten_strings,
    hash_strings,
    segment_ids,
    segment_ids_at,
    chunk_slices,
    concat_ranges,
    run_start_mask,
    find_word_spans,
)
from grantline.llm.corpus import spread, with_struct_fields
from grantline.llm.training import (
    Weights,
    balanced_sample,
    minimise_with_adamw,
    init_layer_weights,
)

MAX_TRAINING_ROWS = 3_000
MAX_TRAINING_PASSAGES = 64

PASSAGE_BYTES = 384
_WORD_LENGTH_BINS = 16
_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_BAG_BATCH_SIZE = 32
_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class QualityModel:
    """Trained network weights, with the mean and scale used to standardise passage features."""

    weights: Weights
    mean: np.ndarray
    scale: np.ndarray

    def judge(self, data: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
        """Return each text's ``score`` and the byte range of its passage with the highest attention weight."""
        passage_offsets, bag_offsets = _split_passages(offsets)
        activations = _forward(
            self.weights,
            (_extract_features(data, passage_offsets) - self.mean) / self.scale,
            bag_offsets,
        )
        focus = np.lexsort((-activations["attention"], activations["bag"]))[
            bag_offsets[:-1]
        ]
        columns = [
            activations["score"].astype(np.float64),
            passage_offsets[focus] - offsets[:-1],
            passage_offsets[focus + 1] - offsets[:-1],
        ]
        return pa.StructArray.from_arrays(
            columns, ["score", "focus_start", "focus_end"]
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_passages: int = MAX_TRAINING_PASSAGES,
    n_steps: int = 400,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1, keyed by ``doc_id``) from text, weighting classes equally.

    Training uses at most ``max_rows`` labelled documents, and longer documents are downsampled to ``max_passages``
    evenly spaced passages. Null ids and labels are ignored, duplicate labels count once, and a document with both
    labels is an example of both classes. With no training data, the model scores every text 0.5.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    ).select("doc_id", "quality")
    sampled_labels = balanced_sample(valid_labels.distinct(), "quality", max_rows, seed)

    @F.arrow_udf("binary")
    def downsample_text(texts: pa.Array) -> pa.Array:
        return _sample_passages(*flatten_strings(texts), max_passages)

    # At most max_rows labels are broadcast. The limit keeps the sample bounded when many documents share an id.
    texts = docs.select("doc_id", F.col("text").cast("binary")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = texts.select(
        "draw", "quality", downsample_text("text").alias("text")
    ).orderBy("draw", "quality", "text")
    sample = sample.limit(max_rows).toArrow().sort_by("quality")

    data, offsets = flatten_strings(sample["text"])
    passage_offsets, bag_offsets = _split_passages(offsets)
    features = _extract_features(data, passage_offsets)
    rng = np.random.default_rng(seed)
    weights = initial_weights(rng, features.shape[1])
    if not len(sample):
        return QualityModel(weights, np.float32(0), np.float32(1))
    model = QualityModel(
        weights, features.mean(axis=0), features.std(axis=0) + np.float32(0.05)
    )
    features -= model.mean
    features /= model.scale
    classes, class_starts, class_counts = np.unique(
        sample["quality"].to_numpy(), return_index=True, return_counts=True
    )

    def compute_batch_gradients() -> Weights:
        class_indices = rng.integers(len(classes), size=_BAG_BATCH_SIZE)
        rows = class_starts[class_indices] + rng.integers(class_counts[class_indices])
        bag_sizes = bag_offsets[rows + 1] - bag_offsets[rows]
        targets = classes[class_indices].astype(np.float32)
        return loss_and_gradients(
            weights,
            features[concat_ranges(bag_offsets[rows], bag_sizes)],
            counts_to_offsets(bag_sizes),
            targets,
        )[1]

    minimise_with_adamw(weights, compute_batch_gradients, n_steps, rate=0.01, decay=0.5)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 (higher for label 1), computed from all passages of each text.

    ``focus_start`` and ``focus_end`` give the UTF-8 byte range of the passage with the highest attention weight;
    ties go to the first passage. A null or empty text is scored as one empty passage. Only ``text`` is read, and
    every row is returned.
    """

    @F.arrow_udf("score double, focus_start long, focus_end long")
    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = chunk_slices(flatten_strings(texts)[1], _CHUNK_BYTES)
        return pa.concat_arrays(
            [model.judge(*flatten_strings(texts[chunk])) for chunk in chunks]
        )

    return with_struct_fields(spread(docs), score_texts(F.col("text").cast("binary")))


def _split_passages(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into equal-sized passages. Return passage offsets (in bytes) and bag offsets (in passages)."""
    sizes = np.diff(offsets)
    counts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    text_ids = segment_ids(counts)
    return np.append(
        offsets[text_ids]
        + concat_ranges(0, counts) * sizes[text_ids] // counts[text_ids],
        offsets[-1],
    ), counts_to_offsets(counts)


def _sample_passages(
    data: np.ndarray, offsets: np.ndarray, max_passages: int
) -> pa.Array:
    """Downsample each text to at most ``max_passages`` evenly spaced passages."""
    passage_offsets, bag_offsets = _split_passages(offsets)
    counts = np.minimum(np.diff(bag_offsets), max_passages)
    text_ids = segment_ids(counts)
    sampled_indices = (
        bag_offsets[text_ids]
        + concat_ranges(0, counts) * np.diff(bag_offsets)[text_ids] // counts[text_ids]
    )
    data, passage_offsets = flatten_strings(
        to_binary_array(data, passage_offsets).take(sampled_indices)
    )
    return to_binary_array(data, passage_offsets[counts_to_offsets(counts)])


def _extract_features(data: np.ndarray, passage_offsets: np.ndarray) -> np.ndarray:
    """Return per-passage features: square roots of byte and word-length frequencies, and two word repetition rates."""
    features = np.empty(
        (len(passage_offsets) - 1, 256 + _WORD_LENGTH_BINS + 2), np.float32
    )
    for chunk in chunk_slices(passage_offsets, _CHUNK_BYTES):
        offsets = passage_offsets[chunk.start : chunk.stop + 1]
        features[chunk] = _extract_chunk_features(
            data[offsets[0] : offsets[-1]], offsets - offsets[0]
        )
    return features


def _extract_chunk_features(
    data: np.ndarray, passage_offsets: np.ndarray
) -> np.ndarray:
    sizes = np.diff(passage_offsets)

    def normalised_histogram(
        passage_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * n_bins + bin_ids, minlength=len(sizes) * n_bins
        ).astype(np.float32)
        counts = counts.reshape(-1, n_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    starts, lengths = find_word_spans(data, passage_offsets)
    passage_ids = segment_ids_at(starts, passage_offsets)
    word_keys = passage_ids << 40 | (hash_strings(data, starts, lengths) >> 24).view(
        np.int64
    )
    return np.hstack(
        [
            np.sqrt(normalised_histogram(segment_ids(sizes), data, 256)),
            np.sqrt(
                normalised_histogram(
                    passage_ids,
                    np.minimum(lengths, _WORD_LENGTH_BINS) - 1,
                    _WORD_LENGTH_BINS,
                )
            ),
            normalised_histogram(passage_ids, run_start_mask(word_keys), 2)[:, :1],
            normalised_histogram(passage_ids, run_start_mask(np.sort(word_keys)), 2)[
                :, :1
            ],
        ]
    )


def initial_weights(rng: np.random.Generator, n_features: int) -> Weights:
    """Return the weights of an untrained network, which scores every input 0.5."""
    return {
        "encoder": init_layer_weights(rng, n_features, _ENCODING_SIZE),
        "encoder_bias": np.zeros(_ENCODING_SIZE, np.float32),
        "content": init_layer_weights(rng, _ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": init_layer_weights(rng, _ENCODING_SIZE, _ATTENTION_SIZE),
        "attention": init_layer_weights(rng, _ATTENTION_SIZE, 1)[:, 0],
        "output": np.zeros(_ENCODING_SIZE, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _forward(
    weights: Weights, features: np.ndarray, bag_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Run the forward pass on bags of passages and return the intermediate activations and the final ``score``."""
    bag_ids = segment_ids(np.diff(bag_offsets))
    bag_starts = bag_offsets[:-1]
    encoded = np.maximum(features @ weights["encoder"] + weights["encoder_bias"], 0)
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    attention_logits = (content * gate) @ weights["attention"]
    attention = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, bag_starts)[bag_ids]
    )
    attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    score = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return dict(
        bag=bag_ids,
        encoded=encoded,
        content=content,
        gate=gate,
        attention=attention,
        pooled=pooled,
        score=score,
    )


def loss_and_gradients(
    weights: Weights, features: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy loss of a batch of bags and its gradients."""
    bag_ids, encoded, content, gate, attention, pooled, score = _forward(
        weights, features, bag_offsets
    ).values()
    grad_logit = (score - labels) / len(labels)
    grad_attention_logits = (
        grad_logit[bag_ids]
        * attention
        * ((encoded - pooled[bag_ids]) @ weights["output"])
    )
    grad_gated = np.outer(grad_attention_logits, weights["attention"])
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_encoded = np.outer(grad_logit[bag_ids] * attention, weights["output"])
    grad_encoded = (
        grad_encoded
        + grad_content @ weights["content"].T
        + grad_gate @ weights["gate"].T
    ) * (encoded > 0)
    return -np.log(np.where(labels == 1, score, 1 - score) + 1e-30).mean(), {
        "encoder": features.T @ grad_encoded,
        "encoder_bias": grad_encoded.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": grad_attention_logits @ (content * gate),
        "output": grad_logit @ pooled,
        "output_bias": grad_logit.sum(keepdims=True),
    }
