"""Language identification with a byte-level convolutional network (based on Kim, 2014).

The network embeds bytes, applies convolution filters of several widths, max-pools each filter and computes
probabilities with a softmax. A text is split into fixed-length windows, all of which are classified; its
probabilities are the mean over windows, weighted by each window's count of letter bytes (ASCII letters or non-ASCII).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantline.llm.arrays import (
    flatten_strings,
    lower_ascii,
    segment_ids,
    concat_ranges,
)
from grantline.llm.corpus import spread, with_struct_fields
from grantline.llm.training import (
    Weights,
    balanced_sample,
    minimise_with_adamw,
    init_layer_weights,
)

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 6_000
EXCERPT_CHARACTERS = 1_024
MIN_SCORE = 0.4

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
_FILTERS_PER_WIDTH = 16
_EMBEDDING_SIZE = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING_ID = 256
_WINDOW_BATCH_SIZE = 64

# All filters share one matrix sized for the maximum width; the mask zeroes the unused weights of narrower filters.
_FILTER_MASK = np.arange(_MAX_FILTER_WIDTH).repeat(_EMBEDDING_SIZE)[
    :, None
] < np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
_IS_LETTER_BYTE = np.array(
    [bytes([code]).isalpha() or code > 127 for code in range(256)] + [False]
)


@dataclass(frozen=True)
class LanguageModel:
    """Trained network weights and the language label of each output."""

    languages: list[str]
    weights: Weights

    def probabilities(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a (texts, languages) probability matrix. A text with no letter bytes gets a row of zeros."""
        n_windows = -(-np.diff(bounds) // WINDOW_BYTES)
        text_ids = segment_ids(n_windows)
        starts = bounds[text_ids] + WINDOW_BYTES * concat_ranges(0, n_windows)
        ends = bounds[text_ids + 1]
        totals = np.zeros((len(n_windows), len(self.languages)))
        for batch_start in range(0, len(text_ids), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            windows = _extract_windows(data, starts[batch], ends[batch])
            _, window_probs = _classify(
                self.weights, _convolve(self.weights, windows)[1].max(axis=0)
            )
            np.add.at(
                totals,
                text_ids[batch],
                window_probs
                * _IS_LETTER_BYTE[windows[:, :WINDOW_BYTES]].sum(axis=1)[:, None],
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def train_language_model(
    docs: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    excerpt_characters: int = EXCERPT_CHARACTERS,
    n_steps: int = 500,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, skipping rows where either is null or the text is empty.

    Training uses at most ``max_rows`` documents, balanced across languages, and an excerpt of
    ``excerpt_characters`` at a pseudo-random offset in each. Without usable rows, the model has no languages.
    """
    n_offsets = F.greatest(F.length("text") - excerpt_characters, F.lit(0)) + 1
    excerpt = F.substring(
        "text", F.pmod(F.hash("text"), n_offsets) + 1, excerpt_characters
    ).cast("binary")
    labelled_df = docs.filter("lang IS NOT NULL").select(
        "doc_id", "lang", excerpt.alias("excerpt")
    )
    sample = (
        balanced_sample(labelled_df, "lang", max_rows, seed)
        .filter("length(excerpt) > 0")
        .toArrow()
    )
    sample = sample.sort_by([("lang", "ascending"), ("excerpt", "ascending")])
    languages, first_rows, n_rows = np.unique(
        sample["lang"].to_numpy(), return_index=True, return_counts=True
    )
    if not len(languages):
        return LanguageModel([], {})

    data, bounds = flatten_strings(sample["excerpt"])
    rng = np.random.default_rng(seed)
    weights = init_weights(rng, len(languages))

    def compute_batch_gradients() -> Weights:
        labels = rng.integers(len(languages), size=_WINDOW_BATCH_SIZE)
        rows = first_rows[labels] + rng.integers(n_rows[labels])
        # Truncate about half of the windows to simulate short texts.
        lengths = np.minimum(
            rng.integers(4, 2 * WINDOW_BYTES, len(rows)),
            bounds[rows + 1] - bounds[rows],
        )
        starts = rng.integers(bounds[rows], bounds[rows + 1] - lengths + 1)
        return loss_and_gradients(
            weights, _extract_windows(data, starts, starts + lengths), labels
        )[1]

    minimise_with_adamw(weights, compute_batch_gradients, n_steps, rate=0.02)
    return LanguageModel(languages.tolist(), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and its probability as ``score``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no languages.
    Ties go to the language that sorts first. Only ``text`` is read, and no rows are dropped.
    """
    return with_struct_fields(spread(docs), _predict_language(model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return, unchanged, the rows predicted as one of ``languages`` (default: all) with ``score >= min_score``."""
    prediction = _predict_language(model)
    is_target_language = prediction["lang_pred"].isin(
        model.languages if languages is None else languages
    )
    return spread(docs).filter(is_target_language & (prediction["score"] >= min_score))


def _predict_language(model: LanguageModel) -> Column:
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probs = (
            model.probabilities(*flatten_strings(texts))
            if model.languages
            else np.zeros((len(texts), 0))
        )
        scores = np.pad(probs, [(0, 0), (1, 0)])
        labels = pa.array([UNDETERMINED, *model.languages]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores.max(axis=1))], ["lang_pred", "score"]
        )

    return predict(F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary")))


def init_weights(rng: np.random.Generator, n_languages: int) -> Weights:
    """Return randomly initialised network weights with zero biases."""
    n_inputs, n_filters = _FILTER_MASK.shape
    return {
        "embedding": rng.standard_normal((_PADDING_ID + 1, _EMBEDDING_SIZE), np.float32)
        / 2,
        "filters": init_layer_weights(rng, n_inputs, n_filters) * _FILTER_MASK,
        "filter_bias": np.zeros(n_filters, np.float32),
        "output": init_layer_weights(rng, n_filters, n_languages),
        "output_bias": np.zeros(n_languages, np.float32),
    }


def loss_and_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return a batch's mean cross-entropy and its gradients, which flow only through the max-pooled positions."""
    patches, activations = _convolve(weights, windows)
    max_positions = activations.argmax(axis=0)
    window_ids = np.arange(len(windows))
    features, probs = _classify(weights, activations.max(axis=0))

    grad_logits = probs / len(windows)
    grad_logits[window_ids, labels] -= 1 / len(windows)
    grad_features = grad_logits @ weights["output"].T * (features > 0)
    grad_patches = (grad_features[:, :, None] * weights["filters"].T).reshape(
        -1, _EMBEDDING_SIZE
    )
    codes = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
        window_ids[:, None], max_positions
    ].ravel()
    return -np.log(probs[window_ids, labels] + 1e-30).mean(), {
        "embedding": np.stack(
            [np.bincount(codes, column, _PADDING_ID + 1) for column in grad_patches.T],
            axis=1,
        ),
        "filters": np.einsum(
            "wfi,wf->if", patches[max_positions, window_ids[:, None]], grad_features
        )
        * _FILTER_MASK,
        "filter_bias": grad_features.sum(axis=0),
        "output": features.T @ grad_logits,
        "output_bias": grad_logits.sum(axis=0),
    }


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one row of byte codes per start, padded past its end. Rows overlap so that no n-gram is split."""
    positions = starts[:, None] + np.arange(WINDOW_BYTES + _MAX_FILTER_WIDTH - 1)
    return np.where(
        positions < ends[:, None],
        lower_ascii(data.take(positions, mode="clip")),
        np.int16(_PADDING_ID),
    )


def _convolve(weights: Weights, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedded input patches and the filter activations, both indexed by (position, window)."""
    embedded = weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
    strided = sliding_window_view(
        embedded, _MAX_FILTER_WIDTH * _EMBEDDING_SIZE, axis=1
    )[:, ::_EMBEDDING_SIZE]
    patches = strided.transpose(1, 0, 2)
    return patches, patches @ weights["filters"]


def _classify(weights: Weights, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ReLU features and softmax probabilities of each window."""
    features = np.maximum(pooled + weights["filter_bias"], 0)
    logits = features @ weights["output"] + weights["output_bias"]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
