import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantline.llm import jobs, language, quality
from grantline.llm.training import balanced_sample
from tests.llm.made_up import EDGE_CASE_ROWS, as_multiset


@pytest.fixture(scope="module")
def labels(spark, corpus_dir):
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


@pytest.fixture(scope="module")
def language_model(documents):
    return language.train_language_model(documents)


def assert_gradients_match_finite_differences(weights, loss_and_gradients):
    rng = np.random.default_rng(0)
    gradients = loss_and_gradients(weights)[1]
    for name, value in weights.items():
        step = 1e-6 * rng.standard_normal(value.shape) * (value != 0)
        loss_plus, loss_minus = (
            loss_and_gradients(weights | {name: value + sign * step})[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-4
        ), name
        assert loss_plus != loss_minus, name


def test_convolutional_network_gradients():
    rng = np.random.default_rng(0)
    initial_weights = language.init_weights(rng, 3)
    weights = {
        name: value.astype(float) + 0.1 * name.endswith("bias")
        for name, value in initial_weights.items()
    }
    windows = rng.integers(257, size=(6, 40))
    targets = rng.integers(3, size=6)
    assert_gradients_match_finite_differences(
        weights, lambda params: language.loss_and_gradients(params, windows, targets)
    )


def test_attention_network_gradients():
    rng = np.random.default_rng(0)
    initial_weights = quality.initial_weights(rng, 5)
    weights = {
        name: rng.standard_normal(value.shape) / 4
        for name, value in initial_weights.items()
    }
    features = rng.standard_normal((9, 5))
    bag_offsets = np.array([0, 1, 4, 9])
    targets = np.array([1.0, 0.0, 1.0])
    assert_gradients_match_finite_differences(
        weights,
        lambda params: quality.loss_and_gradients(
            params, features, bag_offsets, targets
        ),
    )


def test_sample_is_bounded_balanced_and_deterministic(spark):
    df = spark.range(50_000).selectExpr(
        "id AS doc_id", "CASE WHEN id < 7 THEN 'rare' ELSE 'common' END AS lang"
    )
    sample_df = balanced_sample(df, "lang", 200, seed=0)
    assert as_multiset(sample_df.select("lang")) == {("rare",): 7, ("common",): 100}
    assert as_multiset(
        balanced_sample(df.repartition(3), "lang", 200, seed=0)
    ) == as_multiset(sample_df)


def test_language_accuracy_on_held_out_documents(spark, corpus_dir, documents):
    rows = (
        jobs.document_languages(spark, corpus_dir).join(documents, "doc_id").collect()
    )
    assert len(rows) == documents.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_language_prediction_uses_full_text(docs_of, documents, language_model):
    rows = documents.collect()
    english, german = (
        " ".join(row.text for row in rows if row.lang == lang) for lang in ("en", "de")
    )
    mixed_df = docs_of(
        [(1, english[:5_000] + german[:20_000]), (2, english[:500]), (3, "1234")]
    )
    predictions = (
        language.identify_languages(mixed_df, language_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "de",
        "en",
        "und",
    ] and 0.7 < predictions[0].score < 0.9
    assert as_multiset(
        language.filter_by_language(mixed_df, language_model).select("doc_id")
    ) == as_multiset([(1,), (2,)])
    assert as_multiset(
        language.filter_by_language(mixed_df, language_model, ["de"]).select("doc_id")
    ) == as_multiset([(1,)])
    assert as_multiset(
        language.filter_by_language(mixed_df, language_model, min_score=0.9).select(
            "doc_id"
        )
    ) == as_multiset([(2,)])


def test_language_identification_handles_edge_cases(odd_docs):
    model = language.train_language_model(odd_docs, n_steps=5)
    predictions = language.identify_languages(
        odd_docs.withColumn("score", F.lit("replaced")), model
    ).collect()
    assert as_multiset([row[:-2] for row in predictions]) == as_multiset(EDGE_CASE_ROWS)
    for row in predictions:
        assert (row.lang_pred, row.score) == (
            ("xx", 1) if any(map(str.isalpha, row.text or "")) else ("und", 0)
        )
    untrained_model = language.train_language_model(odd_docs.limit(0))
    assert set(
        as_multiset(
            language.identify_languages(odd_docs, untrained_model).select(
                "lang_pred", "score"
            )
        )
    ) == {("und", 0)}
    assert language.identify_languages(odd_docs.limit(0), model).collect() == []


def test_quality_accuracy_on_held_out_documents(spark, corpus_dir, documents, labels):
    rows = (
        jobs.quality_scores(spark, corpus_dir).join(labels, "doc_id", "left").collect()
    )
    assert len(rows) == documents.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            > 0.9
        )


def test_attention_locates_single_spam_passage(spark, docs_of, documents, labels):
    clean_rows = (
        documents.join(labels.filter("quality = 1"), "doc_id")
        .filter("n_chars > 1500")
        .orderBy("doc_id")
        .collect()
    )
    # Synthetic advertisement text.
    advertisement = " CLICK >>> WIN $$$ NOW <<<" * 12
    texts = [
        row.text + advertisement * (doc_id % 2 == 0)
        for doc_id, row in enumerate(clean_rows)
    ]
    train_labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(100)], "doc_id long, quality int"
    )
    model = quality.train_quality_model(docs_of(enumerate(texts)), train_labels_df)

    long_text = " ".join(row.text for row in clean_rows[100:110])
    scored_df = quality.score_quality(
        docs_of([(1, long_text + advertisement), (2, long_text)]), model
    )
    spam_row, clean_row = scored_df.orderBy("doc_id").collect()
    assert spam_row.score < 0.5 < clean_row.score and spam_row.focus_end > len(
        long_text.encode()
    )


def test_quality_scoring_handles_edge_cases(spark, odd_docs):
    labels_df = spark.createDataFrame(
        [
            (1, 1),
            (1, 1),
            (3, 0),
            (4, 0),
            (6, 1),
            (7, 0),
            (7, 1),
            (8, None),
            (9, 0),
            (None, 1),
            (99, 0),
        ],
        "doc_id long, quality int",
    )
    model = quality.train_quality_model(odd_docs, labels_df, n_steps=100)
    predictions = quality.score_quality(odd_docs, model).collect()
    assert as_multiset([row[:-3] for row in predictions]) == as_multiset(
        EDGE_CASE_ROWS
    ) and all(0 <= row.score <= 1 for row in predictions)
    scores = {row.doc_id: row.score for row in predictions}
    assert scores[3] == pytest.approx(scores[4]) and scores[3] < 0.5 < scores[6]
    untrained_model = quality.train_quality_model(odd_docs, labels_df.limit(0))
    assert set(
        as_multiset(quality.score_quality(odd_docs, untrained_model).select("score"))
    ) == {(0.5,)}
    empty_df = odd_docs.limit(0)
    assert (
        quality.score_quality(
            empty_df, quality.train_quality_model(empty_df, labels_df)
        ).collect()
        == []
    )
