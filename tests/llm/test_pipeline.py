import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from grantline.llm.sentence_pieces import decode_pieces, load_piece_model
from grantline.sources.folders import materialise
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, as_multiset


def decoded(encoded_df):
    return encoded_df.select(
        "doc_id", decode_pieces(F.col("token_ids"), load_piece_model())
    )


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir, documents):
    stage_dfs = [documents]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialise(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == documents.dtypes for df in stage_dfs[:-1])
    raw, lang_filtered, doc_deduped, span_deduped, decontaminated = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs[:-1]
    )

    assert lang_filtered.items() <= raw.items() and len(lang_filtered) > 0.99 * len(raw)

    components = brute_force.jaccard_components(list(lang_filtered.items()), 5, 0.8)
    assert (
        doc_deduped
        == {
            component_id: lang_filtered[component_id]
            for _, _, component_id in components
        }
        != lang_filtered
    )

    for (doc_id, text), mask in zip(
        doc_deduped.items(), brute_force.mark_repeated_bytes(list(doc_deduped.items()))
    ):
        mask_iter = iter(mask)
        assert span_deduped.get(doc_id, "") == "".join(
            char for char in text if not all([next(mask_iter) for _ in char.encode()])
        )
    assert (
        span_deduped != doc_deduped
        and stage_dfs[3].filter("n_chars != length(text)").isEmpty()
    )

    benchmark_items = spark.read.parquet(f"{corpus_dir}/benchmark.parquet").collect()
    matches = brute_force.find_contamination(
        list(span_deduped.values()), benchmark_items
    )
    assert (
        decontaminated
        == {
            doc_id: text
            for (doc_id, text), (match_mask, _) in zip(span_deduped.items(), matches)
            if not any(match_mask)
        }
        != span_deduped
    )

    assert dict(decoded(stage_dfs[-1]).collect()) == decontaminated


def test_run_handles_edge_cases(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, EDGE_CASE_ROWS[8][1])], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    expected = [EDGE_CASE_ROWS[i][:2] for i in (0, 7, 9, 11, 12)]
    assert as_multiset(
        decoded(corpus_pipeline.run(spark, str(tmp_path)))
    ) == as_multiset([*expected, EDGE_CASE_ROWS[13][:2]])


def test_resume_reruns_only_failed_stage(spark, odd_docs, tmp_path, monkeypatch):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    work_dir, calls = tmp_path / "work", []

    def drop_null_text(spark, docs, sf_dir):
        calls.append("with_text")
        return docs.filter("text IS NOT NULL")

    def fail_once_then_encode(spark, docs, sf_dir):
        calls.append("encode")
        failing_df = docs.withColumn(
            "text", F.raise_error("made-up failure").cast("string")
        )
        return (
            failing_df
            if calls.count("encode") == 1
            else corpus_pipeline.encode(spark, docs, sf_dir)
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("with_text", drop_null_text), ("encode", fail_once_then_encode)],
    )
    with pytest.raises(Exception, match="made-up failure"):
        corpus_pipeline.run_resumable(spark, str(tmp_path), str(work_dir))
    assert [entry.name for entry in work_dir.glob("[0-9]*")] == ["1-with_text"]

    for _ in range(2):
        encoded_df = corpus_pipeline.run_resumable(spark, str(tmp_path), str(work_dir))
    assert as_multiset(decoded(encoded_df)) == as_multiset(
        [row[:2] for row in EDGE_CASE_ROWS if row[1] is not None]
    )
    assert calls == ["with_text", "encode", "encode"]


@pytest.mark.parametrize(
    "name, n_kept",
    [
        ("language_id", 9),
        ("jaccard_join", 13),
        ("suffix_array_dedup", 10),
        ("decontamination", 15),
        ("sentencepiece", 15),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, corpus_dir, odd_docs, name, n_kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert len(stage(spark, odd_docs, corpus_dir).collect()) == n_kept
    assert stage(spark, odd_docs.limit(0), corpus_dir).collect() == []
