"""Corpus preprocessing pipeline: language filtering, fuzzy and substring deduplication, decontamination, tokenisation.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.llm.corpus import read_corpus_table
from grantline.llm.decontamination import drop_contaminated
from grantline.llm.jaccard_join import drop_similar
from grantline.llm.language import filter_by_language, train_language_model
from grantline.llm.sentence_pieces import encode_pieces, load_piece_model
from grantline.llm.suffix_dedup import remove_repeated_spans
from grantline.sources.folders import Folder, ScratchSpace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in ``lang``, and those without text or letters.

    Documents are classified by their text, even when their own ``lang`` is null. If ``lang`` is null for every
    document, there is no training data and the input is returned unchanged.
    """
    model = train_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Duplicate rows are reduced to one. Documents without an id or without words are not clustered and are kept.
    """
    return drop_similar(docs, n_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 bytes or more that occur in an earlier document, and recompute ``n_chars``.

    Documents whose resulting text is null or empty are dropped.
    """
    return (
        remove_repeated_spans(docs, min_bytes=50)
        .withColumn("n_chars", F.length("text").cast("long"))
        .filter("n_chars > 0")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled SentencePiece token ids that decode losslessly. Null text yields null ids."""
    return encode_pieces(docs, load_piece_model()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written as Parquet and deleted once the next is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = ScratchSpace()
    for _, stage in STAGES:
        docs, previous_docs = scratch.store(stage(spark, docs, sf_dir)), docs
        scratch.release(previous_docs)
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but keep each stage's output as a checkpoint named ``<number>-<stage>`` in ``work_dir``.

    A rerun after a failure resumes from the first incomplete stage. Checkpoints are only valid for one input: use
    a new ``work_dir`` when the tables in ``sf_dir`` change.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint_dir = Folder(spark, work_dir)
    for stage_number, (stage_name, stage) in enumerate(STAGES, 1):
        checkpoint_name = f"{stage_number}-{stage_name}"
        if not (checkpoint_dir / checkpoint_name).exists():
            with checkpoint_dir.commit(checkpoint_name) as staging:
                staging.write(stage(spark, docs, sf_dir))
        docs = spark.read.parquet((checkpoint_dir / checkpoint_name).path)
    return docs
