"""Jobs that apply each operator to a full table in ``data_dir``, returning one result row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.llm.corpus import read_corpus_table, spread
from grantline.llm.decontamination import mark_contamination, word_count
from grantline.llm.embedding_dedup import near_duplicate_vectors
from grantline.llm.jaccard_join import similar_groups
from grantline.llm.language import identify_languages, train_language_model
from grantline.llm.licences import scan_licences
from grantline.llm.quality import score_quality, train_quality_model
from grantline.llm.sentence_pieces import encode_pieces, load_piece_model
from grantline.llm.sharding import assign_shards
from grantline.llm.suffix_dedup import with_repeated_spans, remove_spans


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    docs = spread(_read_texts(spark, data_dir)).withColumn(
        "n_words", word_count(F.col("text"))
    )
    return mark_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Sample a reproducible SentencePiece segmentation of each document and verify it by decoding."""
    return encode_pieces(
        _read_texts(spark, data_dir), load_piece_model(model_path)
    ).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with one third of the labels held out."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "focus_start",
        "focus_end",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, component and ``kept`` flag at a cosine similarity threshold of 0.9."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with one fifth of the documents held out."""
    held_out = _in_fold(0, 5)
    model = train_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.9."""
    return similar_groups(_read_texts(spark, data_dir), n_words=3, threshold=0.9)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and the uses they permit."""
    return scan_licences(_read_texts(spark, data_dir)).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50 or more bytes duplicated from earlier ones, and hash the remaining text."""
    text = F.coalesce("text", F.lit(""))
    return with_repeated_spans(_read_texts(spark, data_dir), min_bytes=50).select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(remove_spans(text, F.col("spans")), 256).alias("kept_sha256"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 16 shards of equal row counts, returning each one's shard, slot, size and checksum."""
    text = F.coalesce("text", F.lit(""))
    return assign_shards(_read_texts(spark, data_dir), n_shards=16).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
