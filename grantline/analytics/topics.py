"""Detect topics in project descriptions that span multiple official themes.

Each word falls into one of three classes. A *theme word* is used mostly within one official theme. A *topic word*
is not, but co-occurs with certain other words far more often than expected by chance; each community of such words
forms a cross-theme topic. All other words are *background*, regardless of their frequency.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantline.analytics.measures import in_euros, n_rows, sum_amounts
from grantline.functions.aggregates import value_with_max_weight
from grantline.functions.markers import nullify_nan_markers
from grantline.functions.money import add_up, safe_divide, round_to_cents
from grantline.functions.text import tokenize_words
from grantline.operators.associations import find_word_associations
from grantline.operators.communities import detect_communities
from grantline.operators.evaluation import with_column_evaluated_once
from grantline.operators.joins import lookup
from grantline.sources.folders import ScratchSpace, materialise

_TOP_WORDS = 8

# Words co-occur if they share a passage of at most this many words. A typical description fits in one passage.
_PASSAGE_WORDS = 40


def description_topics(
    df: DataFrame,
    min_projects: int = 5,
    min_lift: float = 1.3,
    max_theme_bias: float = 0.5,
) -> DataFrame:
    """Return one row per topic with its ``top_words``, project count, funding and theme distribution.

    Each project is assigned to its highest-scoring topic, with rare words weighted above common ones. A project
    that matches no ``cuts_across`` topic falls back to the theme whose vocabulary it uses, and otherwise to the row
    with null ``top_words``. The output therefore sums to the input totals, including rows without a project code.
    If no row is flagged ``cuts_across``, the descriptions contain no topics beyond the official themes.

    ``theme_spread`` is the effective number of themes among a topic's projects, and
    ``authorised_elsewhere`` is the amount authorised outside its main theme.
    """
    cleaned_df = nullify_nan_markers(
        df, "uuid", "code_projet", "description_courte", "thematique", "total_autorise"
    )
    # Rows without a project code are grouped by description and theme.
    content_hash = F.sha2(F.to_json(F.struct("description_courte", "thematique")), 256)
    project_key = F.struct(
        "code_projet",
        F.when(F.col("code_projet").isNull(), content_hash).alias("content"),
    )
    cleaned_df = cleaned_df.withColumns(
        {"project": project_key, "thematique": F.nullif("thematique", F.lit(""))}
    )

    with ScratchSpace() as scratch:
        occurrences_df = scratch.store(_explode_word_occurrences(cleaned_df))
        vocabulary_df = scratch.store(
            _build_vocabulary(occurrences_df, min_projects, max_theme_bias)
        )
        candidate_words_df = vocabulary_df.filter("theme IS NULL")
        communities_df = detect_communities(
            scratch.store(
                find_word_associations(
                    occurrences_df, candidate_words_df, min_projects, min_lift
                )
            ),
            min_gain=1e-9,
        )
        topic_words_df = candidate_words_df.join(
            communities_df.toDF("word", "name"), "word"
        ).withColumn("cuts_across", F.lit(True))
        theme_words_df = vocabulary_df.filter("theme IS NOT NULL").selectExpr(
            "*", "theme AS name", "false AS cuts_across"
        )
        keywords_df = topic_words_df.unionByName(theme_words_df).withColumn(
            "subject", F.struct("cuts_across", "name")
        )

        main_theme = F.expr(
            "min_by(thematique, if(thematique IS NULL, NULL, uuid)) AS thematique"
        )
        projects_df = cleaned_df.groupBy("project").agg(
            main_theme, n_rows(), *sum_amounts("authorised")
        )
        report_df = _aggregate_theme_distribution(
            projects_df.join(
                _assign_topics(occurrences_df, keywords_df), "project", "left"
            )
        )
        is_cross_theme = F.coalesce(
            F.col("subject.cuts_across") & (F.col("theme_spread") > 1), F.lit(False)
        )
        report_df = (
            _get_top_words(keywords_df)
            .join(report_df, "subject", "right")
            .withColumn("cuts_across", is_cross_theme)
        )
        return materialise(in_euros(report_df.drop("subject")))


def _explode_word_occurrences(df: DataFrame) -> DataFrame:
    """Return one row per distinct word in each of a project's distinct descriptions, with its passage ID."""
    stop_words = F.lit(StopWordsRemover.loadDefaultStopWords("french"))
    descriptions_df = df.groupBy("project", "description_courte").agg(
        F.min("thematique").alias("thematique")
    )
    descriptions_df = with_column_evaluated_once(
        descriptions_df,
        "words",
        F.array_except(tokenize_words(F.col("description_courte")), stop_words),
    )
    descriptions_df = descriptions_df.selectExpr(
        "project",
        "thematique",
        "words",
        "xxhash64(project, description_courte) AS text",
    )
    return (
        descriptions_df.selectExpr(
            "*", f"explode(sequence(0, size(words), {_PASSAGE_WORDS})) AS start"
        )
        .withColumn("passage", F.xxhash64("text", "start"))
        .withColumn("words", F.slice("words", F.col("start") + 1, _PASSAGE_WORDS))
        .selectExpr(
            "project",
            "thematique",
            "passage",
            "size(words) AS length",
            "explode(words) AS word",
        )
    )


def _build_vocabulary(
    occurrences_df: DataFrame, min_passages: int, max_theme_bias: float
) -> DataFrame:
    """Return words found in at least ``min_passages`` passages, with ``theme`` set for theme-specific words.

    A word's bias is 0 if its theme distribution matches the corpus, and 1 if it occurs in only one of several themes.
    """
    word_counts_df = occurrences_df.groupBy("word", "thematique").count()
    theme_counts_df = (
        occurrences_df.dropna(subset=["thematique"]).groupBy("thematique").count()
    )
    baseline_share = F.col("count") / theme_counts_df.agg(F.sum("count")).scalar()
    theme_count = F.when(F.col("thematique").isNotNull(), F.col("count"))
    top_theme = F.max(F.struct(theme_count.alias("count"), "thematique", "usual"))
    bias = safe_divide(
        safe_divide(top_theme["count"], F.sum(theme_count)) - top_theme["usual"],
        1 - top_theme["usual"],
    )
    return (
        lookup(
            word_counts_df,
            theme_counts_df.select("thematique", baseline_share.alias("usual")),
            ["thematique"],
        )
        .groupBy("word")
        .agg(
            F.sum("count").alias("n_passages"),
            F.when(bias > max_theme_bias, top_theme["thematique"]).alias("theme"),
        )
        .filter(F.col("n_passages") >= min_passages)
    )


def _assign_topics(occurrences_df: DataFrame, keywords_df: DataFrame) -> DataFrame:
    """Assign each project a ``subject``. Cross-theme topics need two matching words and take precedence over themes."""
    idf = F.log(occurrences_df.agg(F.count("*")).scalar() / F.col("n_passages"))
    scores_df = (
        occurrences_df.select("project", "word")
        .distinct()
        .join(keywords_df.select("word", "subject", idf.alias("rarity")), "word")
        .groupBy("project", "subject")
        .agg(
            F.count("*").alias("n_words"),
            F.sum("rarity").cast("decimal(20,6)").alias("weight"),
        )
        .filter("n_words > 1 OR NOT subject.cuts_across")
    )
    best_match = F.max(F.struct("subject.cuts_across", "weight", "subject"))
    return scores_df.groupBy("project").agg(best_match["subject"].alias("subject"))


def _get_top_words(keywords_df: DataFrame) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("subject").orderBy(F.desc("n_passages"), "word")
    )
    top_words_df = keywords_df.withColumn("place", rank).filter(
        F.col("place") <= _TOP_WORDS
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words_df.groupBy("subject").agg(
        F.array_join(sorted_words, " ").alias("top_words")
    )


def _aggregate_theme_distribution(projects_df: DataFrame) -> DataFrame:
    by_theme_df = projects_df.groupBy("subject", "thematique").agg(
        F.count("*").alias("count"),
        F.count("project.code_projet").alias("n_projects"),
        F.sum("n_rows").alias("n_rows"),
        add_up("authorised").alias("authorised"),
    )
    theme_count = F.when(F.col("thematique").isNotNull(), F.col("count").cast("double"))
    main_theme_amount = F.min_by(
        "authorised.euros",
        F.when(theme_count.isNotNull(), F.struct(-theme_count, "thematique")),
    )
    return by_theme_df.groupBy("subject").agg(
        F.sum("n_projects").alias("n_projects"),
        F.sum("n_rows").alias("n_rows"),
        add_up("authorised").alias("authorised"),
        value_with_max_weight("thematique").alias("main_theme"),
        safe_divide(F.max(theme_count), F.sum(theme_count)).alias("main_theme_share"),
        safe_divide(F.sum(theme_count) ** 2, F.sum(theme_count**2)).alias(
            "theme_spread"
        ),
        round_to_cents(
            add_up("authorised")["euros"] - F.coalesce(main_theme_amount, F.lit(0))
        ).alias("authorised_elsewhere"),
    )
