"""Spark MLlib models trained on applications filed in earlier years and used to score all other rows.

Features are hashed into fixed-length vectors, so model size is independent of the data and values
unseen in training need no special handling.
"""

import json

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
)
from pyspark.ml.feature import FeatureHasher, HashingTF, IndexToString, StringIndexer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantline.functions.dates import parse_iso_date
from grantline.functions.markers import nullify_nan_markers
from grantline.functions.text import tokenize_words
from grantline.schema import DURATION, FILING_DATE, MAX_DURATION_MONTHS
from grantline.sources.folders import materialise

FIRST_SCORED_YEAR = 2022

_CATEGORICAL_COLUMNS = (
    "type_de_projet",
    "type_etablissement",
    "thematique",
    "libelle_region",
)
_FEATURE_COLUMNS = (*_CATEGORICAL_COLUMNS, DURATION)
_NUM_HASHED_FEATURES = 2**14
_NUM_TEXT_FEATURES = 2**16

# Durations are scaled by this value, so imputing a log duration of 0 treats an unknown duration as typical.
_TYPICAL_DURATION_MONTHS = 30


def _filed_before(year: int) -> Column:
    return F.coalesce(F.year(parse_iso_date(FILING_DATE)) < year, F.lit(False))


def classify_themes(
    df: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict the theme of each recent, undated or unlabelled project from its title and description.

    Each project is represented by its row with the smallest uuid. Naive Bayes trains in a single pass.
    """
    rows = nullify_nan_markers(
        df,
        "uuid",
        "code_projet",
        "thematique",
        "libelle_projet",
        "description_courte",
        FILING_DATE,
    )
    project_fields = F.struct(
        "thematique",
        F.concat_ws(" ", "libelle_projet", "description_courte").alias("text"),
        (F.col("thematique").isNotNull() & _filed_before(first_scored_year)).alias(
            "trains"
        ),
    )
    projects = materialise(
        rows.dropna(subset=["code_projet"])
        .groupBy("code_projet")
        .agg(F.min_by(project_fields, "uuid").alias("first"))
        .select(
            "code_projet",
            "first.thematique",
            "first.trains",
            tokenize_words(F.col("first.text")).alias("words"),
        )
    )
    if projects.filter("trains").isEmpty():
        return projects.selectExpr(
            "code_projet", "thematique", "thematique AS predicted_theme"
        ).filter("false")

    hasher = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_TEXT_FEATURES,
        binary=True,
    )
    vectors = hasher.transform(projects)
    label_indexer = StringIndexer(inputCol="thematique", outputCol="label").fit(
        projects.filter("trains")
    )
    model = NaiveBayes(smoothing=0.1, modelType="complement").fit(
        label_indexer.transform(vectors.filter("trains"))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_theme", labels=label_indexer.labels
    )
    predictions = label_decoder.transform(model.transform(vectors.filter("NOT trains")))
    return predictions.select("code_projet", "thematique", "predicted_theme")


def _with_features(df: DataFrame) -> DataFrame:
    """Add a hashed ``features`` vector of the one-hot categories and the log duration, where it is known."""
    has_valid_duration = F.col(DURATION).between(1, MAX_DURATION_MONTHS)
    with_log_duration = df.withColumn(
        "log_months",
        F.when(
            has_valid_duration, F.log(F.col(DURATION) / _TYPICAL_DURATION_MONTHS)
        ).otherwise(0.0),
    )
    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_COLUMNS, "log_months"],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(with_log_duration)


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the model's intercept plus the dot product of its coefficients and the sparse ``features``.

    ``transform`` would serialise the model with its training summary, which fails in Spark 4.1 once
    the session has observed a query, as the exports and the producers do.
    """
    coefficients = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    features = F.unwrap_udt("features")
    terms = F.zip_with(
        features["indices"],
        features["values"],
        lambda index, value: coefficients[index] * value,
    )
    return F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)


def predict_amounts(
    df: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict the authorised amount of each row outside the training set, by ridge regression on the log amount.

    Training rows with identical features are aggregated into one weighted mean. The least-squares solution
    is the same, and the solver iterates over distinct feature combinations instead of the full table.
    """
    rows = nullify_nan_markers(
        df, "uuid", "total_autorise", FILING_DATE, *_FEATURE_COLUMNS
    )
    is_training_row = F.expr("coalesce(total_autorise > 0, false)") & _filed_before(
        first_scored_year
    )
    training_set = materialise(
        rows.filter(is_training_row)
        .groupBy(*_FEATURE_COLUMNS)
        .agg(
            F.avg(F.log("total_autorise")).alias("label"), F.count("*").alias("weight")
        )
    )
    if training_set.isEmpty():
        return rows.selectExpr(
            "uuid", "total_autorise", "0D AS predicted_amount"
        ).filter("false")

    model = LinearRegression(weightCol="weight", regParam=0.01, tol=1e-4).fit(
        _with_features(training_set)
    )
    predicted_amount = F.exp(_linear_score(model))
    return _with_features(rows.filter(~is_training_row)).select(
        "uuid", "total_autorise", predicted_amount.alias("predicted_amount")
    )


def score_undue_risk(
    df: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict the probability of an undue amount for each row outside the training set, by logistic regression.

    Amounts are excluded from the features to avoid target leakage: they already reflect what was found
    undue. Identical training examples are deduplicated and weighted by their count.
    """
    rows = nullify_nan_markers(
        df, "uuid", "total_indus", FILING_DATE, *_FEATURE_COLUMNS
    )
    rows = rows.withColumn("has_undue", F.col("total_indus") > 0)
    is_training_row = F.col("has_undue").isNotNull() & _filed_before(first_scored_year)
    label = F.col("has_undue").cast("double").alias("label")
    training_set = materialise(
        rows.filter(is_training_row).groupBy(*_FEATURE_COLUMNS, label).count()
    )
    if training_set.isEmpty():
        return rows.selectExpr("uuid", "has_undue", "0D AS risk").filter("false")

    estimator = LogisticRegression(
        weightCol="count", family="binomial", regParam=0.02, tol=1e-4
    )
    risk = 1 / (1 + F.exp(-_linear_score(estimator.fit(_with_features(training_set)))))
    return _with_features(rows.filter(~is_training_row)).select(
        "uuid", "has_undue", risk.alias("risk")
    )
