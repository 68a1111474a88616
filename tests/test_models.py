import math
from collections import Counter

import numpy as np
import pytest

from grantline.plans import discovery as jobs
from grantline.plans import reports
from grantline.schema import COMMUNE_CODE, DURATION, FILING_DATE, NOTIFICATION_DATE
from tests.support import by_hand
from tests.support.by_hand import group_rows
from tests.support.tables import Tables, assert_same_rows, select_columns, collect_rows

FEATURE_COLUMNS = (
    "type_de_projet",
    "type_etablissement",
    "thematique",
    "libelle_region",
    DURATION,
)


def split(rows, has_label):
    """Split rows into training and holdout sets. The holdout set is empty if there are no training rows."""

    def is_training_row(row):
        filing_date = by_hand.valid_day(row[FILING_DATE])
        return has_label(row) and filing_date is not None and filing_date.year < 2022

    training = list(filter(is_training_row, rows))
    return training, [row for row in rows if training and not is_training_row(row)]


def assert_equal_inputs_score_equally(rows, scores, feature_columns):
    for group in group_rows(rows, *feature_columns).values():
        assert len({scores[row["uuid"]] for row in group}) == 1


def test_theme_classifier_beats_majority_baseline_on_holdout(spark, data):
    sorted_rows = sorted(
        by_hand.nullify_nan_markers(data["fundings"]), key=lambda row: row["uuid"]
    )
    projects = [
        rows[0]
        for (code,), rows in group_rows(sorted_rows, "code_projet").items()
        if code is not None
    ]
    training, holdout = split(projects, lambda row: row["thematique"] is not None)
    result = collect_rows(jobs.theme_classifier(spark, data.dir))
    predictions = {row["code_projet"]: row.pop("predicted_theme") for row in result}
    assert_same_rows(
        result, [select_columns(row, "code_projet", "thematique") for row in holdout]
    )
    theme_counts = Counter(row["thematique"] for row in training)
    assert set(predictions.values()) <= theme_counts.keys()
    if len(training) >= 500:
        labelled = [row for row in holdout if row["thematique"] is not None]
        accuracy = np.mean(
            [predictions[row["code_projet"]] == row["thematique"] for row in labelled]
        )
        assert (
            accuracy
            >= np.mean(
                [
                    row["thematique"] == max(theme_counts, key=theme_counts.get)
                    for row in labelled
                ]
            )
            + 0.4
        )


def test_amount_model_beats_mean_baseline_on_holdout(spark, data):
    training, holdout = split(
        by_hand.nullify_nan_markers(data["fundings"]),
        lambda row: (row["total_autorise"] or 0) > 0,
    )
    result = collect_rows(jobs.amount_model(spark, data.dir))
    predictions = {row["uuid"]: row.pop("predicted_amount") for row in result}
    assert_same_rows(
        result, [select_columns(row, "uuid", "total_autorise") for row in holdout]
    )
    assert all(0 < amount < math.inf for amount in predictions.values())
    assert_equal_inputs_score_equally(holdout, predictions, FEATURE_COLUMNS)
    if len(training) >= 1_000:
        labelled = [row for row in holdout if (row["total_autorise"] or 0) > 0]
        y_true, y_pred = np.log(
            [(row["total_autorise"], predictions[row["uuid"]]) for row in labelled]
        ).T
        baseline = np.log([row["total_autorise"] for row in training]).mean()
        assert np.linalg.norm(y_true - y_pred) <= 0.7 * np.linalg.norm(
            y_true - baseline
        )


def test_undue_risk_model_meets_auc_threshold_on_holdout(spark, data):
    rows = by_hand.nullify_nan_markers(data["fundings"])
    for row in rows:
        row["has_undue"] = (
            None if row["total_indus"] is None else row["total_indus"] > 0
        )
    training, holdout = split(rows, lambda row: row["has_undue"] is not None)
    result = collect_rows(jobs.undue_risk_model(spark, data.dir))
    risks = {row["uuid"]: row.pop("risk") for row in result}
    assert_same_rows(
        result, [select_columns(row, "uuid", "has_undue") for row in holdout]
    )
    assert all(0 <= risk <= 1 for risk in risks.values())
    assert_equal_inputs_score_equally(holdout, risks, FEATURE_COLUMNS)
    if (
        min(
            sum(row["has_undue"] is label for row in training)
            for label in (True, False)
        )
        >= 150
    ):
        positive_scores, negative_scores = (
            np.array(
                [risks[row["uuid"]] for row in holdout if row["has_undue"] is label]
            )
            for label in (True, False)
        )
        assert (
            np.sign(positive_scores[:, None] - negative_scores).mean() + 1
        ) / 2 >= 0.67


def test_communes_are_assigned_to_nearest_centroid(spark, data):
    rows = [
        row
        for row in by_hand.nullify_nan_markers(data["fundings"])
        if None not in (row[COMMUNE_CODE], row["thematique"])
    ]
    rows = [row for row in rows if (row["total_autorise"] or 0) > 0]
    result = collect_rows(jobs.territory_clusters(spark, data.dir))
    index_by_commune = {
        commune[COMMUNE_CODE]: index for index, commune in enumerate(result)
    }
    assert len(result) == len(index_by_commune) and index_by_commune.keys() == {
        row[COMMUNE_CODE] for row in rows
    }
    if not result:
        return
    themes = sorted({row["thematique"] for row in rows})
    sums = np.zeros((len(result), len(themes)))
    for row in rows:
        sums[
            index_by_commune[row[COMMUNE_CODE]], themes.index(row["thematique"])
        ] += row["total_autorise"]
    profiles = sums / sums.sum(axis=1, keepdims=True)
    clusters = np.array([commune["cluster"] for commune in result])
    centroid_distances = {
        n: np.linalg.norm(profiles - profiles[clusters == n].mean(axis=0), axis=1)
        for n in set(clusters)
    }
    distances = np.array(
        [centroid_distances[cluster][index] for index, cluster in enumerate(clusters)]
    )
    assert [commune["authorised"] for commune in result] == pytest.approx(
        sums.sum(axis=1)
    )
    assert [commune["distance"] for commune in result] == pytest.approx(
        distances, abs=1e-9
    )
    if len(np.unique(profiles, axis=0)) >= 100:
        assert centroid_distances.keys() == set(range(6))
        assert (
            np.mean(distances <= np.min(list(centroid_distances.values()), axis=0))
            >= 0.97
        )
        assert (distances**2).sum() <= 0.7 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


@pytest.mark.parametrize(
    "job", [jobs.theme_classifier, jobs.amount_model, jobs.undue_risk_model]
)
def test_scoring_requires_at_least_one_training_row(spark, tmp_path, job):
    row = {"thematique": "heat", "total_autorise": 10.0, "total_indus": 0.0}
    tables = Tables.write(
        tmp_path,
        fundings=[
            {"uuid": "b", "code_projet": "recent", FILING_DATE: "2023-01-01", **row}
        ],
    )
    assert job(spark, tables.dir).isEmpty()
    tables.add(
        "fundings",
        [{"uuid": "a", "code_projet": "old", FILING_DATE: "2021-12-31", **row}],
    )
    [scored] = job(spark, tables.dir).collect()
    assert scored[-1] in ("heat", pytest.approx(10.0), 0.0)


def test_approx_distinct_counts_are_within_tolerance_at_every_grouping_level(
    spark, data
):
    groups = {}
    for row in by_hand.nullify_nan_markers(data["fundings"]):
        region = row["libelle_region"]
        year = getattr(by_hand.valid_day(row[NOTIFICATION_DATE]), "year", None)
        for key in (
            ("region_year", region, year),
            ("region", region, None),
            ("year", None, year),
            ("total", None, None),
        ):
            groups.setdefault(key, []).append(row)
    result = reports.approx_distinct_by_territory(spark, data.dir).collect()
    assert Counter(estimate[:3] for estimate in result) == Counter(
        groups.keys() | {("total", None, None)}
    )
    for estimate in result:
        rows = groups.get(estimate[:3], [])
        assert estimate.n_rows == len(rows)
        for field, approx_count in (
            ("siren", estimate.approx_actors),
            ("code_projet", estimate.approx_projects),
        ):
            exact_count = len({row[field] for row in rows} - {None})
            assert abs(approx_count - exact_count) <= 0.05 * exact_count


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data):
    rows = [
        row
        for row in by_hand.nullify_nan_markers(data["fundings"])
        if row["total_autorise"] is not None
    ]
    groups = {
        ("theme", theme): members
        for (theme,), members in group_rows(rows, "thematique").items()
    }
    groups |= {("total", None): rows} if rows else {}
    result = reports.approx_amount_quantiles(spark, data.dir).collect()
    assert Counter(row[:3] for row in result) == Counter(
        (*key, p) for key in groups for p in (10, 25, 50, 75, 90, 99)
    )
    for level, theme, percentile, n_values, amount in result:
        values = np.array([row["total_autorise"] for row in groups[level, theme]])
        assert n_values == len(values) and amount in values
        assert (values < amount).sum() <= (percentile + 0.5) / 100 * n_values + 1
        assert (values <= amount).sum() >= (percentile - 0.5) / 100 * n_values - 1
