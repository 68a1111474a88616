"""Report tests on small synthetic inputs with hand-computed results: ties, half cents, null groups, gaps, huge amounts."""

import datetime

import pytest

from grantline.analytics import actors, geography, projects, schemes, timeline
from grantline.operators import quality, upsert
from grantline.schema import (
    DECISION_DATE,
    NOTIFICATION_DATE,
    FUNDINGS_SCHEMA,
    WRITES_SCHEMA,
)
from grantline.sources.tables import create_small_df
from tests.support import made_up
from tests.support.tables import assert_same_rows


@pytest.fixture
def stored(spark):
    """Return a factory that builds a fundings DataFrame from field names and row tuples. UUIDs count up from "0"."""

    def make_fundings_df(fields: str, *rows: tuple):
        records = [
            {"uuid": str(index), **dict(zip(fields.split(), row))}
            for index, row in enumerate(rows)
        ]
        return create_small_df(spark, records, FUNDINGS_SCHEMA).coalesce(2)

    return make_fundings_df


def assert_rows(df, columns: str, *rows: tuple):
    assert_same_rows(
        df.select(*columns.split()),
        [dict(zip(columns.split(), row)) for row in rows],
        1e-12,
    )


def test_amounts_are_rounded_to_cents_and_summed_without_overflow(stored):
    df = stored(
        "code_projet total_autorise total_contractualise",
        *[("halves", 0.005, -0.005)] * 2,
        *[("nothing", amount, 1.0) for amount in (0.1, 0.2, -0.3)],
        *[("vast", 9e35, 1e37)] * 2,
        *[("cancelled", amount, None) for amount in (1e37, 0.25, -1e37)],
        (None, 5.0, 5.0),
    )
    assert_rows(
        projects.project_kpis(df),
        "code_projet authorised contracted contract_rate",
        ("halves", 0.02, -0.02, -1.0),
        ("nothing", 0.0, 3.0, None),
        ("vast", 1.8e36, 2e37, 100 / 9),
        ("cancelled", 0.25, 0.0, 0.0),
    )


def test_outliers_strictly_exceed_iqr_fence_and_include_huge_amounts(stored):
    amounts = [0.1] * 4 + [0.2] * 5 + [0.504, 0.505, 1e37, -1e37, 0.004]
    outliers_df = projects.amount_outliers(stored("total_autorise", *zip(amounts)))
    assert_rows(
        outliers_df, "amount n_peers q1 q3", (0.51, 12, 0.1, 0.2), (1e37, 12, 0.1, 0.2)
    )


def test_amounts_of_any_size_are_validated(stored):
    df = stored(
        "montants_autorises_subventions montants_autorises_ar total_autorise",
        (None, None, -1e37),
        (1e37, None, 1e37),
        (1e37, 5.0, 1e37),
        (0.1, 0.2, 0.3),
        (6e19, 6e19, 1.2e20),
        (-0.004, None, 0.0),
        (1.7e308, 1.7e308, 1.0),
    )
    violations_df = quality.find_rule_violations(df).filter("rule != 'no_identity'")
    assert_rows(
        violations_df,
        "uuid rule",
        ("0", "negative"),
        ("2", "aid_sum"),
        ("6", "aid_sum"),
    )


def test_territory_rank_is_shared_on_ties_and_keeps_cent_precision(stored):
    rows = [
        ("a", 0.1),
        ("a", 0.2),
        ("b", 0.3),
        ("c", None),
        ("d", 1e37),
        ("e", 1e37),
        ("e", 0.01),
        (None, 9.0),
    ]
    ranked_df = geography.territory_impact(
        stored("code_epci total_contractualise", *rows)
    )
    assert_rows(
        ranked_df,
        "code_epci impact_rank",
        ("e", 1),
        ("d", 2),
        ("a", 3),
        ("b", 3),
        ("c", 5),
    )


def test_actor_ranking_breaks_ties_by_siren(stored):
    rows = [
        ("N", "2", "b", 0.1),
        ("N", "2", "a", 0.2),
        ("N", "10", None, 0.3),
        ("N", "3", "c", 0.6),
    ]
    rows += [("N", None, "d", 9.0)]
    assert_rows(
        actors.top_actors_per_region(
            stored("libelle_region siren acteur total_autorise", *rows)
        ),
        "place siren actor_name region_share",
        (1, "3", "c", 0.5),
        (2, "10", None, 0.25),
        (3, "2", "a", 0.25),
    )


def test_concentration_counts_only_actors_with_positive_total(stored):
    df = stored(
        "siren total_autorise",
        ("1", 1e36),
        ("2", 1e36),
        ("3", 2e36),
        ("4", 5.0),
        ("4", -5.0),
    )
    assert_rows(
        actors.funding_concentration(df),
        "level n_actors authorised gini herfindahl top_percent_share",
        *[(level, 3, 4e36, 1 / 6, 0.375, 0.5) for level in ("theme", "total")],
    )


def test_years_without_funding_count_as_zero(stored):
    rows = [
        ("N", "2019-12-31", 10.0),
        ("N", "2020-01-01", 20.0),
        ("N", "2022-06-01", 40.0),
        ("N", "2023-02-30", 1.0),
    ]
    assert_rows(
        timeline.region_yearly_growth(
            stored(f"libelle_region {NOTIFICATION_DATE} total_autorise", *rows)
        ),
        "year authorised growth_factor mean_3y",
        (2019, 10.0, None, 10.0),
        (2020, 20.0, 2.0, 15.0),
        (2021, 0.0, 0.0, 10.0),
        (2022, 40.0, None, 20.0),
    )


def test_cumulative_sum_excludes_rows_without_valid_date(stored):
    df = stored(
        f"{NOTIFICATION_DATE} total_autorise",
        ("2019-12-31", 1.0),
        ("2020-02-01", 2.0),
        ("01/02/2020", 4.0),
    )
    monthly_df = timeline.time_evolution(df).filter("milestone = 'notified'")
    assert_rows(
        monthly_df,
        "year month authorised cumulative",
        (2019, 12, 1.0, 1.0),
        (2020, 2, 2.0, 3.0),
        (None, None, 4.0, None),
    )


def test_funding_is_pending_until_notification_month(stored):
    rows = [("2020-01-21", "2020-02-29", 1e37), ("2020-01-31", None, 0.005)]
    df = stored(f"{DECISION_DATE} {NOTIFICATION_DATE} total_autorise", *rows)
    assert_rows(
        timeline.pending_backlog(df),
        "month_end n_pending pending_amount oldest_days",
        (datetime.date(2020, 1, 31), 2, 1e37, 10),
        (datetime.date(2020, 2, 29), 1, 0.01, 29),
    )


def test_null_sectors_form_a_group_and_share_of_zero_total_is_null(stored):
    rows = [
        ("72.19Z", "a", 1.0),
        ("7219z", None, 3.0),
        ("7x", "a", 2.0),
        (None, "b", -2.0),
    ]
    assert_rows(
        schemes.sector_share(stored("code_naf type_de_projet total_autorise", *rows)),
        "sector type_de_projet share_of_sector share_of_total",
        ("72", "a", 0.25, 0.25),
        ("72", None, 0.75, 0.75),
        (None, "a", None, 0.5),
        (None, "b", None, -0.5),
    )


def test_null_group_is_distinguished_from_subtotal(stored):
    df = stored(
        "programme libelle_region total_autorise", ("P", "N", 3.0), (None, '"NaN"', 1.0)
    )
    subtotals_df = schemes.programme_subtotals(df).filter("depth < 2")
    assert_rows(
        subtotals_df,
        "depth programme share_of_parent",
        (0, None, None),
        (1, "P", 0.75),
        (1, None, 0.25),
    )
    regions_df = geography.geo_spread(df).filter("level != 'department'")
    assert_rows(
        regions_df,
        "level libelle_region share",
        ("total", None, 1.0),
        ("region", "N", 0.75),
        ("region", None, 0.25),
    )


def test_totals_stay_exact_after_huge_amount_is_corrected(spark, stored):
    writes = [
        {
            "write_id": n,
            "batch_id": n,
            "written_at": made_up.BASE_TIMESTAMP,
            "uuid": "0",
            "total_autorise": amount,
        }
        for n, amount in ((1, 1e37), (2, 0.5))
    ]
    df = stored("total_autorise", (1.0,), (0.01,))
    totals_df = upsert.region_totals_by_batch(
        df, create_small_df(spark, writes, WRITES_SCHEMA)
    )
    assert_rows(totals_df, "batch_id authorised", (1, 1e37), (2, 0.51))


def test_version_conflicts_report_differing_fields_and_surplus(stored):
    df = stored(
        "code_projet acteur volet total_autorise",
        *[("revised", "A", "v", amount) for amount in (0.105, 0.105, 0.2, None)],
        *[("emptied", "A", volet, None) for volet in ("", None)],
        *[
            ("replayed", "A", volet, amount)
            for volet, amount in (('"NaN"', 0.0), (None, -0.0))
        ],
        *[("nameless", None, volet, 1.0) for volet in "xy"],
    )
    assert_rows(
        quality.find_version_conflicts(df),
        "code_projet n_rows n_versions differing_fields min_authorised max_authorised authorised surplus",
        ("revised", 4, 3, "total_autorise", 0.11, 0.2, 0.42, 0.22),
        ("emptied", 2, 2, "volet", None, None, None, None),
    )


def test_version_conflicts_handle_swapped_values_empty_keys_and_duplicate_rows(stored):
    df = stored(
        "code_projet acteur action volet",
        *[
            (code, "", *values)
            for code in ("", None, '"NaN"')
            for values in (("x", None), (None, "x"))
        ],
        ("ab", "c", "x", "x"),
        ("a", "bc", "y", "y"),
    )
    conflicts_df = quality.find_version_conflicts(df.union(df))
    assert_rows(
        conflicts_df,
        "code_projet acteur n_rows n_versions differing_fields",
        ("", "", 4, 2, "action,volet"),
    )
    assert quality.find_version_conflicts(df.limit(0)).isEmpty()
