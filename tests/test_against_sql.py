import random

import pytest

from grantline.plans.registry import discover_jobs
from grantline.plans.sql import list_sql_jobs, build_job_sql
from grantline.schema import COMMUNE_CODE, LATITUDE, LONGITUDE
from tests.support.tables import Tables, assert_same_rows


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_reference_sql(spark, data, name):
    assert_same_rows(
        discover_jobs()[name](spark, data.dir),
        data.query(build_job_sql(name)),
        tolerance=1e-9,
    )


def test_radius_search_matches_sql_for_dense_points_inside_outside_and_on_boundary(
    spark, tmp_path
):
    rng, rows = random.Random(0), []
    for index in range(3_000):
        longitude, latitude, stddev = rng.choice(
            [(2.0, 48.0, 0.3), (2.0, 48.0, 0.002), (2.0, 48.2248, 0.004)]
        )
        point = {
            LONGITUDE: rng.gauss(longitude, stddev),
            LATITUDE: rng.gauss(latitude, stddev),
        }
        rows.append(
            {
                "uuid": str(index),
                COMMUNE_CODE: str(index) if index < 60 else None,
                "total_autorise": 1.5,
                **point,
            }
        )
    tables = Tables.write(tmp_path, fundings=rows)
    name = "funding_within_radius"
    assert_same_rows(
        discover_jobs()[name](spark, tables.dir),
        tables.query(build_job_sql(name)),
        tolerance=1e-9,
    )
