"""Every job with a DuckDB statement gives the same rows as that statement."""

import pytest

import ordercraft.job_sql as S
from ordercraft import jobs
from tests.oracle import diff, duck, rows_of_duck, rows_of_spark

NAMES = sorted(k[: -len("_SQL")].lower() for k in dir(S) if k.endswith("_SQL"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, folder, name):
    got = rows_of_spark(getattr(jobs, name)(spark, folder))
    want = rows_of_duck(duck(folder), getattr(S, name.upper() + "_SQL"))
    assert got == want, diff(got, want)
