"""Each query with reference SQL gives the same rows as that SQL, on regular and odd inputs."""

import pytest

from reelhouse.plans import queries
from reelhouse.plans.reference_sql import available, reference_sql

from compare import diff, duck, rows_of, spark_rows

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_query_matches_reference_sql(spark, request, name, dataset):
    folder = request.getfixturevalue(dataset)
    result = getattr(queries, name)(spark, folder)
    expected = duck(folder, reference_sql(name))
    cols = [c for c in result.columns if c != "created_at"]
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    got = spark_rows(result, cols)
    want = rows_of(expected, cols)
    assert got == want, diff(got, want)
