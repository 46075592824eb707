"""Tests that statistics merged from per-block aggregates match Spark's built-in aggregates."""

import pytest
from pyspark.sql.functions import avg, col, corr, count, lit, stddev_pop

from shelfcast.operators.profiling import correlations, drift, value_counts
from tests.planning import get_physical_plan

COLUMN_NAMES = ["far_from_zero", "gappy", "constant", "empty"]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(200_000, numPartitions=2).selectExpr(
        "1e9D + id % 1000 + id / 1000 AS far_from_zero",
        "if(id < 90000, NULL, id % 7) AS gappy",
        "0.1D AS constant",
        "double(NULL) AS empty",
        "double(id % 7 + id div 50000) AS label",
        "CASE WHEN id % 3 = 0 THEN 'base' WHEN id > 150000 THEN 'late' END AS kind",
    )


def test_blockwise_correlations_match_spark_aggregates(rows):
    result = correlations(rows, COLUMN_NAMES, "label")
    assert "covar_pop" not in get_physical_plan(result)
    actual = {row[0]: row[1:] for row in result.collect()}
    for name in COLUMN_NAMES[:2]:
        expected = rows.agg(count(name), corr(name, "label")).first()
        assert actual[name] == pytest.approx(tuple(expected), rel=1e-7)
    assert (actual["constant"], actual["empty"]) == ((200_000, None), (0, None))
    assert set(correlations(rows.limit(0), COLUMN_NAMES, "label").collect()) == {
        (name, 0, None) for name in COLUMN_NAMES
    }


def test_blockwise_drift_statistics_match_spark_aggregates(rows):
    result = drift(rows, COLUMN_NAMES, "kind", "base")
    assert "stddev_pop" not in get_physical_plan(result)
    actual = {row[:2]: row[2:6] for row in result.collect()}
    assert len(actual) == 3 * len(COLUMN_NAMES) and actual["constant", "late"][3] == 0
    for name in COLUMN_NAMES:
        null_and_zero_rates = (
            avg(col(name).eqNullSafe(value).cast("int")) for value in (None, 0)
        )
        stats_df = rows.groupBy("kind").agg(
            *null_and_zero_rates, avg(name), stddev_pop(name)
        )
        for kind, *expected in stats_df.collect():
            expected_approx = [
                value and pytest.approx(value, rel=1e-7) for value in expected
            ]
            assert list(actual[name, kind]) == expected_approx


def test_value_counts_does_not_explode_rows(rows):
    result = value_counts(rows, COLUMN_NAMES[1:], "name")
    assert "Generate" not in get_physical_plan(result)
    non_null_counts = (
        rows.dropna(subset="gappy").groupBy(lit("gappy"), "gappy").count().collect()
    )
    assert set(result.collect()) == {("constant", 0.1, 200_000), *non_null_counts}
