import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.compare import assert_tables_equal
from tickwin.operators import skew
from tickwin.session import derive_session


@pytest.fixture
def never_broadcast(monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)


def skewed_rows(spark):
    """Build a DataFrame with skewed join keys, some of them null.

    Key 0 holds half of the rows. Key 1 holds a quarter and has no match in the lookup table.
    """
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN 1 WHEN id > 20 THEN id % 97 END"
    return spark.range(4000).selectExpr(f"{key_expr} AS key", "id")


def lookup(spark):
    return (
        spark.range(90).selectExpr("id % 80 AS key", "id AS entry").filter("key != 1")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, never_broadcast, how):
    skewed_df = skewed_rows(spark)
    lookup_df = lookup(spark)
    assert_tables_equal(
        skew.join_lookup(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(("hot_key", "how"), [("0", "left_semi"), ("NULL", "left")])
def test_hot_key_is_distributed_across_tasks(spark, never_broadcast, hot_key, how):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session = derive_session(spark, settings)
    skewed_df = skewed_rows(session).withColumn(
        "key", expr(f"IF(key = 0, {hot_key}, key)")
    )
    joined_df = skew.join_lookup(skewed_df, lookup(session), ["key"], how)
    rows_per_task = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(rows_per_task) < sum(rows_per_task) / 4


def test_wide_rows_are_not_broadcast_despite_low_row_count(spark):
    assert skew.fits_broadcast(
        spark.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    )
    for wide_expr in (
        "repeat('x', 400000)",
        "array_repeat(id, 50000)",
        "map(1, repeat('x', 400000))",
    ):
        assert not skew.fits_broadcast(
            spark.range(100).selectExpr("id", f"{wide_expr} AS wide")
        )
