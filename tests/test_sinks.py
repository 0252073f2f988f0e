import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import sorted_rows
from tickwin.sinks import versioned
from tickwin.sinks.append import AppendTable
from tickwin.sinks.versioned import VersionedTable

SCHEMA = "day int, amount bigint"


def make_amounts_df(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def fail_on_negative_amount(df):
    """Pass rows through unchanged, failing any task that processes a negative amount."""
    return df.repartition(3).filter("assert_true(amount >= 0) IS NULL OR rand() < 0")


def add_up(stored, changes):
    return (
        stored.unionByName(changes).groupBy("day").agg(F.sum("amount").alias("amount"))
    )


def make_day_partitioned_table(path) -> VersionedTable:
    return VersionedTable(str(path), SCHEMA, part=col("day"))


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(str(tmp_path / "table"), SCHEMA)
    assert sorted_rows(table.read(spark)) == []
    with pytest.raises(PySparkException):
        table.append(
            fail_on_negative_amount(make_amounts_df(spark, (1, 10), (1, -1))),
            batch_id=0,
        )
    assert sorted_rows(table.read(spark)) == []

    assert table.append(make_amounts_df(spark, (1, 10)), batch_id=0)
    assert not table.append(make_amounts_df(spark, (1, 10)), batch_id=0)
    assert table.append(make_amounts_df(spark, (2, 20)), batch_id=1)
    assert sorted_rows(table.read(spark)) == [(1, 10), (2, 20)]
    assert sorted_rows(spark.read.parquet(table.path)) == [(1, 10, 0), (2, 20, 1)]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = make_day_partitioned_table(tmp_path)
    table.upsert(make_amounts_df(spark, (1, 10), (2, 20)), add_up)
    table.upsert(make_amounts_df(spark, (2, 5), (3, 30)), add_up)
    assert sorted_rows(table.read(spark)) == [(1, 10), (2, 25), (3, 30)]
    assert sorted(partition.name for partition in tmp_path.glob("v1/part=*")) == [
        "part=2",
        "part=3",
    ]
    assert sorted_rows(table.read(spark, before=1)) == [(1, 10), (2, 20)]
    assert sorted_rows(VersionedTable(str(tmp_path)).read(spark)) == [
        (1, 10),
        (2, 25),
        (3, 30),
    ]


def test_versioned_upsert_is_idempotent_across_failures_and_restarts(spark, tmp_path):
    make_day_partitioned_table(tmp_path).upsert(
        make_amounts_df(spark, (1, 10)), add_up, version=0
    )
    with pytest.raises(PySparkException):
        invalid_df = make_amounts_df(spark, (1, 5), (2, -1))
        make_day_partitioned_table(tmp_path).upsert(
            invalid_df,
            lambda old, new: fail_on_negative_amount(add_up(old, new)),
            version=1,
        )
    assert sorted_rows(make_day_partitioned_table(tmp_path).read(spark)) == [(1, 10)]
    for _ in range(2):
        make_day_partitioned_table(tmp_path).upsert(
            make_amounts_df(spark, (1, 5)), add_up, version=1
        )
    assert sorted_rows(make_day_partitioned_table(tmp_path).read(spark)) == [(1, 15)]


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "GRACE_WRITES", 1)
    make_day_partitioned_table(tmp_path).write(make_amounts_df(spark, (1, 0)))
    table = make_day_partitioned_table(tmp_path)
    for row in [(2, 1), (1, 2), (1, 3), (1, 4)]:
        table.write(make_amounts_df(spark, row))
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        "v0",
        "v1",
        "v3",
        "v4",
    ]
    assert sorted_rows(table.read(spark)) == [(1, 4), (2, 1)]


def test_replace_table_accepts_empty_dataframe(spark, tmp_path):
    versioned.replace_table(make_amounts_df(spark, (1, 10)), str(tmp_path))
    assert (
        sorted_rows(versioned.replace_table(make_amounts_df(spark), str(tmp_path)))
        == []
    )


def test_superseded_lists_expired_versions_after_restarts(spark, tmp_path):
    make_day_partitioned_table(tmp_path).write(make_amounts_df(spark, (2, 0)))
    for amount in range(1, 15):
        make_day_partitioned_table(tmp_path).write(make_amounts_df(spark, (1, amount)))
    assert make_day_partitioned_table(tmp_path).superseded(spark) == [
        f"{tmp_path}/v{version}" for version in (1, 2, 3)
    ]
