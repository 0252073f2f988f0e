from pathlib import Path
from types import SimpleNamespace

import pytest

from tickwin.session import derive_session
from tickwin.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    releasing_copies,
    get_shared_root,
    temporary_folder,
)


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    shared_uri = Path(spark.conf.get(SHARED_FOLDER_SETTING)).as_uri()
    assert materialized_df.count() == 5
    assert all(file.startswith(shared_uri) for file in materialized_df.inputFiles())


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_folder_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").touch()
    with pytest.raises(RuntimeError), temporary_folder(
        spark, "work", str(tmp_path)
    ) as folder:
        Path(folder, "scratch").touch()
        raise RuntimeError
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_derived_session_inherits_settings_and_isolates_overrides(spark):
    parent = derive_session(spark, {"spark.sql.files.maxRecordsPerFile": "7"})
    child = derive_session(parent, {"spark.sql.shuffle.partitions": "2"})
    assert child.conf.get("spark.sql.files.maxRecordsPerFile") == "7"
    assert child.conf.get("spark.sql.shuffle.partitions") == "2"
    assert parent.conf.get("spark.sql.shuffle.partitions") == "8"


def test_job_deletes_intermediate_files_and_preserves_result(spark):
    intermediate_files = []

    @releasing_copies
    def compute_total(numbers_df):
        materialized_df = materialize(numbers_df, "numbers")
        intermediate_files.extend(
            file.removeprefix("file://") for file in materialized_df.inputFiles()
        )
        return materialized_df.selectExpr("sum(id) AS total")

    assert compute_total(spark.range(5)).first().total == 10
    assert intermediate_files and not any(
        Path(file).exists() for file in intermediate_files
    )
