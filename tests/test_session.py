from types import SimpleNamespace

import pytest

from quillwake.files import Location
from quillwake.session import (
    materialize,
    create_scratch_dir,
    settings,
    make_rolling_materializer,
    workspace,
)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    df = materialize(spark.range(3).filter("id > 0"), "test")
    assert df.count() == 2
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_settings_are_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.variant.allowDuplicateKeys": "true",
    }
    with pytest.raises(KeyError), settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_workspace_cleanup_preserves_materialized_results(spark):
    with workspace(spark, "test") as materialize_temp:
        intermediate_df = materialize_temp(spark.range(3))
        files = intermediate_df.inputFiles()
        result_df = materialize(intermediate_df, "test")
    assert files and not any(Location(spark, file).exists() for file in files)
    assert result_df.count() == 3


def test_rolling_materializer_keeps_only_latest_iteration(spark):
    materialize_next = make_rolling_materializer(spark, "test")
    first_df = materialize_next(spark.range(3))
    files = first_df.inputFiles()
    second_df = materialize_next(first_df.filter("id > 0"))
    assert not any(Location(spark, file).exists() for file in files)
    assert second_df.count() == 2


def test_cleanup_ignores_non_temporary_dirs(spark, tmp_path):
    Location(spark, str(tmp_path)).free_temporary_folder()
    assert tmp_path.exists()
