from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from milepost.sources import storage
from milepost.sources.scratch import materialize, scratch_tables, get_scratch_dir


def make_stub_session(master: str, settings: dict[str, str]):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_dir_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_scratch_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_scratch_dir_falls_back_to_warehouse_dir(master):
    session = make_stub_session(
        master, {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    )
    assert get_scratch_dir(session) == "hdfs:///warehouse/milepost_scratch"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_rejects_local_fallback_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(
            make_stub_session(
                master, {"spark.sql.warehouse.dir": "file:/home/spark-warehouse"}
            )
        )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as write_scratch_table:
        scratch_df = write_scratch_table(spark.range(5))
        materialized_df = materialize(scratch_df.filter("id > 2"))
        files = scratch_df.inputFiles()
    assert files and not any(storage.exists(spark, file) for file in files)
    assert sorted(row.id for row in materialized_df.collect()) == [3, 4]


def test_temporary_folder_cleanup_preserves_sibling_dirs(spark, tmp_path):
    (tmp_path / "keep").mkdir()
    with storage.temporary_folder(spark, str(tmp_path)) as temp_dir:
        storage.write_marker(spark, f"{temp_dir}/marker")
    assert storage.list_names(spark, str(tmp_path)) == ["keep"]


def test_staged_output_is_not_published_on_failure(spark, tmp_path):
    with pytest.raises(RuntimeError), storage.published_at_once(
        spark, f"{tmp_path}/table"
    ) as staging_dir:
        storage.write_marker(spark, f"{staging_dir}/marker")
        raise RuntimeError("stopped by the test")
    assert storage.list_names(spark, str(tmp_path)) == []
