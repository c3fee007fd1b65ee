from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tradeloom.session import computed_once, run_concurrently
from tradeloom.workspace import Scratch, generate_temp_path, get_shared_folder


def test_temp_path_is_under_checkpoint_dir(spark):
    assert generate_temp_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_scratch_space_is_cleaned_up_on_error(spark):
    with pytest.raises(ZeroDivisionError), Scratch(spark) as scratch:
        scratch_file = Path(
            scratch.keep(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists()
        raise ZeroDivisionError
    assert not scratch_file.exists()


def test_scratch_writes_sorted_partitions_and_removes_only_its_own_folder(
    spark, tmp_path
):
    (tmp_path / "other").write_text("not the job's")
    df = spark.range(200).selectExpr("id * 37 % 200 AS key", "id % 2 AS part")
    with Scratch(spark, within=str(tmp_path)) as scratch:
        partition_dirs = scratch.write_parts(df, ["key"])
        keys = {
            partition: pq.read_table(path)["key"].to_pylist()
            for partition, path in partition_dirs.items()
        }
    assert keys == {partition: list(range(partition, 200, 2)) for partition in (0, 1)}
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_concurrent_actions_share_cached_result_and_exception(spark):
    calls = []

    class Counts:
        @computed_once
        def rows(self):
            calls.append("rows")
            return spark.range(3).count()

        @computed_once
        def broken(self):
            calls.append("broken")
            return self.rows / 0

    counts = Counts()
    assert run_concurrently(spark, *[lambda: counts.rows] * 4) == [3] * 4
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, *[lambda: counts.broken] * 4)
    assert calls == ["rows", "broken"]
