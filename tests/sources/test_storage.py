"""Tests for source tables, the read-through cache, versioned outputs, the shared folder and JDBC."""

import uuid
from pathlib import Path
from unittest.mock import Mock

import pytest
from tablewright.sources import catalog, workspace
from tablewright.sources.cache import read_through_cache
from tablewright.sources.versions import VersionedFolder
from tests.support import assert_rows, get_physical_plan


def test_missing_source_column_raises(spark, table, tmp_path):
    table("point_id int, x float", [(1, 2.0)]).write.parquet(
        str(tmp_path / "xy_points.parquet")
    )
    with pytest.raises(ValueError, match=r"lacks the columns \['y'\]"):
        catalog.read_table(spark, tmp_path, catalog.POINTS)


def test_narrower_stored_types_are_widened(spark, table, tmp_path):
    table("point_id int, x float, y int", [(1, 2.5, 3)]).write.parquet(
        str(tmp_path / "xy_points.parquet")
    )
    assert dict(
        catalog.read_table(spark, tmp_path, catalog.POINTS).dtypes
    ) == catalog.get_declared_types(catalog.POINTS)


def test_key_is_excluded_from_features_and_lookup_is_pushed_down(spark, tiny_dir):
    customers = catalog.read_keyed(spark, tiny_dir, catalog.CUSTOMERS)
    key = customers.rows.first().customer_id
    assert customers.features == ["gender", "age", "annual_income", "spending_score"]
    assert [row.customer_id for row in customers.lookup(key).collect()] == [key]
    assert f"EqualTo(customer_id,{key})" in get_physical_plan(customers.lookup(key))


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_cache_hit_does_not_read_source(spark, table, tmp_path, file_format):
    source = Mock(
        side_effect=[
            table("x bigint, code string", [(value, "007")]) for value in (1, 2)
        ]
    )
    results = [
        read_through_cache(
            spark, tmp_path, source, file_format=file_format, refresh=i == 2
        )
        for i in range(4)
    ]
    assert [result.from_cache for result in results] == [False, True, False, True]
    assert [tuple(result.rows.first()) for result in results] == [
        (1, "007"),
        (1, "007"),
        (2, "007"),
        (2, "007"),
    ]


def test_partially_written_version_is_cache_miss(spark, table, tmp_path):
    (tmp_path / "version-000001").mkdir()
    (tmp_path / "version-000001" / "part-00000.csv").write_text("x,y\n666,")
    result = read_through_cache(
        spark, tmp_path, lambda: table("x int, y int", [(1, 2)])
    )
    assert not result.from_cache
    assert_rows(result.rows, [(1, 2)])


def test_version_with_missing_file_is_rejected(spark, table, tmp_path):
    read_through_cache(spark, tmp_path, lambda: table("x int, y int", [(1, 2), (3, 4)]))
    next(tmp_path.rglob("*.csv")).unlink()
    with pytest.raises(OSError, match="files were removed"):
        VersionedFolder(spark, tmp_path).read()
    assert_rows(
        read_through_cache(
            spark, tmp_path, lambda: table("x int, y int", [(5, 6)])
        ).rows,
        [(5, 6)],
    )


def test_rerun_replaces_output_without_deleting_files(spark, table, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    folder.write(table("x int", [1, 2]))
    paths_before = set(tmp_path.rglob("*"))
    folder.write(table("kind string, x int", [("a", 3)]), partition_by=["kind"])
    assert_rows(folder.read(), [("a", 3)])
    assert paths_before < set(tmp_path.rglob("*"))


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(workspace.make_temp_path(spark, "scratch")).parent == Path(shared_dir)
    assert workspace.checkpoint(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_spark)
