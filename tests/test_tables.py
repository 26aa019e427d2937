import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterflow.operators.series import copies
from meterflow.session import (
    SHARED_FOLDER_SETTING,
    IterativeMaterializer,
    get_shared_folder,
    staged,
)
from meterflow.sources import tables, upserts
from meterflow.sources.catalog import Catalog, build_standard_catalog
from meterflow.sources.tables import Table
from meterflow.sources.upserts import UpsertTable
from tests.helpers import (
    make_df,
    make_log,
    march,
    physical_plan,
    make_readings_df,
    collect_rows,
)

SCHEMA = "id long, part string, value double"


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, SCHEMA, records)


def _delete_obsolete_folders(table):
    for folder in table.obsolete_folders():
        shutil.rmtree(folder)


def test_new_or_truncated_table_is_empty_and_has_schema(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "absent"), SCHEMA, ["part"])
    assert (table.read().dtypes, table.read().count()) == (rows().dtypes, 0)
    table.replace(rows())
    assert (table.read().dtypes, table.read().count()) == (rows().dtypes, 0)


def test_tagged_loads_are_idempotent_and_support_time_travel(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, ["part"])
    table.append(rows((1, "a", 1.0)), "first")
    table.append(rows((2, "b", 2.0)), "second")
    table.append(rows((3, "b", 3.0)), "first")
    assert collect_rows(table.read()) == [(1, "a", 1), (2, "b", 2)]
    assert collect_rows(table.read(before="second")) == [(1, "a", 1)]
    with pytest.raises(ValueError, match="tag"):
        table.append(rows(), "../elsewhere")


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(rows((1, "a", 1.0)))
    failing_df = spark.range(8, numPartitions=8).select(
        "id",
        F.lit("a").alias("part"),
        F.when(F.col("id") < 7, 0.0).otherwise(F.raise_error("lost")).alias("value"),
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, "next")
    assert collect_rows(table.read()) == [(1, "a", 1)]
    table.replace(rows((2, "a", 2.0)), "next")
    assert collect_rows(table.read()) == [(2, "a", 2)]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, rows):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["id"], ["part"])
    table.upsert(rows((1, "a", 1.0), (2, "a", 2.0), (3, "b", 3.0)))
    table.upsert(
        rows((1, "a", None), (4, "b", 4.0)), "newest", delete=rows((3, "b", 0.0))
    )
    expected = [(1, "a", None), (2, "a", 2), (4, "b", 4)]
    assert collect_rows(table.read()) == expected
    assert (
        "(part"
        in physical_plan(table.read().filter("part = 'a'")).split("PartitionFilters")[1]
    )

    table.compact()
    assert collect_rows(table.read()) == expected
    assert "Exchange" not in physical_plan(table.read())
    _delete_obsolete_folders(table)
    assert collect_rows(table.read()) == expected
    assert table.has_load("newest")


def test_compaction_rewrites_only_changed_partitions(spark, tmp_path, rows):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["id"], ["part"])
    table.upsert(
        rows((1, "changed", 1.0), (2, "emptied", 2.0), (3, "untouched", 3.0)), "run_1"
    )
    table.upsert(rows((1, "changed", 5.0)), "run_2", delete=rows((2, "emptied", 0.0)))
    table.compact()
    assert {
        folder.name for folder in (tmp_path / table.loads()[-1].folder).glob("part=*")
    } == {
        "part=changed",
        "part=emptied",
    }

    table.upsert(rows((4, "new", 4.0)), "run_3")
    _delete_obsolete_folders(table)
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
    assert collect_rows(table.read()) == [
        (1, "changed", 5),
        (3, "untouched", 3),
        (4, "new", 4),
    ]
    assert collect_rows(table.read(before="run_3")) == [
        (1, "changed", 5),
        (3, "untouched", 3),
    ]


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_repeated_upserts_trigger_auto_compaction(spark, tmp_path, rows, partition_by):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, ["id"], partition_by, compact_every=2
    )
    for i in range(6):
        table.upsert(rows((1, "a", float(i))).coalesce(1), f"run_{i}")
    assert collect_rows(table.read()) == [(1, "a", 5)]
    assert len(table.read().inputFiles()) == 3


def test_cleanup_retains_latest_tag_per_job(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    for tag in ("import_-2", "import_7", "stream_0", "stream_1", "stream_2"):
        table.replace(rows((1, tag, 1.0)), tag)
    _delete_obsolete_folders(table)
    assert [load.tag for load in table.loads()] == ["import_7", "stream_1", "stream_2"]
    assert table.highest_tag("import_") == 7


def test_writer_deletes_only_its_own_obsolete_loads_after_grace_period(
    spark, tmp_path, rows
):
    UpsertTable(spark, str(tmp_path), SCHEMA, ["id"]).upsert(
        rows((1, "a", 0.0)), "run_0"
    )
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["id"], compact_every=2)
    for i in range(1, 9):
        snapshot_df = table.read()
        table.upsert(rows((1, "a", float(i))).coalesce(1), f"run_{i}")
    assert [load.tag for load in table.loads() if load.tag] == [
        "run_0",
        "run_4",
        "run_5",
        "run_6",
        "run_7",
        "run_8",
    ]
    assert (
        collect_rows(snapshot_df)
        == collect_rows(table.read(before="run_8"))
        == [(1, "a", 7)]
    )


def test_appended_loads_are_merged_to_bound_folder_count(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, ["part"])
    table.fold_every = 3
    for i in range(20):
        table.append(rows((i, "a", 0.0)).coalesce(1), f"run_{i}")
    assert collect_rows(table.read(), "id") == [(i,) for i in range(20)]
    assert table.read(before="run_19").count() == 19
    assert len(table.read().inputFiles()) <= 6 and len(table.loads()) <= 14


def test_merging_upsert_loads_preserves_deletes(spark, tmp_path, rows):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, ["id"], ["part"], compact_every=None
    )
    table.fold_every = 2
    for i in range(1, 8):
        table.upsert(
            rows((0, "a", float(i)), (i, "b", 0.0)), delete=rows((i - 3, "b", 0.0))
        )
    assert collect_rows(table.read()) == [
        (0, "a", 7),
        (5, "b", 0),
        (6, "b", 0),
        (7, "b", 0),
    ]


def test_read_fetches_metadata_only_for_new_loads(spark, tmp_path, rows):
    table = UpsertTable(spark, str(tmp_path / "odd, name"), SCHEMA, ["id"], ["part"])
    for i in range(3):
        table.read()
        table.upsert(rows((i, "a", 0.0)).coalesce(1))
    with (
        patch.object(upserts, "matching", wraps=upserts.matching) as glob_spy,
        patch.object(tables, "exists", wraps=tables.exists) as exists_spy,
    ):
        assert table.read().count() == table.read().count() == 3
    assert (glob_spy.call_count, exists_spy.call_count) == (1, 1)


def test_write_lists_table_once_and_continues_load_numbering_across_writers(
    spark, tmp_path, rows
):
    first_writer, second_writer = (
        Table(spark, str(tmp_path), SCHEMA) for _ in range(2)
    )
    with patch.object(tables, "names_in", wraps=tables.names_in) as listing_spy:
        load_name = first_writer.append(rows((1, "a", 1.0)), "one")
        second_writer.replace(rows((2, "a", 2.0)))
        assert first_writer.append(rows((1, "a", 1.0)), "one") == load_name
    assert listing_spy.call_count == 3
    assert [(load.number, load.mode) for load in first_writer.loads()] == [
        (1, "append"),
        (2, "replace"),
    ]


def test_iterative_materializer_deletes_previous_iteration(rows):
    materializer = IterativeMaterializer("trial")
    first_df = materializer.store(rows((1, "a", 1.0)))
    folder = Path(urlparse(first_df.inputFiles()[0]).path).parent
    assert collect_rows(
        materializer.store(first_df.withColumn("value", F.col("value") + 1))
    ) == [(1, "a", 2)]
    assert not folder.exists()


def test_large_catalog_routes_readings(spark, either_plan):
    template = build_standard_catalog().series[0]
    catalog = Catalog(
        replace(template, path=f"path{i}", sensor=f"MiAC{i}") for i in range(12_000)
    )
    readings_df = make_readings_df(
        spark, make_log("electrical", "MiAC11999", [(march(1), 2.0)])
    )
    assert collect_rows(copies(readings_df, catalog), "path", "value") == [
        ("path11999", 2)
    ]


def test_staged_table_is_deleted_on_context_exit(rows):
    with staged(rows((1, "a", 1.0)), "trial") as staged_df:
        assert collect_rows(staged_df) == [(1, "a", 1)]
        folder = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        assert folder.is_dir()
    assert not folder.exists() and folder.parent.is_dir()


def test_obsolete_folders_exclude_current_and_previous_versions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    for tag in ("a", "b", "c"):
        table.replace(rows((1, tag, 1.0)), tag)
    assert [Path(folder).name for folder in table.obsolete_folders()] == [
        table.loads()[0].folder
    ]


def test_standard_catalog_matches_dataset_catalog(spark, data_root):
    assert set(Catalog.read(spark, str(data_root / "sf0.001")).series) == set(
        build_standard_catalog().series
    )


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={SHARED_FOLDER_SETTING: "/shared/"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
