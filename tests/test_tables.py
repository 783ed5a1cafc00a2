from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from earshot.session import (
    cleanup_intermediates,
    create_local_dataframe,
    materialize,
    get_checkpoint_dir,
)
from earshot.sources import layout, tables
from earshot.sources.compaction import compact, get_file_stats_by_day
from earshot.sources.files import VersionLog
from earshot.sources.tables import LoadId, TableSpec
from earshot.sources.warehouse import Warehouse
from tests.comparing import collect_sorted_tuples
from tests.datasets import with_read_counter

MONDAY = date(2025, 6, 2)
TUESDAY = date(2025, 6, 3)
DAILY_TABLE_SPEC = TableSpec("gold", "things", "day", ("n",))


@pytest.fixture
def warehouse(spark, warehouse_dir):
    return Warehouse(spark, warehouse_dir)


@pytest.fixture
def table(warehouse):
    return warehouse.table(DAILY_TABLE_SPEC)


def rows(spark, *values):
    return create_local_dataframe(spark, values, "day date, n int")


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(rows(spark, (MONDAY, 1)))
    failing_df = rows(spark, (MONDAY, 2), (TUESDAY, 3)).repartition(2)
    failing_df = failing_df.filter(
        F.assert_true(F.col("n") < 3, "stopped on purpose").isNull()
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="stopped on purpose"):
            write(failing_df)
    assert collect_sorted_tuples(table.read()) == [(MONDAY, 1)]


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, table):
    table.replace(rows(spark, (MONDAY, 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("n", F.col("n") + 1))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([(MONDAY, 1)], [(MONDAY, 2)])


def test_append_is_idempotent_per_load_id(spark, table):
    for position, n in [(1, 10), (1, 11), (2, 20), (1, 12)]:
        table.append(rows(spark, (MONDAY, n)), LoadId("feed", position))
    table.append(rows(spark, (MONDAY, 30)), LoadId("other feed", 1))
    assert collect_sorted_tuples(table.read(), "n") == [(10,), (20,), (30,)]


def test_replace_days_preserves_files_of_other_partitions(spark, table):
    table.replace(rows(spark, (MONDAY, 1), (TUESDAY, 2), (None, 3)))
    dirs_before = table.folders()
    table.replace_days(rows(spark, (TUESDAY, 4)), {TUESDAY, None})
    assert collect_sorted_tuples(table.read()) == [(MONDAY, 1), (TUESDAY, 4)]
    (retained_dir,) = set(dirs_before) & set(table.folders())
    assert retained_dir.endswith(f"day={MONDAY}")
    assert set(table.unused_folders()) == set(dirs_before) - {retained_dir}
    assert all(Path(directory).exists() for directory in dirs_before)


def test_overwrite_days_replaces_only_written_partitions(spark, table):
    table.replace(rows(spark, (MONDAY, 1), (TUESDAY, 2)))
    table.overwrite_days(rows(spark, (TUESDAY, 3)))
    assert collect_sorted_tuples(table.read()) == [(MONDAY, 1), (TUESDAY, 3)]


def test_schema_evolution_adds_columns_and_rejects_type_changes(spark, table):
    table.replace(rows(spark, (MONDAY, 1)))
    table.append(rows(spark, (MONDAY, 2)).withColumn("note", F.lit("new")))
    assert collect_sorted_tuples(table.read(), "n", "note") == [(1, None), (2, "new")]
    with pytest.raises(TypeError, match="n:string"):
        table.append(rows(spark, (MONDAY, 3)).withColumn("n", F.lit("three")))


def test_empty_table_preserves_schema(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(spark))
    assert (table.read().dtypes, table.read().count()) == (
        [("day", "date"), ("n", "int")],
        0,
    )


def test_files_are_sorted_by_cluster_columns(spark, table):
    table.replace(rows(spark, *[(MONDAY, n * 7 % 20) for n in range(20)]))
    (file,) = Path(table.folders()[0]).glob("*.parquet")
    assert pq.read_table(file, partitioning=None)["n"].to_pylist() == list(range(20))


def test_large_load_is_range_partitioned_across_files(
    spark, table, settings, monkeypatch
):
    monkeypatch.setattr(layout, "SMALL_LOAD_BYTES", 0)
    monkeypatch.setattr(layout, "LARGE_LOAD_BYTES", 0)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_key = F.expr("if(id % 3 = 0, 500, id % 1000)")
    table.replace(
        spark.range(24_000).select(
            "id", F.lit(MONDAY).alias("day"), skewed_key.alias("n")
        )
    )

    paths = Path(table.folders()[0]).glob("*.parquet")
    keys_per_file = sorted(
        pq.read_table(path, partitioning=None)["n"].to_pylist() for path in paths
    )
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert len(keys) == 24_000 and keys == sorted(keys)
    assert max(map(len, keys_per_file)) < 24_000 / 4


def test_version_log_rejects_duplicate_version(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path))
    log.add(1, {"by": "first"})
    with pytest.raises(RuntimeError, match="another writer"):
        log.add(1, {"by": "second"})
    assert log.latest() == {"by": "first"}


def test_new_and_stale_readers_find_latest_version(spark, tmp_path):
    writer, stale_reader = (VersionLog(spark, str(tmp_path)) for _ in range(2))
    assert stale_reader.latest() is None
    for version in range(1, 40):
        writer.add(version, {"n": version})
        assert VersionLog(spark, str(tmp_path)).latest() == {"n": version}
        if version % 13 == 0:
            assert stale_reader.latest() == {"n": version}


def test_finds_latest_version_when_earlier_versions_are_missing(spark, tmp_path):
    VersionLog(spark, str(tmp_path)).add(700, {"n": 700})
    assert VersionLog(spark, str(tmp_path)).latest() == {"n": 700}


def test_warehouse_lists_tables_and_registers_them_for_sql(spark, warehouse, table):
    table.replace(rows(spark, (MONDAY, 1), (TUESDAY, 2)))
    assert [gold_table.spec for gold_table in warehouse.tables("gold")] == [
        DAILY_TABLE_SPEC
    ]
    warehouse.register_tables()
    assert spark.sql("SELECT sum(n) FROM gold_things").first()[0] == 3


def test_only_custom_layers_are_prefixed_outside_production(spark):
    dev = Warehouse(spark, target="dev")
    prod = Warehouse(spark)
    assert [dev.layer_name("gold"), dev.layer_name("reports")] == [
        "gold",
        "dev_reports",
    ]
    assert prod.layer_name("reports") == "reports"


def test_dev_target_does_not_modify_production(spark, warehouse, warehouse_dir):
    warehouse.publish(DAILY_TABLE_SPEC, rows(spark, (MONDAY, 1)))
    Warehouse(spark, warehouse_dir, "dev").publish(
        DAILY_TABLE_SPEC, rows(spark, (MONDAY, 2))
    )
    assert collect_sorted_tuples(warehouse.read("gold", "things")) == [(MONDAY, 1)]


def test_compaction_preserves_concurrent_appends(spark, warehouse, table, monkeypatch):
    original_write = table._write_distributed

    def write_with_concurrent_append(*args):
        other_warehouse = Warehouse(spark, warehouse.root)
        other_warehouse.table(DAILY_TABLE_SPEC).append(rows(spark, (MONDAY, 3)))
        return original_write(*args)

    table.append(rows(spark, (MONDAY, 1)))
    table.append(rows(spark, (MONDAY, 2)))
    monkeypatch.setattr(table, "_write_distributed", write_with_concurrent_append)
    compact(table)
    assert (collect_sorted_tuples(table.read(), "n"), len(table.folders())) == (
        [(1,), (2,), (3,)],
        2,
    )


def test_compaction_splits_large_partition_by_range_and_is_idempotent(spark, table):
    for start in range(6):
        table.append(rows(spark, *[(MONDAY, n) for n in range(start, 6000, 6)]))
    target_bytes = get_file_stats_by_day(table)[MONDAY].size // 3 + 1
    compact(table, target_bytes)
    paths = Path(table.folders()[0]).glob("*.parquet")
    keys_per_file = sorted(
        pq.read_table(path, partitioning=None)["n"].to_pylist() for path in paths
    )
    assert len(keys_per_file) == 3 and sum(keys_per_file, []) == list(range(6000))
    compacted_dirs = table.folders()
    compact(table, target_bytes)
    assert table.folders() == compacted_dirs


def test_merge_is_not_committed_when_rows_change(spark, table):
    table.append(rows(spark, (MONDAY, 1), (MONDAY, 1), (None, None)))
    dirs_before = table.folders()
    for corrupt in (lambda df: df.distinct(), lambda df: df.fillna(0)):
        with pytest.raises(RuntimeError, match="would have changed"):
            table.merge(table.holdings(), corrupt)
    assert table.folders() == dirs_before


@pytest.mark.parametrize(("files", "passes"), [(1, 2), (2, 3)])
def test_merge_validation_does_not_rescan_source_files(
    spark, table, monkeypatch, files, passes
):
    batch = [(None, n) for n in (None, *range(99))]
    for _ in range(3):
        table.append(rows(spark, *batch))
    rows_before = collect_sorted_tuples(table.read())
    original_read = table._read
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        table, "_read", lambda *args: with_read_counter(original_read(*args), rows_read)
    )
    compact(table, get_file_stats_by_day(table)[None].size // files + 1)
    assert rows_read.value == passes * len(rows_before)
    assert (
        collect_sorted_tuples(table.read()),
        get_file_stats_by_day(table)[None].count,
    ) == (rows_before, files)


def test_merge_validation_tolerates_rescans_and_detects_data_loss(spark, table):
    table.append(rows(spark, *[(MONDAY, 1), (None, None)] * 2))
    rows_before = collect_sorted_tuples(table.read())
    dirs_before = table.folders()
    for corrupt in (lambda df: df.distinct(), lambda df: df.limit(0)):
        with pytest.raises(RuntimeError, match="would have changed"):
            table.merge(
                table.holdings(), lambda df: corrupt(df.repartitionByRange(2, "n")), 2
            )
    table.merge(table.holdings(), lambda df: df.repartitionByRange(2, "n"))
    assert (
        collect_sorted_tuples(table.read()) == rows_before
        and table.folders() != dirs_before
    )


def test_compacts_empty_files(spark, warehouse):
    log_table = warehouse.table(TableSpec("artifacts", "log"))
    for _ in range(2):
        log_table.append(rows(spark))
    assert compact(log_table)[None].count == 2
    assert (
        collect_sorted_tuples(log_table.read()),
        get_file_stats_by_day(log_table)[None].count,
    ) == ([], 1)


def test_table_tracks_positions_of_most_recent_writers_only(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "REMEMBERED_WRITERS", 2)
    for position, writer in enumerate("abac"):
        table.append(rows(spark), LoadId(writer, position))
    assert list(map(table.position, "abc")) == [2, None, 3]


def test_compacts_unpartitioned_table(spark, warehouse):
    log_table = warehouse.table(TableSpec("artifacts", "log"))
    for n in range(3):
        log_table.append(rows(spark, (MONDAY, n)))
    compact(log_table)
    assert (
        collect_sorted_tuples(log_table.read(), "n"),
        len(log_table.read().inputFiles()),
    ) == ([(0,), (1,), (2,)], 1)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_cleanup_deletes_only_intermediates_created_in_scope(spark):
    existing_df = materialize(rows(spark, (MONDAY, 1)), "earlier")
    with cleanup_intermediates(spark):
        intermediate_df = materialize(existing_df, "passing")
        published_df = Warehouse(spark).publish(DAILY_TABLE_SPEC, intermediate_df)
        (file,) = (
            Path(uri.removeprefix("file:")) for uri in intermediate_df.inputFiles()
        )
        assert file.exists()
    assert not file.parent.exists()
    assert (
        collect_sorted_tuples(existing_df)
        == collect_sorted_tuples(published_df)
        == [(MONDAY, 1)]
    )
