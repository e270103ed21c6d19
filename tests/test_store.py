"""Tests for store file layout, compaction and writer leases. All data is synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from oncoloom import cli
from oncoloom.sources import leases, parquet
from oncoloom.sources.dataset import Dataset
from oncoloom.sources.folders import Folder
from oncoloom.sources.parquet import VersionedTable
from oncoloom.sources.store import CuratedStore
from tests.support.builders import call, make_df, sample
from tests.support.compare import assert_rows, collect_rows
from tests.support.physical import peak_task_memory, settings


def get_row_group_gene_ranges(folder):
    """Return the (min, max) gene statistics of each row group, grouped by file."""
    footers = [pq.read_metadata(path) for path in folder.rglob("part-*.parquet")]
    gene_chunks_by_file = [
        [
            file.row_group(n).column(file.schema.names.index("gene"))
            for n in range(file.num_row_groups)
        ]
        for file in footers
    ]
    return [
        [(c.statistics.min or "", c.statistics.max or "") for c in file]
        for file in gene_chunks_by_file
    ]


def test_write_coalesces_files_and_enables_row_group_skipping_by_gene(
    spark, generated_dataset, tmp_path
):
    calls_df = Dataset(spark, generated_dataset).variants.repartition(40, "pos")
    for size in ("64m", "32k"):
        shuffle_conf = {
            "spark.sql.shuffle.partitions": "200",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": size,
        }
        with settings(spark, shuffle_conf):
            CuratedStore(spark, str(tmp_path / size)).add_calls(
                calls_df, datetime(2026, 1, 1)
            )
    n_batches = calls_df.select("batch_id").distinct().count()
    assert len(get_row_group_gene_ranges(tmp_path / "64m")) == n_batches
    gene_ranges = [
        bounds
        for file in get_row_group_gene_ranges(tmp_path / "32k")
        for bounds in file
    ]
    assert (
        sum(low <= "KRAS" <= high for low, high in gene_ranges) < len(gene_ranges) / 5
    )


def n_files(table):
    return table.read_with_files().select("file.id").distinct().count()


def test_compaction_is_lossless_crash_safe_and_idempotent(spark, tmp_path, monkeypatch):
    store = CuratedStore(spark, str(tmp_path)).create()
    for day in range(3):
        calls = [
            call(pos=day, batch_id=batch) for batch in ("", "a b/5%", f"alone{day}")
        ]
        store.add_calls(make_df(spark, "variants", calls), datetime(2026, 1, day + 1))
        store.samples.append(
            make_df(spark, "samples", [sample(f"S{day}", notes="")]).coalesce(1)
        )
    rows_before = {
        name: collect_rows(table.read()) for name, table in store.tables.items()
    }

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "publish", lambda *_: 1 / 0)
        store.compact()
    assert store.compact() == {"samples": 3, "variants": 6}
    assert store.compact() == {"samples": 0, "variants": 0}
    for name, table in store.tables.items():
        assert_rows(table.read(), rows_before[name])
    assert (n_files(store.samples), n_files(store.variants)) == (1, 5)

    store.variants.insert_absent(
        make_df(spark, "variants", [call(pos=n, batch_id="") for n in (2, 3)])
    )
    assert cli.main(["compact", "--store", store.path]) == 0
    assert (store.variants.read().count(), n_files(store.variants)) == (10, 5)


def test_partition_above_target_size_is_compacted_into_multiple_files_once(
    spark, tmp_path
):
    table = CuratedStore(spark, str(tmp_path)).variants
    for start in range(0, 60, 10):
        table.append(
            make_df(spark, "variants", [call(pos=start + n) for n in range(10)])
        )
    target_bytes = (
        sum(path.stat().st_size for path in tmp_path.rglob("part-*.parquet")) // 2 + 1
    )
    assert (
        table.compact(target_bytes) == 6
        and n_files(table) == 2
        and table.compact(target_bytes // 2) == 0
    )
    assert_rows(table.read().select("pos"), [(pos,) for pos in range(60)])


@pytest.mark.parametrize("batch", ["", "a b+=/5%", "__HIVE_DEFAULT_PARTITION__"])
def test_range_sorted_partition_is_compacted_into_one_sorted_file(
    spark, tmp_path, monkeypatch, batch
):
    monkeypatch.setattr(parquet, "SORT_ROWS", 10)
    table = CuratedStore(spark, str(tmp_path)).variants
    for day in range(2):
        calls = [
            call(pos=n, batch_id=batch, gene=f"G{n % 7}") for n in range(day, 50, 2)
        ]
        table.append(make_df(spark, "variants", [*calls, call(pos=day)]))
    rows_before = collect_rows(table.read())
    assert table.compact() == 4 and n_files(table) == 2 and table.compact() == 0
    assert_rows(table.read(), rows_before)
    compacted_tables = [
        pq.ParquetFile(path).read() for path in tmp_path.glob("*/_merged/*/*/part-*")
    ]
    genes = max(
        (arrow_table["gene"].to_pylist() for arrow_table in compacted_tables), key=len
    )
    assert genes == sorted(f"G{n % 7}" for n in range(50))


def test_compaction_task_memory_does_not_scale_with_partition_size(spark, tmp_path):
    def measure_peak_memory(n_rows):
        table = CuratedStore(spark, str(tmp_path / str(n_rows))).variants
        for day in range(2):
            calls_df = spark.range(day, n_rows, 2)
            table.append(
                calls_df.selectExpr("'b1' batch_id", "id pos", "string(id % 97) gene")
            )
        return peak_task_memory(spark, table.compact)

    assert measure_peak_memory(800_000) < 1.5 * measure_peak_memory(200_000)


def test_versioned_table_reads_a_bounded_history(spark, tmp_path):
    schema = StructType.fromDDL("key long, value long")
    table = VersionedTable(spark, str(tmp_path), schema, ["key"], max_writes=2).create()
    for version in (0, 1, 2, 3, 4, 5, 6, 6, 6):
        updates_df = spark.range(1, numPartitions=1).selectExpr(
            f"{version % 3}L key", f"{version}L value"
        )
        table.update(updates_df, version)
    assert_rows(table.read(), [(0, 6), (1, 4), (2, 5)])
    assert_rows(table.read(before=6), [(0, 3), (1, 4), (2, 5)])
    assert len(table.read().inputFiles()) <= 3


def test_second_writer_is_rejected_while_lease_is_held(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(leases, "STALE_AFTER_SECONDS", 2)
    first, second = (
        CuratedStore(spark, str(tmp_path), patience_seconds=3) for _ in range(2)
    )
    with first.loading(), pytest.raises(leases.StoreBusyError), second.loading():
        pass
    with second.loading():
        pass


def test_stale_lease_does_not_block_restart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(leases, "STALE_AFTER_SECONDS", 1)
    Folder(spark, f"{tmp_path}/_writers").write("left-by-a-killed-job")
    with CuratedStore(spark, str(tmp_path), patience_seconds=30).loading():
        pass


def test_concurrent_writers_are_mutually_exclusive(spark, tmp_path):
    active_writers, active_counts = set(), []

    def run_writer(writer_id):
        with leases.sole_writer(Folder(spark, str(tmp_path)), patience_seconds=120):
            active_writers.add(writer_id)
            time.sleep(0.05)
            active_counts.append(len(active_writers))
            active_writers.remove(writer_id)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_writer, range(8)))
    assert active_counts == [1] * 8
