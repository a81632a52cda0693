"""Per-task memory usage stays bounded as the input grows, even with Spark's default session configuration."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.audits import raw_rows
from tallyhouse.feeds import ORDERS
from tallyhouse.jobs.quarantine import quarantine_orders
from tallyhouse.queries.bronze import bronze_reload_batch
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.per_file import map_files
from tallyhouse.storage.warehouse import Warehouse
from tests.builders import march_timestamp, make_order, write_dataset
from tests.comparing import rows
from tests.stages import finished_stages

SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
SHUFFLE_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def plain(spark):
    session = spark.newSession()
    for config_key in (
        SPLIT_SIZE_KEY,
        SHUFFLE_SIZE_KEY,
        "spark.sql.maxConcurrentOutputFileWriters",
    ):
        session.conf.unset(config_key)
    return session


@pytest.fixture
def orders(plain, tmp_path):
    records = [
        make_order(
            row_id, march_timestamp(15 + row_id % 5), profit="1" if row_id % 7 else "?"
        )
        for row_id in range(70)
    ]
    return Dataset(plain, write_dataset(tmp_path / "shop", records)).raw(ORDERS)


def get_writer_peak_memory(stages):
    return {stage.peakExecutionMemory() for stage in stages if stage.outputRecords()}


def test_quarantine_is_written_without_sorting(plain, orders, tmp_path):
    with finished_stages(plain) as stages:
        assert quarantine_orders(
            orders, Warehouse(plain, str(tmp_path / "tables"))
        ) == {"bad_profit": 10}
    assert get_writer_peak_memory(stages) == {0}


def test_warehouse_preserves_user_configured_split_size(plain, tmp_path):
    plain.conf.set(SPLIT_SIZE_KEY, "1g")
    Warehouse(plain, str(tmp_path))
    assert plain.conf.get(SPLIT_SIZE_KEY) == "1g"


def test_warehouse_limits_input_and_shuffle_partition_sizes(plain, tmp_path):
    Warehouse(plain, str(tmp_path))
    assert (plain.conf.get(SPLIT_SIZE_KEY), plain.conf.get(SHUFFLE_SIZE_KEY)) == (
        "16m",
        "16m",
    )


def test_large_history_is_read_in_small_partitions_at_low_parallelism(plain, tmp_path):
    plain.conf.set("spark.sql.files.minPartitionNum", "1")
    lines_df = plain.range(0, 40_000, 1, 4).selectExpr(
        "id AS row_id", "repeat(md5(string(id)), 32) AS ship_mode"
    )
    lines_df.write.parquet(str(tmp_path / "bronze_orders.parquet"), compression="none")
    assert Dataset(plain, str(tmp_path)).raw(ORDERS).rdd.getNumPartitions() == 4


def test_bronze_partitions_are_appended_and_replaced_without_sorting(
    plain, orders, tmp_path
):
    table = Warehouse(plain, str(tmp_path / "tables")).bronze(ORDERS)
    with finished_stages(plain) as stages:
        table.append(orders)
        table.replace_parts(orders)
    assert get_writer_peak_memory(stages) == {0} and table.read().count() == 70


def test_reloaded_lines_are_counted_without_shuffling_every_id(spark, tmp_path):
    line_count = 12_800
    dataset_dir = write_dataset(
        tmp_path, [make_order(row_id) for row_id in range(line_count)]
    )
    with finished_stages(spark) as stages:
        counts = rows(
            bronze_reload_batch(spark, dataset_dir).select("load_mode", "line_count")
        )
    assert counts == [("append", line_count), ("replace", line_count)]
    assert sum(stage.shuffleReadRecords() for stage in stages) < line_count / 10


@pytest.mark.parametrize("runs_per_task", [10, 1000])
def test_sparse_ids_are_counted_exactly_with_sufficient_parallelism(
    spark, monkeypatch, tmp_path, runs_per_task
):
    monkeypatch.setattr(raw_rows, "RUNS_PER_TASK", runs_per_task)
    ids = [-(2**63), 2**63 - 1, *range(-65, 66), *(i * 2**32 for i in range(1, 300))]
    records = [
        make_order(row_id, march_timestamp(18, hour))
        for row_id in [*ids, None]
        for hour in (0, 23)
    ]
    records += [
        make_order(None, march_timestamp(17)),
        make_order(63, march_timestamp(19)),
    ]
    with finished_stages(spark) as stages:
        daily_counts = rows(
            raw_rows.count_lines_per_day(
                Dataset(spark, write_dataset(tmp_path, records)).raw(ORDERS)
            )
        )
    assert daily_counts == [
        (march_timestamp(17).date(), 1, 1, 0, march_timestamp(17)),
        (
            march_timestamp(18).date(),
            2 * len(ids) + 2,
            2,
            len(ids),
            march_timestamp(18, 23),
        ),
        (march_timestamp(19).date(), 1, 0, 1, march_timestamp(19)),
    ]
    assert max(stage.numTasks() for stage in stages) * runs_per_task > 250


def test_map_files_bounds_worker_memory(spark):
    def echo_with_memory_usage(content):
        return content, pa.total_allocated_bytes()

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    files_df = spark.range(0, 60, 1, 1).selectExpr(
        "binary(repeat(md5(string(id)), 32768)) AS content"
    )
    decoded_col = map_files(
        echo_with_memory_usage,
        pa.struct([("cells", pa.binary()), ("held", pa.int64())]),
        F.col("content"),
    )
    (memory_growth,) = (
        files_df.select(decoded_col.alias("file"))
        .agg(F.max("file.held") - F.min("file.held"))
        .first()
    )
    assert memory_growth < 30 * 2**20
