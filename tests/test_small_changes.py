"""After a large initial load, an incremental batch shuffles and rewrites only a small fraction of the stored rows."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tallyhouse.feeds import CUSTOMERS, ORDERS
from tallyhouse.jobs import silver as jobs
from tallyhouse.jobs.incremental import refresh_customer_totals
from tallyhouse.plans.totals import counted_versions
from tallyhouse.queries import inputs
from tallyhouse.storage import warehouse as tables
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.upsert import upsert
from tallyhouse.storage.warehouse import Layout, Warehouse
from tallyhouse.streaming import bronze, silver
from tests.builders import march_timestamp, make_customer, make_order, raw_table
from tests.comparing import collect_table_rows

STORED_ROWS = 16_000


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path), layout=Layout(line_ids=STORED_ROWS // 8, key_parts=8)
    )


@pytest.fixture(scope="module")
def batches(spark):
    """Return a large initial batch and a small one with nine new lines, one corrected line and one updated customer."""
    ids = range(STORED_ROWS)
    initial = [make_order(n, customer_id=f"C{n}") for n in ids], [
        make_customer(f"C{n}") for n in ids
    ]
    lines = [
        make_order(n, march_timestamp(18, 13), customer_id="C5", profit="2")
        for n in (5, *range(STORED_ROWS, STORED_ROWS + 9))
    ]
    incremental = lines, [
        make_customer("C6", march_timestamp(18, 13), country="Changed")
    ]

    def create_feed_dfs(records):
        feed_records = zip((ORDERS, CUSTOMERS), records)
        return {
            feed: materialize(spark.createDataFrame(raw_table(feed, rows)))
            for feed, rows in feed_records
        }

    return create_feed_dfs(initial), create_feed_dfs(incremental)


@pytest.fixture
def assert_cheap(spark, tmp_path, batches):
    def count_written_rows():
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
        )

    def get_shuffle_write_records(stage_id):
        try:
            return (
                spark._jsc.sc()
                .statusStore()
                .lastStageAttempt(stage_id)
                .shuffleWriteRecords()
            )
        except Py4JJavaError as error:
            # In a long session, Spark evicts skipped stages first, regardless of age. They wrote no shuffle records.
            assert "No stage with id" in str(error)
            return 0

    @contextmanager
    def track_shuffle_writes():
        jvm_context, shuffle_counts = spark._jsc.sc(), []
        first_job_id = jvm_context.dagScheduler().nextJobId()
        yield shuffle_counts
        jvm_context.listenerBus().waitUntilEmpty()
        job_infos = map(
            spark.sparkContext.statusTracker().getJobInfo,
            range(first_job_id, jvm_context.dagScheduler().nextJobId()),
        )
        stage_ids = {
            stage_id for job_info in job_infos for stage_id in job_info.stageIds
        }
        shuffle_counts += map(get_shuffle_write_records, stage_ids)

    def check_incremental_cost(process_batch):
        process_batch(batches[0])
        initial_row_count = count_written_rows()
        with track_shuffle_writes() as shuffle_counts:
            process_batch(batches[1])
        assert 0 < sum(shuffle_counts) < STORED_ROWS / 20
        assert 0 < count_written_rows() - initial_row_count < STORED_ROWS / 3

    return check_incremental_cost


def test_upsert_lines_is_incremental(spark, empty_shop, warehouse, assert_cheap):
    master_dfs = inputs.customers(spark, empty_shop), inputs.catalog(spark, empty_shop)
    assert_cheap(lambda batch: jobs.upsert_lines(batch[ORDERS], *master_dfs, warehouse))


def test_upsert_by_order_id_is_incremental(warehouse, assert_cheap):
    assert_cheap(
        lambda batch: upsert(
            warehouse.table(tables.ENRICHED_ORDERS), batch[ORDERS], ["order_id"]
        )
    )


def test_customer_totals_refresh_is_incremental(warehouse, assert_cheap):
    assert_cheap(lambda batch: refresh_customer_totals(batch[ORDERS], warehouse))
    ledger = warehouse.table(tables.PROFIT_BY_YEAR_CUSTOMER).companion("ledger")
    ledger.compact(max_folders=1, reduce=counted_versions)
    assert ledger.read().count() == STORED_ROWS + 9
    assert ledger.read().filter("row_id = 5").first().winner.profit == "2"


@pytest.mark.parametrize(
    "job, feeds",
    [
        (bronze.accept_orders, [ORDERS]),
        (silver.maintain_customers, [CUSTOMERS]),
        (silver.join_same_day, [ORDERS, CUSTOMERS]),
    ],
)
def test_micro_batch_is_incremental(warehouse, assert_cheap, job, feeds):
    def process_batch(batch):
        for feed in feeds:
            warehouse.bronze(feed).append(batch[feed])
        job(*map(warehouse.raw_stream, feeds), warehouse).awaitTermination()

    assert_cheap(process_batch)
    if job is silver.join_same_day:
        assert collect_table_rows(
            warehouse, tables.SAME_DAY_ORDERS, "row_id", "country"
        )[5:7] == [(5, "Norland"), (6, "Changed")]
