"""Tests for landing file ingestion and audits, checked against a pure-Python reference implementation."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS, LOAD_TIMESTAMP_COLUMN
from tallyhouse.jobs.bronze import infer_columns, ingest
from tallyhouse.jobs.end_to_end import landing_to_gold
from tallyhouse.queries import audits, bronze, gold, streams
from tallyhouse.sources.csv_files import Quoting
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.landing import LandingFolder, FileListSource
from tallyhouse.storage.warehouse import ENRICHED_ORDERS, Warehouse
from tests.builders import (
    march_timestamp,
    make_workbook_from_xml,
    write_dataset,
    write_landing_folder,
)
from tests.comparing import (
    read_catalog_table,
    rows,
    run_sql,
    settings,
    run_reference_sql,
)
from tests.plain_loader import RawJsonNumber, read_landed_files, loaded_rows, standard

BATCH_INGESTS = {
    ORDERS: bronze.bronze_orders_ingest,
    CUSTOMERS: bronze.bronze_customers_ingest,
    PRODUCTS: bronze.bronze_products_ingest,
}
STREAMING_INGESTS = {
    ORDERS: streams.stream_ingest_order_files,
    CUSTOMERS: streams.stream_ingest_customer_files,
    PRODUCTS: streams.stream_ingest_product_files,
}
parametrize_feeds = pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)


def read_all_landed_files(folder):
    return [file for feed in FEEDS for file in read_landed_files(folder, feed)]


def as_tuples(records):
    return rows([tuple(record.values()) for record in records])


def unpack_to_folder(dataset, root):
    for file in read_all_landed_files(dataset):
        path = root / file.path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file.content)
        os.utime(path, (file.landed_at.timestamp(),) * 2)
    return str(root)


def load(spark, tmp_path, feed, content, *columns):
    return rows(
        BATCH_INGESTS[feed](
            spark, write_dataset(tmp_path, files={feed: [content]})
        ).select(*columns)
    )


@parametrize_feeds
def test_ingest_loads_records_from_accepted_files(spark, any_shop, feed):
    loaded_df = BATCH_INGESTS[feed](spark, any_shop)
    assert loaded_df.dtypes == [
        *feed.types.items(),
        (LOAD_TIMESTAMP_COLUMN, "timestamp"),
    ]
    assert rows(loaded_df) == as_tuples(loaded_rows(any_shop, feed))


@parametrize_feeds
def test_folder_ingest_writes_catalog_table_and_returns_report(
    spark, odd_shop, warehouse, tmp_path, feed
):
    landing = LandingFolder(
        spark, unpack_to_folder(odd_shop, tmp_path / "landing [100% + more]")
    )
    files = read_landed_files(odd_shop, feed)
    expected = loaded_rows(odd_shop, feed)
    rejected = [(file.path, file.status) for file in files if file.status != "accepted"]

    report = ingest(landing, warehouse, feed)

    assert rows(read_catalog_table(spark, feed.raw_table)) == as_tuples(expected)
    assert rows(
        warehouse.refused_files(feed).read().select("file_path", "reason")
    ) == rows(rejected)
    assert (report.loaded_rows, report.refused_files) == (
        len(expected),
        Counter(reason for _, reason in rejected),
    )

    ingest(landing, warehouse, feed, run_time=march_timestamp(25, microsecond=5))
    reloaded_rows = [
        {**row, LOAD_TIMESTAMP_COLUMN: march_timestamp(25)} for row in expected
    ]
    assert rows(read_catalog_table(spark, feed.raw_table)) == as_tuples(
        expected + reloaded_rows
    )
    assert rows(warehouse.raw(feed, march_timestamp(25).date())) == as_tuples(
        reloaded_rows
    )


def test_large_csv_files_are_split_across_tasks(spark, warehouse, tmp_path):
    body = "".join(f'East,"Rack {i}"" x 2, wide",P{i}\r\n\r\n' for i in range(500))
    files = [
        "\ufeffState,Product Name,Product ID\r\n" + body,
        "\nState,Aisle\n" + body,
        "Product ID\nsmall",
        "",
    ]
    dataset = write_dataset(tmp_path / "packed", files={PRODUCTS: files})
    landing = LandingFolder(spark, unpack_to_folder(dataset, tmp_path / "landing 1"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        report = ingest(landing, warehouse, PRODUCTS)
    assert rows(warehouse.raw(PRODUCTS)) == as_tuples(loaded_rows(dataset, PRODUCTS))
    assert (report.loaded_rows, report.refused_files) == (
        501,
        {"unknown_column": 1, "unreadable": 1},
    )
    assert len(warehouse.raw(PRODUCTS).inputFiles()) > 5


@pytest.mark.parametrize("quoting", Quoting)
def test_csv_edge_cases_parse_consistently_across_readers(spark, tmp_path, quoting):
    edge_case_lines = 'X1,c,"a\rb"\r\n   \nX2,c,"n\0m"\nX3,c,d\re\r\r\nProduct ID,Category,Product Name\n\n'
    content = (
        "\ufeff"
        + "\r\n" * 200
        + "Product ID,Category,Product Name\n"
        + edge_case_lines * 20
        + "X4\r"
    )
    dataset = write_dataset(tmp_path / "packed", files={PRODUCTS: [content]})
    folder = write_landing_folder(tmp_path / "landing", {"product/a.csv": content})

    def ingest_products(landing):
        ingest(
            landing, warehouse := Warehouse.temporary(spark), PRODUCTS, quoting=quoting
        )
        return rows(warehouse.raw(PRODUCTS).select("product_id", "product_name"))

    expected = [
        ("X1", "a\rb"),
        ("   ", None),
        ("X2", "n\0m"),
        ("X3", "d\re\r"),
        ("Product ID", "Product Name"),
    ] * 20
    expected.append(("X4", None))
    baseline = ingest_products(Dataset(spark, dataset))
    assert (
        baseline == rows(expected)
        if quoting is Quoting.DOUBLED
        else len(baseline) == 81 and ("X1", "a\rb") in baseline
    )
    assert ingest_products(LandingFolder(spark, folder)) == baseline
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        assert ingest_products(LandingFolder(spark, folder)) == baseline
        if quoting is Quoting.DOUBLED:
            streamed_df = streams.stream_ingest_product_files(spark, folder)
            numbered_rows = [
                (record_number, *row)
                for record_number, row in enumerate(expected, start=1)
            ]
            assert (
                rows(streamed_df.select("record_number", "product_id", "product_name"))
                == numbered_rows
            )
            assert rows(
                audits.landing_file_audit(spark, folder).select("loaded_rows")
            ) == [(len(expected),)]


@pytest.mark.parametrize(
    "audit",
    [
        audits.landing_file_audit,
        audits.landing_schema_drift,
        audits.standardize_headers,
    ],
)
def test_folder_audit_matches_dataset_audit(spark, odd_shop, tmp_path, audit):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        folder_rows = rows(audit(spark, unpack_to_folder(odd_shop, tmp_path)))
    assert folder_rows == rows(audit(spark, odd_shop))


@pytest.mark.parametrize(
    "feed, content",
    [(ORDERS, '[{"Row ID": 1}]'), (PRODUCTS, "Product ID\nP1")],
    ids=["whole", "by lines"],
)
def test_hidden_files_are_rejected_until_renamed(
    spark, warehouse, tmp_path, feed, content
):
    names = ("_c", "late/day 2/.d", "a", "_day=2")
    paths = [f"{feed.folder}/{name}.{feed.extension}" for name in names]
    root = tmp_path / "landing [1]"
    folder = write_landing_folder(
        root, {**dict.fromkeys(paths, content), f"{feed.folder}/_SUCCESS": ""}
    )
    rejected = [(path, "hidden_name") for path in paths[:2]]

    report = ingest(LandingFolder(spark, folder), warehouse, feed)
    assert (report.loaded_rows, report.refused_files) == (2, {"hidden_name": 2})
    assert (
        rows(warehouse.refused_files(feed).read().select("file_path", "reason"))
        == rejected
    )
    audit_df = audits.landing_file_audit(spark, folder).filter(
        "loaded_rows = 0 AND copy_of IS NULL"
    )
    assert rows(audit_df.select("file_path", "status")) == rejected

    (root / paths[0]).rename(root / paths[0].replace("_", ""))
    report = ingest(LandingFolder(spark, folder), warehouse, feed)
    assert (report.loaded_rows, report.refused_files) == (3, {"hidden_name": 1})


def test_file_list_source_loads_only_listed_files(spark, warehouse, tmp_path):
    write_landing_folder(
        tmp_path,
        {"new [1].csv": "Product ID\nP1", "old.csv": "Product ID\nP2", "notes.txt": ""},
    )
    ingest(FileListSource(spark, [f"{tmp_path}/new [1].csv"]), warehouse, PRODUCTS)
    assert rows(warehouse.raw(PRODUCTS).select("product_id")) == [("P1",)]
    for name in ("missing.csv", "notes.txt"):
        with pytest.raises(FileNotFoundError):
            FileListSource(spark, [f"{tmp_path}/{name}"])


def test_ingest_preserves_nested_json_and_tolerates_invalid_escapes(spark, tmp_path):
    content = '[{"Row ID": 1, "Profit": {"a": [1.0,  "}{"]}, "Order ID": [ ], "Ship Mode": "\\ud800 \\ud83d\\ude00"}]'
    actual = load(
        spark, tmp_path, ORDERS, content, "row_id", "profit", "order_id", "ship_mode"
    )
    assert actual == [(1, '{"a": [1.0,  "}{"]}', "[ ]", "? \U0001f600")]


def test_ingest_reads_stored_workbook_cell_values(spark, tmp_path):
    headers = "".join(f'<c t="str"><v>{name}</v></c>' for name in CUSTOMERS.columns[:5])
    cells = (
        '<c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="e"><f>1/0</f><v>#DIV/0!</v></c>'
        '<c><f>1+1</f><v>1.20555E6</v></c><c r="AB2"><v>7</v></c>'
    )
    shared_strings = "<si><r><t>C</t></r><r><rPr/><t>1</t></r><rPh><t>guide</t></rPh></si><si><t>a_x000D_b</t></si>"
    content = make_workbook_from_xml(
        f"<row>{headers}</row><row>{cells}</row>", shared_strings
    )
    actual = load(spark, tmp_path, CUSTOMERS, content, *CUSTOMERS.columns[:5])
    assert actual == [("C1", "a\rb", "#DIV/0!", "1.20555E6", None)]


@pytest.mark.parametrize("second_row", ['<row><c t="s"><v>5</v></c></row>', "<row><c>"])
def test_partially_corrupt_workbook_is_rejected_entirely(spark, tmp_path, second_row):
    sheet = (
        '<row><c t="str"><v>City</v></c></row><row><c t="str"><v>Ostby</v></c></row>'
        + second_row
    )
    assert (
        load(spark, tmp_path, CUSTOMERS, make_workbook_from_xml(sheet, ""), "city")
        == []
    )


@pytest.mark.parametrize("dataset", ["shop", "odd_shop"])
def test_backslash_quoting_matches_default_csv_reader(
    spark, tmp_path, request, dataset
):
    folder = request.getfixturevalue(dataset)
    root = unpack_to_folder(folder, tmp_path)
    expected = []
    for file in read_landed_files(folder, PRODUCTS):
        if file.status == "accepted":
            for record in spark.read.csv(f"{root}/{file.path}", header=True).collect():
                values = dict(zip(map(standard, file.headers), record))
                expected.append(tuple(values.get(name) for name in PRODUCTS.columns))
    loaded_df = bronze.ingest_products_legacy_quoting(spark, folder).drop(
        LOAD_TIMESTAMP_COLUMN
    )
    assert rows(loaded_df) == rows(expected)
    assert loaded_df.filter(F.col("state").endswith('"')).count() > 0


@parametrize_feeds
def test_streaming_ingest_preserves_file_paths_and_record_numbers(
    spark, any_shop, feed
):
    expected = [
        (file.path, record_number, *row.values())
        for file in read_landed_files(any_shop, feed)
        for record_number, row in enumerate(file.raw_rows(), start=1)
    ]
    assert rows(STREAMING_INGESTS[feed](spark, any_shop)) == rows(expected)


def test_initial_load_infers_extra_columns(spark, tmp_path):
    files = [
        '[{"Row ID": 1, "Weight": 2, "Gift Note": 7, "Boxes": 3}]',
        '[{"Row ID": 2, "weight": 0.5, "Gift-Note": "none"}]',
        '[{"Row ID": 3, "Größe": 1}]',
        '[{"Row ID": 4, "File Path": "a"}]',
        '[{"Row ID": 5, "Cut off":',
    ]
    loaded_df = bronze.ingest_orders_inferred_columns(
        spark, write_dataset(tmp_path, files={ORDERS: files})
    )
    extra_columns = [
        ("boxes", "bigint"),
        ("gift_note", "string"),
        ("größe", "bigint"),
        ("weight", "double"),
    ]
    assert loaded_df.dtypes == [
        *ORDERS.types.items(),
        *extra_columns,
        (LOAD_TIMESTAMP_COLUMN, "timestamp"),
    ]
    expected = [
        (1, 3, "7", None, 2.0),
        (2, None, "none", None, 0.5),
        (3, None, None, 1, None),
    ]
    assert rows(loaded_df.select("row_id", *dict(extra_columns))) == expected


def test_inferred_columns_allow_special_characters_and_reject_later_type_mismatches(
    spark, warehouse, tmp_path
):
    initial_files = {
        "order/a.json": '[{"Row ID": 1, "Tax %": 7, "a`b": "c", "*": 1.5, "Boxes": 2}]'
    }
    landing = LandingFolder(
        spark, write_landing_folder(tmp_path / "first", initial_files)
    )
    landing_to_gold(
        landing, warehouse, feeds=[infer_columns(landing, ORDERS), CUSTOMERS, PRODUCTS]
    )
    (fact,) = warehouse.table(ENRICHED_ORDERS).read().collect()
    assert (fact["tax_%"], fact["a`b"], fact["*"]) == (7, "c", 1.5)
    with pytest.raises(ValueError, match="over 3 unknown headers"):
        infer_columns(landing, ORDERS, max_columns=3)

    later_files = {
        "order/b.json": '[{"Row ID": 2, "Boxes": 3}, {"Boxes": 2.5}]',
        "order/c.json": '[{"Boxes": null}]',
    }
    report = ingest(
        LandingFolder(spark, write_landing_folder(tmp_path / "later", later_files)),
        warehouse,
        ORDERS,
    )
    assert (report.loaded_rows, report.refused_files) == (1, {"type_mismatch": 1})


def test_reload_appends_duplicates_or_overwrites_matching_load_dates(spark, any_shop):
    existing_rows = run_sql(any_shop, "FROM bronze_orders").to_pylist()
    batch_rows = loaded_rows(any_shop, ORDERS)
    load_dates = {row[LOAD_TIMESTAMP_COLUMN].date() for row in batch_rows}
    tables = {
        "append": existing_rows + 2 * batch_rows,
        "replace": [
            row
            for row in existing_rows
            if row[LOAD_TIMESTAMP_COLUMN].date() not in load_dates
        ]
        + batch_rows,
    }
    partitions = defaultdict(list)
    for mode, table in tables.items():
        for row in table:
            partitions[mode, row[LOAD_TIMESTAMP_COLUMN].date()].append(row)
    expected = []
    for key, partition in partitions.items():
        ids = [row["row_id"] for row in partition]
        expected.append(
            (
                *key,
                len(ids),
                ids.count(None),
                len(set(ids) - {None}),
                max(row[LOAD_TIMESTAMP_COLUMN] for row in partition),
            )
        )
    assert rows(bronze.bronze_reload_batch(spark, any_shop)) == rows(expected)


def test_landing_to_gold_builds_profit_tables(spark, any_shop, tmp_path):
    reference_dataset = write_dataset(
        tmp_path, *(loaded_rows(any_shop, feed) for feed in FEEDS)
    )
    expected = [
        ("customer", *row)
        for row in rows(run_reference_sql(reference_dataset, "gold_profit_by_customer"))
    ]
    for mart in ("year", "category", "sub_category"):
        for key, profit in rows(
            run_reference_sql(reference_dataset, f"gold_profit_by_{mart}")
        ):
            expected.append((mart, None if key is None else str(key), None, profit))
    assert rows(gold.landing_to_gold_run(spark, any_shop)) == rows(expected)


def test_file_audit(spark, any_shop):
    files = read_all_landed_files(any_shop)
    expected = []
    for file in files:
        original_path = min(
            other.path
            for other in files
            if (other.feed, other.content) == (file.feed, file.content)
        )
        copy_of = original_path if original_path != file.path else None
        expected.append(
            (
                file.feed.name,
                file.path,
                file.status,
                len(file.raw_rows()),
                len(file.content),
                copy_of,
            )
        )
    assert rows(audits.landing_file_audit(spark, any_shop)) == rows(expected)


def test_header_usage(spark, any_shop):
    collisions = defaultdict(list)
    for file in read_all_landed_files(any_shop):
        for header in set(file.headers or []):
            collisions[file.feed.name, header].append(file.names[standard(header)] > 1)
    expected = [
        (
            source,
            header,
            standard(header),
            standard(header, digits=""),
            len(collision_flags),
            sum(collision_flags),
        )
        for (source, header), collision_flags in collisions.items()
    ]
    assert rows(audits.standardize_headers(spark, any_shop)) == rows(expected)


def test_schema_drift(spark, any_shop):
    expected = []
    for file in read_all_landed_files(any_shop):
        for name in (
            {*file.names, *file.feed.columns} if file.headers or file.records else ()
        ):
            header_count = file.names[name]
            if header_count != 1 or name not in file.feed.columns:
                finding = {0: "missing", 1: "unknown"}.get(header_count, "clash")
                expected.append(
                    (file.feed.name, file.path, name, finding, header_count)
                )
    assert rows(audits.landing_schema_drift(spark, any_shop)) == rows(expected)


def test_inferred_order_schema(spark, any_shop):
    paths_by_column = defaultdict(set)
    type_counts_by_column = defaultdict(Counter)
    for file in read_landed_files(any_shop, ORDERS):
        for header, value in (
            field for record in file.records for field in record.items()
        ):
            paths_by_column[standard(header)].add(file.path)
            if isinstance(value, RawJsonNumber):
                type_counts_by_column[standard(header)][
                    "integer" if value.is_bigint else "fraction"
                ] += 1
            else:
                type_counts_by_column[standard(header)][
                    "null" if value is None else "text"
                ] += 1
    expected = []
    for name, type_counts in type_counts_by_column.items():
        candidate_type = (
            "double"
            if type_counts["fraction"]
            else "bigint" if type_counts["integer"] else "string"
        )
        counts = [
            type_counts[value_type]
            for value_type in ("integer", "fraction", "text", "null")
        ]
        expected.append(
            (
                name,
                len(paths_by_column[name]),
                *counts,
                "string" if type_counts["text"] else candidate_type,
            )
        )
    assert rows(audits.infer_order_schema(spark, any_shop)) == rows(expected)
