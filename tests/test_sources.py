"""Tests for file, table, warehouse and topic I/O. All rows, addresses and passwords are synthetic."""

import gzip
import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logweir.functions.times import DAY
from logweir.plans import trials
from logweir.plans.exports import export_per_device, read_export
from logweir.session import session_setting
from logweir.sources import scratch
from logweir.sources.files import (
    read_csv,
    read_log_files,
    stream_csv,
    write_csv,
    write_lines,
    write_single_csv,
)
from logweir.sources.filesystem import ManagedFolder
from logweir.sources.lake import Lake
from logweir.sources.topic import KafkaTopic, to_payloads
from logweir.sources.warehouse import (
    ConnectorWarehouse,
    FolderWarehouse,
    JdbcWarehouse,
    WarehouseMismatchError,
)
from logweir.tables import CLEANSED, CURATED, PER_DEVICE, RAW
from tests.compare import to_multiset
from tests.connector import register_connector
from tests.made_up import detail, make_df, make_lines_df

EDGE_CASE_STRINGS = (
    ' "quoted", \\',
    " pad\t ",
    "a\nb\r\nc\r",
    "\r",
    "NULL",
    "#",
    "\x00é\uffff😀",
    "x" * 40_000,
    None,
)


@pytest.fixture
def awkward_rows(spark):
    rows = [
        detail(2**40 + n, agent=text, referred=text)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    return make_df(spark, CURATED.name, rows)


@pytest.fixture(params=["folder", "connector", "jdbc"])
def warehouse(request, spark, tmp_path):
    table_names = {CURATED.name: "requests"}
    if request.param == "folder":
        return FolderWarehouse(str(tmp_path), table_names)
    if request.param == "connector":
        return ConnectorWarehouse(
            register_connector(spark),
            {"file": str(tmp_path / "warehouse")},
            table_names,
        )
    # Derby ships with Spark and runs in-process, so it needs no server or port.
    return JdbcWarehouse(
        {"url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"}, table_names
    )


@pytest.mark.parametrize("write", [write_csv, write_single_csv])
def test_csv_round_trips_edge_case_strings(spark, awkward_rows, tmp_path, write):
    write(awkward_rows, CURATED, str(tmp_path))
    assert to_multiset(read_csv(spark, CURATED, str(tmp_path))) == to_multiset(
        awkward_rows
    )
    assert (
        next(tmp_path.glob("*.csv"))
        .read_text()
        .splitlines()[0]
        .endswith(",referer_present(YorN)")
    )


def test_only_aggregates_are_written_as_a_single_file(spark, settings, awkward_rows):
    lake = replace(settings, single_csv_file=True, warehouse=None).open_lake(spark)
    counts = make_df(
        spark,
        "device_hour_history",
        [(n, f"01/01/2024 0{n}", "a", 1, 2, 3) for n in range(4)],
    )
    lake.publish(CURATED, awkward_rows.repartition(4))
    lake.publish(PER_DEVICE, counts)
    layer_file_count, aggregate_file_count = (
        len(list(Path(lake.csv_folder(table)).glob("*.csv")))
        for table in (CURATED, PER_DEVICE)
    )
    assert layer_file_count > aggregate_file_count == 1


def test_csv_without_multiline_values_is_split_across_partitions(spark, tmp_path):
    df = make_df(spark, CURATED.name, map(detail, range(200)))
    folder = str(tmp_path / "delivery")
    write_single_csv(df, CURATED, folder)
    partition_counts = []

    def check_batch(batch_df, _=None) -> None:
        assert to_multiset(batch_df) == to_multiset(df)
        partition_counts.append(
            len(to_multiset(batch_df.select(F.spark_partition_id())))
        )

    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4000"):
        check_batch(read_csv(spark, CURATED, folder, line_breaks=False))
        writer = stream_csv(
            spark, CURATED, folder, 1, line_breaks=False
        ).writeStream.foreachBatch(check_batch)
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "position")
        ).awaitTermination()
    assert len(partition_counts) == 2 and min(partition_counts) > 1


def test_csv_with_another_layers_schema_is_rejected(spark, awkward_rows, tmp_path):
    write_csv(awkward_rows, CLEANSED, str(tmp_path))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, RAW, str(tmp_path)).collect()


def test_log_files_support_gzip_and_escape_line_breaks(spark, tmp_path):
    write_lines(make_lines_df(spark, ["a\nb\r", "", None]), str(tmp_path))
    (tmp_path / "rotated.log.gz").write_bytes(gzip.compress("é\r\nlast".encode()))
    result = to_multiset(read_log_files(spark, str(tmp_path)).select("line"))
    assert result == {(line,): 1 for line in (r"a\nb\r", "", "é", "last")}


@pytest.mark.parametrize("odd_client", ['a,"b" ', "two\nlines"])
def test_export_writes_single_file_in_chronological_order(spark, tmp_path, odd_client):
    hours = ("12/31/2023 23", "01/01/2024 00", "bad")
    pairs = [
        (hour, client)
        for hour in hours
        for client in (*map("{:03d}".format, range(50)), odd_client, None)
    ]
    rows = [(-position, *pair, 1, 2, 3) for position, pair in enumerate(pairs, start=1)]
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        export_per_device(
            make_df(spark, "device_hour_history", reversed(rows)), str(tmp_path)
        )
    (export_file,) = tmp_path.glob("*.csv")
    assert export_file.read_text().count("day_hour") == 1
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        assert to_multiset(read_export(spark, str(tmp_path))) == {
            (*row, -row[0]): 1 for row in rows
        }


def test_warehouse_round_trips_all_values(spark, warehouse, awkward_rows):
    df = awkward_rows.unionByName(
        make_df(spark, CURATED.name, [detail(-1, agent="", status=None)])
    )
    for _ in range(2):
        warehouse.publish(CURATED, df)
    result = warehouse.read(spark, CURATED)
    assert result.dtypes == df.dtypes and to_multiset(result) == to_multiset(df)


def test_warehouse_appends_idempotently_and_replaces_hours(spark, warehouse):
    first = detail(1)
    second = detail(2, second=DAY)
    third = detail(3, second=DAY + 1)
    warehouse.add_rows(CURATED, make_df(spark, CURATED.name, [first]), resumed=True)
    warehouse.add_rows(
        CURATED, make_df(spark, CURATED.name, [first, second]), resumed=True
    )
    assert to_multiset(warehouse.read(spark, CURATED)) == {first: 1, second: 1}
    warehouse.replace_periods(
        CURATED, make_df(spark, CURATED.name, [third]), ["01/02/2024 00"]
    )
    assert to_multiset(warehouse.read(spark, CURATED)) == {first: 1, third: 1}


def test_publish_fails_on_row_count_mismatch(awkward_rows, tmp_path):
    class LossyWarehouse(FolderWarehouse):
        def write(self, table, df, mode):
            super().write(table, df.limit(2), mode)

    with pytest.raises(WarehouseMismatchError, match="holds 2 rows"):
        LossyWarehouse(str(tmp_path)).publish(CURATED, awkward_rows)


def test_new_catalog_discovers_existing_tables(spark, loaded_lake):
    reopened = Lake(spark, loaded_lake.root, f"reopened_{uuid.uuid4().hex}")
    assert to_multiset(reopened.read(CURATED)) == to_multiset(loaded_lake.read(CURATED))


@pytest.fixture
def payloads(spark):
    lines = [
        (line_id, f"{line_id % 3}.log", f"{line_id % 3} {line_id:03d}")
        for line_id in range(90)
    ]
    return to_payloads(make_df(spark, "access_lines", reversed(lines)).repartition(4))


def assert_files_in_order(sent: list[str]) -> None:
    for file in range(3):
        assert [text for text in sent if text[0] == str(file)] == [
            f"{file} {n:03d}\n" for n in range(file, 90, 3)
        ]


def test_local_topic_preserves_order_and_never_reuses_offsets(
    spark, settings, payloads
):
    for _ in range(2):
        settings.topic.publish(payloads)
    payloads_by_offset = dict(
        sorted(settings.topic.read(spark).select("msg_offset", "payload").collect())
    )
    sent = list(payloads_by_offset.values())
    assert sent[:90] == sent[90:]
    assert_files_in_order(sent[:90])


def test_topic_contents_match_publish_trial_output(
    spark, settings, shop_snapshot, monkeypatch
):
    monkeypatch.setattr(trials, "trial_settings", lambda *_: settings)
    reported = trials.topic_publish(spark, shop_snapshot).select(
        F.col("payload").cast("string")
    )
    assert to_multiset(settings.topic.read(spark).select("payload")) == to_multiset(
        reported
    )


def test_kafka_records_are_unkeyed_and_ordered_in_one_partition_per_file(payloads):
    records = KafkaTopic("broker.example:9092", "logs", partitions=5).records(payloads)
    assert records.dtypes == [("value", "binary"), ("partition", "int")]
    with_metadata = records.withColumns(
        {"offset": F.monotonically_increasing_id(), "timestamp": F.current_timestamp()}
    )
    messages = KafkaTopic.messages(with_metadata).collect()
    assert_files_in_order([row.payload for row in messages])
    assert len({(row.payload[0], row.msg_partition) for row in messages}) == 3


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    shared_folder = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(name.startswith(shared_folder.as_uri()) for name in files)


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))
