"""Tests for the file and Kafka sources and the CLI built on them."""

from __future__ import annotations

import os
from datetime import UTC

import pytest
from pyspark.sql.streaming import StreamingQueryManager

from adloom import cli
from adloom.jobs import find_jobs
from adloom.plans.deliveries import load_bid_files
from adloom.session import settings
from adloom.sources import files, topics
from adloom.storage.warehouse import Warehouse
from adloom.streaming.alerts import FEED_ALERTS
from adloom.streaming.ingest import CAMPAIGN_TOTALS, start_click_file_ingest
from adloom.streaming.report import CAMPAIGN_REPORT
from adloom.tables import BID_AVRO_SCHEMAS, BIDS, CLICKS, FEEDS, IMPRESSIONS
from tests.building import (
    CLICK_HEADER,
    at,
    encode_avro_body,
    encode_avro_frame,
    avro_schema,
    make_df,
    payload,
)
from tests.comparing import assert_same_rows

KAFKA_SCHEMA = "`partition` int, `offset` long, `timestamp` timestamp, value binary"
BID = (1, 3, "{}", "{}")


def set_arrival_time(path, hour):
    epoch_seconds = at(hour).replace(tzinfo=UTC).timestamp()
    os.utime(path, (epoch_seconds, epoch_seconds))


def deliver(path, hour, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\r\n".join(lines))
    set_arrival_time(path, hour)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in ("a", "b"):
        deliver(
            tmp_path / f"{name}.csv",
            1,
            *[f"{name},{line_no}" for line_no in range(1, 3001)],
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = files.read_click_files(spark, str(tmp_path)).collect()
    assert len(lines) == 6000 and len({line.file_id for line in lines}) == 2
    assert all(line.line_text[2:] == str(line.line_no) for line in lines)
    assert {line.received_at for line in lines} == {at(1)}


def test_skips_files_modified_before_since_date(spark, tmp_path):
    deliver(tmp_path / "old.json", 23.9, payload(impression_id="1"))
    deliver(tmp_path / "new.json", 24, payload(impression_id="2"))
    messages_df = files.read_impression_files(spark, str(tmp_path), since=at(24).date())
    assert [message.payload for message in messages_df.collect()] == [
        payload(impression_id="2")
    ]
    assert files.read_click_files(spark, str(tmp_path), since=at(48).date()).isEmpty()


def test_cli_ingests_files_into_serving(spark, tmp_path, warehouse_dir, capsys):
    def run_cli(*args):
        return cli.main([*args, f"--warehouse={warehouse_dir}"])

    def load_feeds():
        return run_cli(
            "load", *[f"--{feed.name}={tmp_path / feed.name}" for feed in FEEDS]
        )

    deliver(tmp_path / "impressions/1.json", 11, payload(), "", payload(user_id=None))
    deliver(
        tmp_path / "clicks/1.csv", 11, CLICK_HEADER, "9,2025-03-08T10:05:00,3,20,click"
    )
    bids_df = make_df(spark, BIDS.serving, [BID]).selectExpr("true AS secure", "*")
    bids_df.write.save(str(tmp_path / "bids"), format=files.AVRO_FORMAT)
    for path in (tmp_path / "bids").glob("*.avro"):
        set_arrival_time(path, 11)
    assert load_feeds() == 0

    # Only one feed has data the next day, so its update is staged but not promoted. Changing the
    # modification time of the previous day's file must not cause it to be ingested again.
    deliver(tmp_path / "impressions/2.json", 35, payload(website='"other.test"'))
    set_arrival_time(tmp_path / "impressions/1.json", 36)
    assert load_feeds() == 1
    warehouse = Warehouse(spark, warehouse_dir)
    assert warehouse.read(IMPRESSIONS.staging).count() == 2
    rejected = warehouse.read(IMPRESSIONS.quarantine).select("reasons").collect()
    assert_same_rows(rejected, [(["malformed"],), (["missing:user_id"],)])
    assert_same_rows(warehouse.read(BIDS.serving).collect(), [BID])

    assert (
        run_cli(
            "run", "last_touch", f"--data={warehouse_dir}", f"--output={tmp_path}/out"
        )
        == 0
    )
    touches = spark.read.parquet(f"{tmp_path}/out").collect()
    assert_same_rows(touches, [(9, 3, 20, 1, 2, "news.test", 300.0)])

    capsys.readouterr()
    assert run_cli("compact", "ad_impressions_stg") == 0
    assert "ad_impressions_stg/part=000000001" in capsys.readouterr().out
    assert run_cli("sql", "SELECT reasons FROM impressions_quarantine") == 0
    assert "missing:user_id" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["load", "watch"])
def test_cli_ingests_kafka_topics_into_serving(
    spark, tmp_path, warehouse_dir, monkeypatch, command
):
    schema = avro_schema(
        **dict(zip(BIDS.columns, ["long", "long", "string", "string"]))
    )
    bid = encode_avro_frame(4, encode_avro_body(schema, dict(zip(BIDS.columns, BID))))
    # Mimic Spark's Kafka source. The second record in each topic is intentionally malformed.
    values = {"shown": [payload().encode(), b"\xff"], "asked": [bid, bid[:-1]]}

    def fake_read_topic(spark, servers, topic, since=None, offsets=None):
        received_at = at(11).replace(tzinfo=UTC)
        records = [(n, 7, received_at, value) for n, value in enumerate(values[topic])]
        return make_df(spark, KAFKA_SCHEMA, records)

    def fake_stream_topic(spark, servers, topic, batch_size):
        fake_read_topic(spark, servers, topic).write.parquet(f"{tmp_path}/{topic}")
        return spark.readStream.schema(KAFKA_SCHEMA).parquet(f"{tmp_path}/{topic}")

    def wait_until_drained(streams):
        for query in streams.active:
            query.processAllAvailable()

    monkeypatch.setattr(topics, "read_topic", fake_read_topic)
    monkeypatch.setattr(topics, "stream_topic", fake_stream_topic)
    monkeypatch.setattr(
        StreamingQueryManager, "awaitAnyTermination", wait_until_drained
    )
    make_df(spark, BID_AVRO_SCHEMAS, [(4, schema)]).write.parquet(f"{tmp_path}/schemas")
    deliver(tmp_path / "clicks/1.csv", 11, CLICK_HEADER, "9,,3,20,click")
    source_args = ["--impressions=shown", "--bids=asked", f"--clicks={tmp_path}/clicks"]
    kafka_args = ["--kafka", "broker.test:9092", f"{tmp_path}/schemas"]
    assert (
        cli.main([command, *source_args, *kafka_args, f"--warehouse={warehouse_dir}"])
        == 0
    )

    warehouse = Warehouse(spark, warehouse_dir)
    assert warehouse.read(IMPRESSIONS.serving).collect() == [
        (1, 2, 3, at(10), "news.test")
    ]
    assert warehouse.read(CLICKS.serving).collect() == [(9, None, 3, 20, "click")]
    assert warehouse.read(BIDS.serving).collect() == [BID]
    assert warehouse.read(IMPRESSIONS.quarantine).first().reasons == ["malformed"]
    assert warehouse.read(BIDS.quarantine).first().consumer_error == "corrupt"


def test_kafka_stream_starts_at_earliest_offset_with_bounded_batches():
    options = topics.build_kafka_options("broker.test:9092", "bids", batch_size=100)
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "earliest",
        "100",
    )


def test_kafka_batch_load_resumes_from_saved_offsets():
    options = topics.build_kafka_options(
        "broker.test:9092", "bids", offsets={0: 17, 2: 5}
    )
    assert options["startingOffsets"] == '{"bids": {"0": 17, "1": -2, "2": 5}}'


def test_corrupt_avro_files_are_quarantined_without_blocking_valid_files(
    spark, tmp_path, warehouse_dir
):
    bids = [(n, 3, f"auction {n * 7919:x}" * 9, "{}") for n in range(3000)]
    make_df(spark, BIDS.serving, bids).write.save(
        f"{tmp_path}/made", format=files.AVRO_FORMAT
    )
    valid_bytes = next((tmp_path / "made").glob("*.avro")).read_bytes()
    make_df(spark, "user_id string", [("3",)]).write.save(
        f"{tmp_path}/other", files.AVRO_FORMAT
    )
    midpoint = len(valid_bytes) // 2
    # All files except the first are intentionally invalid.
    contents = {
        "whole [1]": valid_bytes,
        "cut": valid_bytes[:-20],
        "scrambled": valid_bytes[:midpoint] + bytes(8) + valid_bytes[midpoint + 8 :],
        "foreign": b"not a container",
        "mistyped": next((tmp_path / "other").glob("*.avro")).read_bytes(),
    }
    (tmp_path / "bids").mkdir()
    for name, content in contents.items():
        (tmp_path / "bids" / f"{name}.avro").write_bytes(content)
    warehouse = Warehouse(spark, warehouse_dir)
    for _ in range(2):
        log_df = load_bid_files(warehouse, f"{tmp_path}/bids").select(
            "file_status", "n_staged"
        )
        assert_same_rows(log_df.collect(), [("loaded", 3000), *[("damaged", 0)] * 4])
        set_arrival_time(tmp_path / "bids/whole [1].avro", 0)
    assert warehouse.read(BIDS.staging).count() == 3000
    errors = sorted(
        row.consumer_error for row in warehouse.read(BIDS.quarantine).collect()
    )
    assert errors == [
        f"damaged_file: file:{tmp_path}/bids/{n}.avro" for n in sorted(contents)[:4]
    ]


def test_oversized_avro_files_are_validated_in_splits(spark, tmp_path, monkeypatch):
    bids = [(n, 3, f"auction {n * 7919:x}" * 9, "{}") for n in range(3000)]
    make_df(spark, BIDS.serving, bids).write.save(
        f"{tmp_path}/made", format=files.AVRO_FORMAT
    )
    valid_bytes = next((tmp_path / "made").glob("*.avro")).read_bytes()
    midpoint = len(valid_bytes) // 2
    # Synthetic test files: all except the first are intentionally corrupt.
    contents = {
        "whole [1]": valid_bytes,
        "unended": valid_bytes[:-16],
        "holed": valid_bytes[:midpoint] + valid_bytes[midpoint + 8 :],
        "foreign": b"not a container" * 200,
        "small": valid_bytes[:1000],
    }
    (tmp_path / "bids").mkdir()
    for name, content in contents.items():
        (tmp_path / "bids" / f"{name}.avro").write_bytes(content)
    monkeypatch.setattr(files, "_MAX_WHOLE_BYTES", 2000, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "2000")
    session.conf.set("spark.sql.files.maxPartitionBytes", str(len(valid_bytes) // 5))
    rows = (
        files.read_bid_files(session, f"{tmp_path}/bids")
        .orderBy("topic_offset")
        .collect()
    )
    assert [row[-4:] for row in rows if not row.consumer_error] == bids
    errors = sorted(row.consumer_error for row in rows if row.consumer_error)
    assert errors == [
        f"damaged_file: file:{tmp_path}/bids/{n}.avro" for n in sorted(contents)[:4]
    ]


def test_watch_raises_alert_on_malformed_input(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    def ingest_file(feed, name, hour, *lines):
        deliver(tmp_path / name, hour, *lines)
        (tmp_path / name).rename(tmp_path / feed.name / name)
        for query in [*spark.streams.active] * 4:
            query.processAllAvailable()

    def ingest_and_verify(_):
        warehouse = Warehouse(spark, warehouse_dir)
        ingest_file(
            CLICKS, "1.csv", 10.5, CLICK_HEADER, "9,2025-03-08T10:05:00,3,20,click"
        )
        assert warehouse.read(FEED_ALERTS).isEmpty()
        assert warehouse.read(CAMPAIGN_REPORT).collect() == [
            (at().date(), 20, None, 1, 0, 1, 0)
        ]
        ingest_file(IMPRESSIONS, "1.json", 10.6, payload(), "cut off {")
        alerts = warehouse.read(FEED_ALERTS).collect()
        assert alerts == [("quality", "impressions", None, at(10), 0.5)]
        assert warehouse.read(CAMPAIGN_REPORT).collect() == [
            (at().date(), 20, 2, 1, 1, 1, 0)
        ]

    for feed in FEEDS:
        (tmp_path / feed.name).mkdir()
    monkeypatch.setattr(StreamingQueryManager, "awaitAnyTermination", ingest_and_verify)
    source_args = [f"--{feed.name}={tmp_path / feed.name}" for feed in FEEDS]
    options = [f"--warehouse={warehouse_dir}", "--follow=campaign-report"]
    assert cli.main(["watch", *source_args, *options]) == 0


def test_file_stream_ingests_each_file_once_across_restarts(
    spark, tmp_path, warehouse_dir
):
    warehouse = Warehouse(spark, warehouse_dir)
    batches = [
        (
            ["1,2025-03-08T02:00:00,3,20,click", "2,2025-03-08T01:00:00,3,20,click"],
            (2, at(2)),
        ),
        (["1,2025-03-08T02:00:00,3,21,signup"], (1, at(1))),
    ]
    for index, (records, expected) in enumerate(batches):
        deliver(tmp_path / f"{index}.csv", 3 + index, CLICK_HEADER, *records)
        query = start_click_file_ingest(str(tmp_path), warehouse)
        query.processAllAvailable()
        query.stop()
        totals = warehouse.read(CAMPAIGN_TOTALS).where("ad_campaign_id = 20").first()
        assert (totals.n_clicks, totals.last_event_at) == expected
    assert warehouse.read(CLICKS.staging).count() == 3


def test_cli_lists_every_job_with_summary(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(find_jobs()) and all(line.endswith(".") for line in lines)


def test_cli_validates_and_applies_job_parameters(spark, odd_dir, tmp_path):
    run_args = ["run", "last_touch", f"--data={odd_dir}", f"--output={tmp_path}/out"]
    with pytest.raises(SystemExit, match="no parameter 'lookahead'"):
        cli.main([*run_args, "--set", "lookahead=2h"])
    with pytest.raises(SystemExit, match="must be of type timedelta"):
        cli.main([*run_args, "--set", "lookback=long"])
    assert cli.main([*run_args, "--set", "lookback=2h"]) == 0
    assert spark.read.parquet(f"{tmp_path}/out").selectExpr(
        "max(lag_seconds)"
    ).first() == (7200,)


def test_cli_rejects_missing_warehouse_without_creating_it(spark, tmp_path):
    with pytest.raises(SystemExit, match="not a warehouse"):
        cli.main(["sql", "SELECT 1", f"--warehouse={tmp_path}/typo"])
    assert not (tmp_path / "typo").exists()
