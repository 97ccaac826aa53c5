"""Sources and sinks that need no broker: options, file-backed topics, console."""

from __future__ import annotations

from fallwatch import schemas
from fallwatch.plans import risk
from fallwatch.session import table_path
from fallwatch.sources.topics import (TOPIC_COLUMNS, kafka_options, kafka_source_options,
                                      read_topic, read_topic_stream)
from fallwatch.streaming.runner import await_all
from fallwatch.streaming.sinks import to_console


def test_kafka_source_options():
    opts = kafka_source_options("b:9092", "risk-scores", fail_on_data_loss=False,
                                max_offsets_per_trigger=5000)
    assert opts == {"kafka.bootstrap.servers": "b:9092", "subscribe": "risk-scores",
                    "startingOffsets": "earliest", "failOnDataLoss": "false",
                    "maxOffsetsPerTrigger": "5000"}
    assert kafka_options("b:9092", "out") == {"kafka.bootstrap.servers": "b:9092", "topic": "out"}


def test_topic_dump_has_kafka_columns(spark, tiny_dir):
    df = read_topic(spark, table_path(tiny_dir, "risk_topic"))
    assert df.columns == TOPIC_COLUMNS
    assert df.schema == schemas.TOPIC_MESSAGE


def test_console_sink_prints_every_batch(spark, tiny_dir):
    stream = read_topic_stream(spark, table_path(tiny_dir, "risk_topic"))
    q = to_console(risk.score_rows(stream), trigger={"availableNow": True})
    await_all(q)
    assert sum(p["numInputRows"] for p in q.recentProgress) == read_topic(
        spark, table_path(tiny_dir, "risk_topic")).count()
