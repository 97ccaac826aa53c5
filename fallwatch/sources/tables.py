"""Readers for the tables next to the topics, with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fallwatch import schemas
from fallwatch.session import table_path
from fallwatch.sources.topics import read_topic

CHANGE_FEED = "change_feed"
RISK_TOPIC = "risk_topic"
STEP_TAPS = "step_taps"
PROFILE_EXPORT = "profile_export"


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's change topic, dumped from the broker."""
    return read_topic(spark, table_path(data_dir, CHANGE_FEED))


def risk_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk-score topic, dumped from the broker."""
    return read_topic(spark, table_path(data_dir, RISK_TOPIC))


def step_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw step taps as uploaded by the app."""
    return (spark.read.schema(schemas.STEP_TAP)
            .parquet(table_path(data_dir, STEP_TAPS)))


def profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots of the ``Customer`` sorted set."""
    return (spark.read.schema(schemas.PROFILE_EXPORT)
            .parquet(table_path(data_dir, PROFILE_EXPORT)))
