"""Sinks for streaming jobs: append-only tables and a console.

Tables that hold one row per key are in ``fallwatch.streaming.keyed``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.sources.files import path_exists


def read_appended(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table written by a file sink or ``overwrite_batch``, empty if never written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def overwrite_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as partition ``batch_id`` of a table, replacing it.

    A batch that is replayed after a failure overwrites its own earlier
    attempt instead of adding a second copy.
    """
    (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def append_to_table(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                    partition_by: Sequence[str] = ()):
    """Append a stream to a parquet table; the file sink's log makes it exactly once."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def to_console(stream: DataFrame, rows: int = 20, truncate: bool = True,
               trigger: dict | None = None):
    """Print each micro-batch, as the console jobs of the service do."""
    writer = (stream.writeStream.format("console").outputMode("append")
              .option("numRows", str(rows)).option("truncate", str(truncate).lower()))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
