"""Topics as DataFrames: file-backed topic dumps and Kafka.

A topic is a DataFrame with the seven columns of Spark's Kafka source
(``key, value, topic, partition, offset, timestamp, timestampType``).  The
same downstream code runs on

* a parquet dump of a topic read in batch (``read_topic``),
* the same dump read as a stream (``read_topic_stream``), where each new
  file is a new slice of the log, and
* a live Kafka topic (``read_kafka``), which needs the
  ``spark-sql-kafka-0-10`` package on the class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fallwatch import schemas
from fallwatch.sources.files import is_folder

TOPIC_COLUMNS = [f.name for f in schemas.TOPIC_MESSAGE.fields]


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A topic dump (parquet file or folder) read in batch with the fixed schema."""
    return spark.read.schema(schemas.TOPIC_MESSAGE).parquet(path).select(*TOPIC_COLUMNS)


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """File streams watch a folder; a single file is watched through its folder.

    The path's own file system tells which of both it is.
    """
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = path.rsplit("/", 1)
        return folder, name
    return path, None


def read_topic_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None,
                      schema=schemas.TOPIC_MESSAGE) -> DataFrame:
    """A topic dump read as a stream from its earliest record.

    New parquet files appearing in the folder are read in later micro-batches;
    ``max_files_per_trigger`` limits how much one batch takes.
    """
    folder, name = _stream_location(spark, path)
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_source_options(servers: str, topic: str, starting_offsets: str = "earliest",
                         fail_on_data_loss: bool = True,
                         max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Source options for subscribing to one Kafka topic.

    ``failOnDataLoss`` is a source option: it decides whether a query stops
    when retained offsets were deleted before they were read.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": str(fail_on_data_loss).lower()}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "earliest",
               fail_on_data_loss: bool = True,
               max_offsets_per_trigger: int | None = None,
               extra_options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a Kafka topic as a stream.

    ``starting_offsets`` only applies to a new query; a checkpoint always
    wins.  ``fail_on_data_loss=False`` lets the query continue when retained
    offsets were deleted before they were read.  Needs the
    ``spark-sql-kafka-0-10`` package on the class path.
    """
    opts = kafka_source_options(servers, topic, starting_offsets, fail_on_data_loss,
                                max_offsets_per_trigger)
    opts.update(extra_options or {})
    return spark.readStream.format("kafka").options(**opts).load()


def kafka_options(servers: str, topic: str) -> dict[str, str]:
    """Writer options for publishing ``key, value`` rows to a Kafka topic."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}
