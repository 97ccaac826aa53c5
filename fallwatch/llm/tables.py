"""Reading the text tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fallwatch.session import scratch_path, table_path

_DRAW_SLICES = 64
_BLOCK_ROWS = 1000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, text, lang, source, n_chars`` of every document."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, quality, toxic``: marks given to some of the documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``vec_id, embedding, label``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``conv_id, turn, role, text``: one row per turn."""
    return spark.read.parquet(table_path(data_dir, "conversations"))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id, text`` of every benchmark item."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def stream_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """``function`` over the rows of each partition, one after another and in their order.

    Neither side ever holds more than a block of rows.  The result keeps the
    partitions and the order, so a second call can go on from the first without a shuffle.
    """
    types = to_arrow_schema(StructType.fromDDL(schema))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = function(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        while block := list(islice(rows, _BLOCK_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), types.types)], schema=types)

    return df.mapInArrow(blocks, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the session's checkpoint folder and read back.

    Later steps read the files instead of computing the rows again, and a lost
    executor costs none of them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``wanted``, and few others, without a shuffle.

    Keys leave one bit each in 4,096 bitmaps of 4 KB, so the tasks get 16 MB at most, however
    many keys there are.  A join behind it moves little more than the rows it keeps.
    """
    place = F.pmod(F.xxhash64(key), F.lit(1 << 27))
    bitmap, at = F.shiftright(place, 15), place % 32768
    bitmaps = wanted.groupBy(bitmap.alias("_bitmap")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bitmaps), bitmap == F.col("_bitmap"))
    return found.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def drawn(rows: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """Up to ``size`` rows of each group in the order of a hash of ``key``; ``place`` counts them from 1.

    Each slice of a group is ranked before the group, so however many rows a
    group has, no task ranks more than a slice of it.
    """
    order = [F.xxhash64(key), F.col(key)]
    place = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order))
    first = (rows.withColumn("_slice", F.pmod(F.xxhash64(key), F.lit(_DRAW_SLICES)))
             .withColumn("place", place).where(F.col("place") <= size).drop("_slice", "place"))
    return (first.withColumn("place", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
            .where(F.col("place") <= size))
