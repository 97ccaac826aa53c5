"""Keyed tables on plain files: upserts that readers see all at once.

A table is cut into buckets by its key, and a bucket's rows lie in one folder.  A merge
reads the buckets it touches, writes them to new folders and then publishes a small
manifest that names the current folder of every bucket.  Readers take the newest
manifest, so they see a merge whole or not at all, and one that breaks off leaves the
table as it was.  The number of buckets follows the number of rows: a small batch
rewrites a small part of a large table.

One job at a time may write to a table.  Merging the same batch again changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.sources.files import file_names, publish_text, read_text, remove_own_folder

BUCKET = "_bucket"
BUCKET_ROWS = 500_000
GROWTH = 4  # a table that outgrows its buckets gets this many times as many
KEPT_VERSIONS = 20
_NEW = "_is_new"

# Folders that this process wrote, and those it has replaced since, with the version that
# replaced them.  They go after ``KEPT_VERSIONS`` more; folders of earlier runs stay.
_own: set[str] = set()
_replaced: dict[str, list[tuple[int, str]]] = defaultdict(list)


@dataclass(frozen=True)
class Version:
    """Which folder holds each bucket, and how many rows it has."""

    number: int = 0
    buckets: int = 1
    parts: dict[str, tuple[str, int]] = field(default_factory=dict)

    def rows(self) -> int:
        return sum(n for _, n in self.parts.values())


def current_version(spark: SparkSession, path: str) -> Version:
    """The newest published version; an empty one if nothing was written yet."""
    names = [n for n in file_names(spark, f"{path}/versions") if n.endswith(".json") and n[0].isdigit()]
    if not names:
        return Version()
    return Version(**json.loads(read_text(spark, f"{path}/versions/{max(names)}")))


def _publish(spark: SparkSession, path: str, version: Version) -> None:
    publish_text(spark, f"{path}/versions/{version.number:012d}.json", json.dumps(version.__dict__))


def _read(spark: SparkSession, path: str, parts: Sequence[tuple[str, int]]) -> DataFrame:
    return spark.read.parquet(*(f"{path}/{folder}" for folder, _ in parts))


def hash_bucket(keys: Sequence[str], buckets: int) -> Column:
    """A stable hash of the key columns modulo ``buckets``."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("long")


def range_bucket(column: str, width: int, *prefix: str) -> Column:
    """A bucket from a growing key: ``column div width``, within ``prefix`` columns.

    Keys that grow with arrival (topic offsets, app-assigned step ids) put a
    micro-batch into a handful of recent buckets.
    """
    code = F.floor(F.col(column) / F.lit(width))
    for p in reversed(prefix):
        code = F.col(p).cast("long") * F.lit(1_000_000_000) + code
    return code.cast("long")


def _buckets_for(rows: int, buckets: int, bucket_rows: int) -> int:
    while rows > buckets * bucket_rows:
        buckets *= GROWTH
    return buckets


def _rewrite(new: DataFrame, path: str, combine: Callable[[DataFrame, DataFrame | None], DataFrame],
             bucket_on: Sequence[str], bucket_expr: Column | None, bucket_rows: int) -> None:
    """Publishes the touched buckets with ``combine(new rows, stored rows)`` in them.

    ``combine`` also deals the rows to the tasks that write them.  The driver gets one number
    for each bucket, never rows.  Rows that the caller has persisted stay so.
    """
    spark, before = new.sparkSession, current_version(new.sparkSession, path)
    held = new.storageLevel.useMemory or new.storageLevel.useDisk
    new = new if held else new.persist()
    try:
        buckets = before.buckets
        if bucket_expr is None:
            buckets = _buckets_for(before.rows() + new.count(), buckets, bucket_rows)
        bucket = hash_bucket(bucket_on, buckets) if bucket_expr is None else bucket_expr.cast("long")
        placed = new.withColumn(BUCKET, bucket)
        touched = {str(r[0]) for r in placed.select(BUCKET).distinct().collect()}
        if not touched:
            return
        moved = before.parts if buckets != before.buckets else {b: p for b, p in before.parts.items() if b in touched}
        old = _read(spark, path, list(moved.values())).withColumn(BUCKET, bucket) if moved else None
        folder = f"rows/{uuid.uuid4().hex}"
        combine(placed, old).write.partitionBy(BUCKET).parquet(f"{path}/{folder}")
    finally:
        if not held:
            new.unpersist()
    parts = {b: p for b, p in before.parts.items() if b not in moved}
    if any(n.startswith(BUCKET) for n in file_names(spark, f"{path}/{folder}")):
        counts = spark.read.parquet(f"{path}/{folder}").groupBy(BUCKET).count().collect()
        parts |= {str(b): (f"{folder}/{BUCKET}={b}", n) for b, n in counts}
    after = Version(before.number + 1, buckets, parts)
    _publish(spark, path, after)
    _own.update(f"{path}/{p}" for p, _ in parts.values() if p.startswith(folder))
    _replaced[path] += [(after.number, f"{path}/{p}") for p, _ in moved.values() if f"{path}/{p}" in _own]
    while _replaced[path] and _replaced[path][0][0] <= after.number - KEPT_VERSIONS:
        remove_own_folder(spark, _replaced[path].pop(0)[1])


def one_row_per_key(rows: DataFrame, keys: Sequence[str], row: Column) -> DataFrame:
    """The keys with the fields of ``row``, an aggregate over the rows of each key.

    One shuffle by ranges brings the copies of a key together and each bucket's rows into few files.
    """
    return (rows.repartitionByRange(BUCKET, *keys).groupBy(BUCKET, *keys).agg(row.alias("_row"))
            .select(*keys, "_row.*", BUCKET))


def merge_keyed(batch: DataFrame, path: str, keys: Sequence[str], order: Sequence[str] | None = None,
                keep: str = "greatest", bucket_on: Sequence[str] | None = None,
                bucket_expr: Column | None = None, bucket_rows: int = BUCKET_ROWS) -> None:
    """Upsert ``batch`` into the table at ``path``, one row per key.

    With ``order`` the row with the greatest (``keep="greatest"``) or least
    (``keep="least"``) order wins, whether it was already in the table or is
    new; without it a new row replaces the stored one.  ``bucket_on`` (default: the key)
    chooses the columns that place a row in a bucket; they must be a function of the key.
    ``bucket_expr`` replaces the hash by an expression of the key, such as an offset range, so that
    batches of new keys touch only the few newest buckets.
    """
    keys, cols = list(keys), batch.columns
    # on equal order the new row wins
    newest = F.col(_NEW) if keep == "greatest" else ~F.col(_NEW)
    pick, rank = (F.max_by if keep == "greatest" else F.min_by), F.struct(*(order or []), newest)

    def combine(new: DataFrame, old: DataFrame | None) -> DataFrame:
        rows = new.withColumn(_NEW, F.lit(True))
        if old is not None:
            rows = rows.unionByName(old.withColumn(_NEW, F.lit(False)))
        return one_row_per_key(rows, keys, pick(F.struct(*[c for c in cols if c not in keys]), rank)).select(*cols, BUCKET)

    _rewrite(batch, path, combine, list(bucket_on or keys), bucket_expr, bucket_rows)


def replace_keys(rows: DataFrame, path: str, keys: Sequence[str], bucket_rows: int = BUCKET_ROWS) -> None:
    """Replace every stored row of the keys present in ``rows`` by ``rows``.

    For tables holding several rows per key (a version history): the keys in
    ``rows`` lose all their stored rows and get exactly the new ones.
    """
    def combine(new: DataFrame, old: DataFrame | None) -> DataFrame:
        rows = new if old is None else new.unionByName(
            old.join(new.select(*keys).distinct(), list(keys), "left_anti").select(*new.columns))
        return rows.hint("rebalance", BUCKET)

    _rewrite(rows, path, combine, list(keys), None, bucket_rows)


def read_keyed(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The table's rows as last published.

    With ``schema``, a table that was never written (no input yet) reads as
    an empty table of that schema.
    """
    parts = current_version(spark, path).parts
    if schema is not None and not parts:
        return spark.createDataFrame([], schema)
    return _read(spark, path, list(parts.values()))


def read_keys(spark: SparkSession, path: str, wanted: DataFrame, schema=None) -> DataFrame:
    """The stored rows that match a row of ``wanted``, whose columns are those that
    place rows in buckets.  Only the buckets of these keys are read.  ``schema`` is as
    in ``read_keyed``."""
    version, keys = current_version(spark, path), wanted.columns
    if schema is not None and not version.parts:
        return spark.createDataFrame([], schema)
    touched = wanted.select(hash_bucket(keys, version.buckets)).distinct().collect()
    parts = [version.parts[str(b)] for (b,) in touched if str(b) in version.parts]
    stored = _read(spark, path, parts or list(version.parts.values())[:1])
    return stored.join(wanted.distinct(), keys, "left_semi")
