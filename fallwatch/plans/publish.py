"""Batch backfill of the published enrichment over the whole retained history.

When the streaming publisher is rebuilt (a new checkpoint, a changed rule),
the output is recomputed from both topic dumps at once and swapped in as a
whole.  The new result is written to a staging folder next to the output
and renamed into place, so readers see either the old folder or the new one,
never a half-written result.  The previous folder is renamed aside (kept for
rollback) rather than deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fallwatch.plans import enrichment, profiles, risk
from fallwatch.session import scratch_path
from fallwatch.sources import tables
from fallwatch.sources.files import path_exists, rename

OUTPUT_FILES = 16


def backfill(risk_messages: DataFrame, change_messages: DataFrame, output: str,
             files: int = OUTPUT_FILES) -> str:
    """Recompute all enriched messages and replace ``output`` with them.

    Rows are hashed by key into ``files`` files and sorted inside each, so a
    rerun over the same input writes the same rows in the same files.
    Returns the path the previous output was moved to, or an empty string.
    """
    spark = risk_messages.sparkSession
    messages = enrichment.to_messages(enrichment.enrich(risk.score_rows(risk_messages),
                                                        profiles.birth_years(change_messages)))
    run = uuid.uuid4().hex[:12]
    base = output.rstrip("/")
    staging = f"{base}.staging-{run}"
    (messages.repartition(files, "key").sortWithinPartitions("key", "value")
     .write.parquet(staging))
    retired = ""
    if path_exists(spark, base):
        retired = f"{base}.retired-{run}"
        rename(spark, base, retired)
    if not rename(spark, staging, base):
        raise RuntimeError(f"could not move {staging} to {base}")
    return retired


def enriched_risk_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the enriched output from both dumps; return the new folder's rows."""
    output = scratch_path(spark, "enriched-risk-backfill") + "/output"
    backfill(tables.risk_topic(spark, data_dir), tables.change_feed(spark, data_dir), output)
    return spark.read.parquet(output)
