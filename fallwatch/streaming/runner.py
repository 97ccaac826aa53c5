"""Starting, awaiting and laying out streaming queries.

Every streaming job in this library is started with a caller-given
checkpoint folder.  Restarting with the same folder resumes from the
committed offsets and state, so nothing is lost or repeated; a new folder
starts from the earliest record.  ``trigger={"availableNow": True}`` drains
everything available and stops, which is how bounded replays and backfills
run; a live deployment passes a processing-time trigger instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fallwatch.session import scratch_path

AVAILABLE_NOW = {"availableNow": True}


@dataclass(frozen=True)
class JobPaths:
    """Where one streaming job keeps its checkpoint and its output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def checkpoint_for(self, name: str) -> str:
        return f"{self.root}/checkpoint-{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def new_job_paths(spark: SparkSession, name: str) -> JobPaths:
    """Fresh folders for one run, under the session's shared checkpoint root."""
    return JobPaths(scratch_path(spark, name))


def await_all(*queries: StreamingQuery) -> None:
    """Wait for queries to stop; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")
