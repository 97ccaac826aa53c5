"""Equi-joins with a time tolerance, without emitting all pairs of a key.

Joining scores to tests of the same customer "within 60 seconds" as a plain
equi-join on the customer would pair every score of a busy customer with
every one of its tests.  Instead both sides get a time bucket as wide as the
tolerance: a match can only lie in the same or an adjacent bucket, so the
right side is copied into its bucket and the two neighbours, and the join key
becomes ``(key, bucket)``.  Only rows less than three tolerances apart ever
meet, and a hot key is spread over all of its buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallwatch.operators.ordered import time_bucket

_LB = "_band_bucket"
_RB = "_band_bucket_r"


def band_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
              left_time: str, right_time: str, tolerance_seconds: int,
              how: str = "inner") -> DataFrame:
    """Rows of ``left`` and ``right`` with equal keys and times at most
    ``tolerance_seconds`` apart (inclusive).

    ``how`` may be ``inner``, ``left_semi`` or ``left_anti``; the result of a
    semi or anti join has the left columns only.  Keys and times must not be
    null on either side (null never matches).  Right-side columns must not
    share names with the left side except for the keys.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    keys = list(keys)
    tol_micros = tolerance_seconds * 1_000_000
    lft = left.withColumn(_LB, time_bucket(left_time, tolerance_seconds))
    rgt = (right.withColumn(_RB, F.explode(F.array(*[
        time_bucket(right_time, tolerance_seconds) + F.lit(d) for d in (-1, 0, 1)]))))
    r = rgt.alias("_band_r")
    cond = [lft[k] == r[k] for k in keys] + [
        lft[_LB] == r[_RB],
        F.abs(F.unix_micros(lft[left_time]) - F.unix_micros(r[right_time])) <= F.lit(tol_micros)]
    joined = lft.join(r, cond, how)
    if how == "inner":
        right_cols = [c for c in right.columns if c not in keys]
        return joined.select(*[lft[c] for c in left.columns], *[r[c] for c in right_cols])
    return joined.drop(_LB)
