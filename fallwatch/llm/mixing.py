"""Mixing sources to target weights.

Every source gets a share of the total by its weight.  A source may be repeated a
limited number of times; where its share is above that, the source is held at the
limit and the others take over the rest by weight, until all fit.  A target of 2.4
times a source's size takes each document twice and some a third time, in an order
drawn from a seed.  Those are taken from each size class in proportion, long documents
first, so that shorter ones make up for what the long ones take too much or too little.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fallwatch.llm import tables

MAX_EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"
_SLICES_BITS = 10  # a source's drawing order is cut into 1,024 slices


def word_count(text: Column) -> Column:
    """Runs of characters that are no white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for ``source`` values by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source", ((place - 1) % 3 + 1).cast("double").alias("weight"))


def fill_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to ``source, source_size, weight``; the targets sum to all sizes.

    All sources below the limit share one level, words per unit of weight, which
    only rises from round to round.  A round is one sum over the sources, and only
    that sum leaves the executors.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, last = 0.0, -1.0
    while level > last * (1 + 1e-12):
        last = level
        held = F.col("weight") * F.lit(level) > limit
        full, weight = sources.agg(F.sum(F.when(held, limit)), F.sum(F.when(~held, F.col("weight")))).first()
        level = max(level, (total - (full or 0.0)) / weight) if weight else level
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def plan_mix(docs: DataFrame, weights: DataFrame | None = None, max_epochs: float = MAX_EPOCHS,
             seed: int = 7) -> DataFrame:
    """How often the mix takes each document of ``doc_id, source, text``.

    Returns ``doc_id, source, size, source_size, target, repeats``.  ``weights`` has
    ``source, weight`` (default: ``cyclic_weights``); sources without a weight get
    none of the mix.  Rows of one source that share an id count as one document.
    Null sources form a source of their own.  The last, partial repetition takes
    documents of each size class in drawing order, then twice the largest one of all
    that still fits.
    """
    sized = tables.stored(docs.groupBy("source", "doc_id").agg(F.sum(word_count(F.col("text"))).alias("size"))
                          .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")), "document-sizes")
    sources = tables.stored(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.max("size").alias("largest")), "source-sizes")
    weights = cyclic_weights(sources) if weights is None else weights
    weighted = _join(sources, weights, "left").fillna(0.0, ["weight"])
    targets = fill_targets(tables.stored(weighted, "source-weights"), max_epochs).drop("weight")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", epochs).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size"))

    # words up to each document in the drawing order of its source and size class, summed slice by slice
    sliced = sized.withColumns({"slice": F.shiftright("draw", 64 - _SLICES_BITS), "size_class": F.length(F.bin("size"))})
    whole_class = Window.partitionBy("source", "size_class")
    before = whole_class.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy("source", "size_class", "slice").agg(F.sum("size").alias("n")).select(
        "source", "size_class", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("slice_start"),
        F.sum("n").over(whole_class).alias("class_size"))
    inside = (Window.partitionBy("source", "size_class", "slice").orderBy("draw", "doc_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    drawn = _join(sliced.withColumn("upto", F.sum("size").over(inside)), slices, "inner", "size_class", "slice")
    drawn = _join(drawn.withColumn("upto", F.col("slice_start") + F.col("upto")), targets, "inner")
    drawn = tables.stored(drawn.drop("slice", "slice_start"), "drawing-order")
    plan = _join(drawn, _class_cuts(drawn), "left", "size_class").withColumn(
        "extra", F.coalesce((F.col("size") > 0) & (F.col("upto") <= F.col("cut")), F.lit(False))).drop(
        "size_class", "class_size", "largest", "upto", "cut")
    for _ in range(2):
        plan = _take_best_fit(tables.stored(plan, "mix-plan"))
    return plan.select("doc_id", "source", "size", "source_size", "target",
                       (F.col("whole") + F.col("extra").cast("long")).alias("repeats"))


def _class_cuts(drawn: DataFrame) -> DataFrame:
    """``source, size_class, cut``: how many words of each class the partial repetition takes.

    What the longer classes take too much or too little is less than one document, so
    only documents around a class's share can be the last one taken.
    """
    share = F.col("class_size") * F.col("rest") / F.col("source_size")
    around = drawn.where((F.col("rest") > 0) & (F.col("upto") >= share - 2 * F.col("largest"))
                         & (F.col("upto") - F.col("size") <= share + 2 * F.col("largest")))

    def cuts(docs: pd.DataFrame) -> pd.DataFrame:
        rest, below = docs["rest"].iloc[0], docs["source_size"].iloc[0]
        part, taken, out = rest / below, 0, []
        for size_class, rows in sorted(docs.groupby("size_class"), key=lambda x: -x[0]):
            below -= rows["class_size"].iloc[0]
            ends = np.sort(rows["upto"].to_numpy())
            ends = np.append((rows["upto"] - rows["size"]).min(), ends)
            goal = rest - taken - part * below
            at = max(int(np.searchsorted(ends, goal + 1e-6, side="right")) - 1, 0)
            if at + 1 < len(ends) and taken + ends[at + 1] <= rest + 1e-6:
                too_few = taken + ends[at] + below < rest  # even with all shorter documents
                at += bool(too_few or ends[at + 1] - goal < goal - ends[at])
            taken += int(ends[at])
            out.append((docs["source"].iloc[0], int(size_class), int(ends[at])))
        return pd.DataFrame(out, columns=["source", "size_class", "cut"])

    return around.select("source", "source_size", "rest", "size_class", "class_size", "size", "upto").groupBy(
        "source").applyInPandas(cuts, f"source {drawn.schema['source'].dataType.simpleString()}, size_class int, cut long")


def _join(left: DataFrame, right: DataFrame, how: str, *keys: str) -> DataFrame:
    """Join on ``source``, where null equals null, and further keys."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in ("source", *keys)})
    same = left["source"].eqNullSafe(right["_source"])
    for k in keys:
        same &= left[k] == right[f"_{k}"]
    return left.join(right, same, how).drop("_source", *(f"_{k}" for k in keys))


def _take_best_fit(plan: DataFrame) -> DataFrame:
    """Take the largest document of each source that fits what its target still lacks."""
    gaps = plan.groupBy("source").agg(
        (F.first("rest") - F.coalesce(F.sum(F.when(F.col("extra"), F.col("size"))), F.lit(0))).alias("gap"))
    row = F.struct("size", "draw", "doc_id")
    fits = ~F.col("extra") & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))
    best = _join(plan, gaps, "inner").where(fits).groupBy("source").agg(F.max(row).alias("best"))
    return _join(plan, best, "left").withColumn(
        "extra", F.col("extra") | F.coalesce(row.eqNullSafe(F.col("best")), F.lit(False))).drop("best")


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, max_epochs: float = MAX_EPOCHS,
                  seed: int = 7) -> DataFrame:
    """The mixed documents: every row of ``docs`` as often as ``plan_mix`` takes it."""
    plan = plan_mix(docs, weights, max_epochs, seed).where("repeats > 0").select(
        F.col("source").alias("_source"), F.col("doc_id").alias("_id"), F.col("repeats").alias("_repeats"))
    same = docs["source"].eqNullSafe(plan["_source"]) & docs["doc_id"].eqNullSafe(plan["_id"])
    taken = docs.join(plan, same).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_repeats").cast("int"))))
    return taken.select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from every document."""
    plan = plan_mix(tables.documents(spark, data_dir))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"),
                       "repeats")
