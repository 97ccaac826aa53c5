"""Merkle trees over the paragraphs and sections of documents, in SQL functions only.

A paragraph is a line; its node is the SHA-256 of its text.  Sections are runs of
paragraphs that end where a paragraph's digest ends in 0, every 16 on average, so
an inserted paragraph shifts no section but its own.  A section's node covers its
paragraphs' digests and the root covers the sections': equal roots mean equal
texts, and the sections that differ tell where a text was edited.  Below the
paragraphs, runs of up to 32 characters are the leaves that likeness is counted
on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fallwatch.llm import tables
from fallwatch.operators.once import evaluate_once

LEAF = r"[^\n]{1,32}|\n"
_FIRST = -(1 << 63)  # sorts rows without an id before all others


def merkle_tree(text: Column) -> Column:
    """``struct<fingerprint, leaves>`` of a text without nulls.

    The fingerprint is the root's digest and the first 16 digits of each section's.
    """
    paragraphs = F.transform(F.split(text, "\n", -1), lambda p: F.sha2(p, 256))
    runs = F.split(F.regexp_replace(F.array_join(paragraphs, " "), "0 ", "0\n"), "\n")
    sections = F.array_join(F.transform(runs, lambda run: F.sha2(run, 256)), " ")
    short = F.regexp_replace(sections, "([0-9a-f]{16})[0-9a-f]{48}", "$1")
    leaves = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(LEAF), F.lit(0)), lambda x: F.hash(x)))
    return F.struct(F.concat_ws(":", F.sha2(sections, 256), short).alias("fingerprint"), leaves.alias("leaves"))


def likeness(a: Column, b: Column) -> Column:
    """Share of leaves that two trees have in common, 0 to 1; equal texts have 1."""
    shared = 2 * F.size(F.array_intersect(a["leaves"], b["leaves"]))
    return F.when(a["fingerprint"] == b["fingerprint"], 1.0).otherwise(
        F.coalesce(shared / F.nullif(F.size(a["leaves"]) + F.size(b["leaves"]), F.lit(0)), F.lit(0.0)))


def edited_sections(before: Column, after: Column) -> Column:
    """Positions, from 0, of the sections of fingerprint ``after`` that ``before`` lacks."""
    old, new = (F.split(F.substring_index(x, ":", -1), " ") for x in (before, after))
    places = F.transform(new, lambda s, i: F.when(~F.array_contains(old, s), i))
    return F.filter(places, lambda i: i.isNotNull())


def with_next_text(docs: DataFrame, slices: int) -> DataFrame:
    """``doc_id, text, tree`` with ``next_text, next_tree`` of the next higher id.

    The last document is followed by the first.  Rows without an id come first, and
    rows that share one follow each other in the order of their texts.  Ids are cut
    into ``slices`` ranges of equal size, so texts move once and no task sorts more
    than a slice; the first rows of each slice are copied to the one before.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    shares = F.array(*[F.lit(i / slices) for i in range(slices)])
    lowest, cuts = docs.agg(F.min("key"), F.percentile_approx("key", shares, F.lit(20 * slices))).first()
    bounds = sorted({lowest, *(cuts or [])} - {None}) or [0]
    starts = F.lit(bounds)
    # binary search for the slice that holds the key
    steps = F.lit([1 << k for k in reversed(range(len(bounds).bit_length()))])
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(starts, at + step) <= F.col("key"), at + step).otherwise(at))
    docs = docs.withColumn("slice", found)
    own = F.struct(F.col("slice"), F.lit(False).alias("copied"))
    lent = F.struct(F.pmod(F.col("slice") - 1, F.lit(len(bounds))).alias("slice"), F.lit(True).alias("copied"))
    first = F.get(starts, F.col("slice")) == F.col("key")
    dealt = docs.select("doc_id", "text", "key", F.explode(F.when(first, F.array(own, lent)).otherwise(F.array(own))).alias("to"))
    dealt = dealt.select("doc_id", "text", "key", "to.*").repartition("slice")
    trees = evaluate_once(dealt, tree=merkle_tree(F.col("text")))
    after = Window.partitionBy("slice").orderBy("copied", "key", "text")
    return (trees.withColumn("next_text", F.lead("text").over(after)).withColumn("next_tree", F.lead("tree").over(after))
            .where("not copied").select("doc_id", "text", "tree", "next_text", "next_tree"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, and how alike they are.

    The edit replaces the last quarter of a document by the beginning of the next one.
    """
    slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = with_next_text(tables.documents(spark, data_dir), slices)
    n = F.char_length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    docs = docs.select("doc_id", "tree", "next_tree", n.cast("long").alias("n_chars"), edited.alias("edited"))
    docs = evaluate_once(docs, edited_tree=merkle_tree(F.col("edited")))
    return docs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       F.col("tree.fingerprint").alias("fingerprint"),
                       F.col("edited_tree.fingerprint").alias("edited_fingerprint"),
                       likeness(F.col("tree"), F.col("edited_tree")).alias("near_edited"),
                       likeness(F.col("tree"), F.col("next_tree")).alias("near_next"))
