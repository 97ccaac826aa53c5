"""The quality of texts from their statistics, by a quadratic discriminant.

Each class of texts is a normal distribution over a few transformed statistics:
length, kinds of characters, word lengths, repetition.  Its covariance is shrunk
towards its own diagonal, which keeps it invertible for few rows or constant
statistics.  A text's score compares the log densities of both classes, each from
a Mahalanobis distance through a Cholesky factor that is computed once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.llm import tables
from fallwatch.llm.flat import characters, chunks, hash_words, is_space, lower_ascii, word_spans

SHRINKAGE = 0.1
GOOD = 0.7
N_STATISTICS = 12


def text_statistics(texts: Sequence[str | None]) -> np.ndarray:
    """One row of transformed statistics for each text; shares are of its characters."""
    out = []
    for held in chunks(texts):
        codes, bounds = characters(held)
        starts, lengths, first = word_spans(codes, bounds)
        hashes = hash_words(lower_ascii(codes), starts, lengths)
        size, words = np.diff(bounds).astype(float), np.diff(first).astype(float)

        def share(which: np.ndarray) -> np.ndarray:
            before = np.append(0, np.cumsum(which))
            return np.sqrt((before[bounds[1:]] - before[bounds[:-1]]) / np.maximum(size, 1))

        upper, digit = (codes >= 65) & (codes <= 90), (codes >= 48) & (codes <= 57)
        letter = upper | ((codes >= 97) & (codes <= 122)) | (codes >= 192)
        space = is_space(codes)
        stop = (codes == 44) | (codes == 46)
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])], dtype=float)
        letters = np.append(0, np.cumsum(lengths))
        squares = np.append(0, np.cumsum(lengths.astype(float) ** 2))
        mean = (letters[first[1:]] - letters[first[:-1]]) / np.maximum(words, 1)
        spread = (squares[first[1:]] - squares[first[:-1]]) / np.maximum(words, 1) - mean ** 2
        out.append(np.column_stack([
            np.log1p(size), np.log1p(words), share(letter), share(upper), share(digit), share(space), share(codes == 10),
            share(stop), share(~(letter | digit | space | stop)), np.log1p(mean), np.log1p(np.maximum(spread, 0)),
            distinct / np.maximum(words, 1)]))
    return np.concatenate(out) if out else np.zeros((0, N_STATISTICS))


@dataclass
class QuadraticDiscriminant:
    """Per class: mean, inverse Cholesky factor of the covariance, constant of the log density."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    @classmethod
    def fit(cls, moments: dict[int, np.ndarray], shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
        """``moments[label]``: number of rows, sums, and sums of products of the statistics."""
        means, factors, constants = [], [], []
        for label in (0, 1):
            n, sums, products = moments[label][0], *np.split(moments[label][1:], [N_STATISTICS])
            mean = sums / n
            covariance = products.reshape(N_STATISTICS, -1) / n - np.outer(mean, mean)
            covariance = (1 - shrinkage) * covariance + np.diag(shrinkage * np.diag(covariance) + 1e-4)
            lower = np.linalg.cholesky(covariance)
            means.append(mean)
            factors.append(np.linalg.inv(lower))
            constants.append(np.log(n) - np.log(np.diag(lower)).sum())
        return cls(np.array(means), np.array(factors), np.array(constants))

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = [c - 0.5 * (((statistics - m) @ f.T) ** 2).sum(axis=1)
                   for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, statistics`` of ``doc_id, text``; null texts count as empty."""
    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_statistics(texts)))

    return docs.select("doc_id", statistics("text").alias("statistics"))


def fit_quality(rows: DataFrame) -> QuadraticDiscriminant | None:
    """Learn from all rows of ``statistics, label`` with label 0 or 1.

    Tasks send sums, so the model sees every row and the driver a few hundred
    numbers.  None if a class has no rows.
    """
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, group in batch.groupby("label"):
                x = np.stack(group["statistics"].to_list())
                sums = np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])
                yield pd.DataFrame({"label": int(label), "place": range(len(sums)), "value": sums})

    found: dict[int, np.ndarray] = {}
    rows = rows.where("label in (0, 1)").select("label", "statistics")
    for r in (rows.mapInPandas(moments, "label int, place int, value double")
              .groupBy("label", "place").agg(F.sum("value").alias("value")).collect()):
        found.setdefault(r.label, np.zeros(1 + N_STATISTICS + N_STATISTICS ** 2))[r.place] = r.value
    return QuadraticDiscriminant.fit(found) if len(found) == 2 else None


def score_quality(statistics: DataFrame, model: QuadraticDiscriminant | None) -> DataFrame:
    """Adds ``score``, the probability of good quality; 0.5 without a model."""
    shared = statistics.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        if shared.value is None or not len(column):
            return pd.Series(0.5, index=column.index)
        return pd.Series(shared.value.score(np.stack(column.to_list())))

    return statistics.withColumn("score", score("statistics"))


def document_quality(spark: SparkSession, data_dir: str, held_out: Column | None = None) -> DataFrame:
    """The quality score of every document, learned from three quarters of the marked ones.

    ``held_out`` marks the documents whose labels were not used.
    """
    held_out = tables.fold(F.col("doc_id"), 4) == 2 if held_out is None else held_out
    statistics = tables.stored(with_statistics(tables.documents(spark, data_dir)), "text-statistics")
    marks = tables.labels(spark, data_dir).where(~held_out).select("doc_id", F.col("quality").alias("label"))
    found = score_quality(statistics, fit_quality(statistics.join(marks, "doc_id")))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
