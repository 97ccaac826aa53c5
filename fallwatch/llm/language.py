"""The language of texts, by string kernels.

Two texts are alike when they hold the same character n-grams, of every length
from 1 to 3 and however often: the kernel is the number of shared n-grams over
the geometric mean of both numbers.  N-grams are hashed to a fixed number of
places.  A bounded set of landmark texts stands for the training texts (Nyström),
and ridge regression separates each language from the rest.  A batch is scored by
two matrix products: texts by landmarks, landmarks by languages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.llm import tables
from fallwatch.llm.flat import characters, chunks, lower_ascii

UNKNOWN = "und"
PLACES_BITS = 14
MAX_ORDER = 3
SAMPLE_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 48
RIDGE = 0.1
_HASH = np.uint32(0x9E3779B1)


def ngram_presence(texts: Sequence[str]) -> np.ndarray:
    """One row for each text: 1.0 at the places of its n-grams, 0.0 elsewhere."""
    codes, bounds = characters(texts)
    codes = lower_ascii(codes)
    row = np.repeat(np.arange(len(texts)) << PLACES_BITS, np.diff(bounds))
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(codes))  # characters up to the text's end
    out = np.zeros(len(texts) << PLACES_BITS, dtype=np.float32)
    gram = np.zeros(len(codes), dtype=np.uint32)
    for order in range(1, MAX_ORDER + 1):
        n = len(codes) - order + 1
        if n <= 0:
            break
        gram = gram[:n] * np.uint32(0x01000193) + codes[order - 1:] + np.uint32(order)
        place = ((gram * _HASH) >> np.uint32(32 - PLACES_BITS)).astype(np.int64) + row[:n]
        out[place[left[:n] >= order]] = 1.0
    return out.reshape(len(texts), -1)


def _kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    norm = np.sqrt(np.outer(a.sum(axis=1), b.sum(axis=1)))
    return (a @ b.T) / np.maximum(norm, 1.0)


@dataclass
class LanguageModel:
    """Landmark texts as n-gram presence, and the weight of each landmark for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, presence: np.ndarray, languages: Sequence[str]) -> LanguageModel:
        names = sorted(set(languages))
        given = np.array([names.index(x) for x in languages])
        chosen = np.concatenate([np.flatnonzero(given == i)[:LANDMARKS_PER_LANGUAGE] for i in range(len(names))])
        landmarks = presence[chosen]
        values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(np.float64))
        root = vectors / np.sqrt(np.maximum(values, 1e-6))
        mapped = _kernel(presence, landmarks) @ root
        target = np.where(given[:, None] == np.arange(len(names)), 1.0, -1.0)
        # languages count alike, however many texts each has in the sample
        share = (1.0 / np.bincount(given))[given][:, None]
        system = mapped.T @ (mapped * share) + RIDGE / len(presence) * np.eye(mapped.shape[1])
        return cls(names, landmarks, (root @ np.linalg.solve(system, mapped.T @ (target * share))).astype(np.float32))

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its score, 0 to 1.

        Texts without a letter are ``und`` with score 0.
        """
        names, scores = [], []
        for held in chunks(texts, max_texts=64):
            margin = _kernel(ngram_presence(held), self.landmarks) @ self.weights
            best = margin.argmax(axis=1)
            letters = np.array([any(map(str.isalpha, t)) for t in held])
            names += [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, letters)]
            scores.append(np.where(letters, np.clip((margin[np.arange(len(held)), best] + 1) / 2, 0, 1), 0.0))
        return names, np.concatenate(scores) if scores else np.zeros(0)


def fit_languages(docs: DataFrame, learn: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from the rows of ``doc_id, text, lang`` where ``learn`` holds.

    Up to ``per_language`` texts of each language are taken, in the order of a hash
    of their ids.  Only n-gram presence, of fixed size, reaches Spark's driver.
    None if no row has both a text and a language.
    """
    known = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
    sample = tables.drawn(known, "lang", "doc_id", per_language)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [np.packbits(p.astype(bool)).tobytes() for t in chunks(batch["text"], max_texts=64)
                    for p in ngram_presence(t)]
            yield pd.DataFrame({"lang": batch["lang"], "place": batch["place"], "presence": rows})

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("lang", "place", "text")
            .mapInPandas(packed, "lang string, place int, presence binary").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], r["place"], r["presence"]))
    presence = np.unpackbits(np.frombuffer(b"".join(r["presence"] for r in rows), dtype=np.uint8)).reshape(len(rows), -1)
    return LanguageModel.fit(presence.astype(np.float32), [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` from whole texts; columns of those names are replaced.

    Texts that are null or hold no letter are ``und`` with score 0, and so are all
    texts when there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        if shared.value is None:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        names, scores = shared.value.predict(texts)
        return pd.DataFrame({"lang_pred": names, "score": scores.astype(float)})

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    # Spark would repeat a deterministic function for a filter on its result
    found = docs.select(*kept, predicted.asNondeterministic()("text").alias("_found"))
    return found.select(*kept, "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the documents that no model has learned from.
    """
    docs = tables.documents(spark, data_dir)
    held_out = tables.fold(F.col("doc_id"), 5) == 0
    model = fit_languages(docs, ~held_out)
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
