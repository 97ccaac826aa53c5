"""Toxic language in texts: a small recurrent network over windows of words.

Each word enters as the sum of three learned vectors: one for the word, one for
its first and one for its last three characters.  A gated recurrent unit reads a
window forwards, another backwards, and attention decides which words count.  A
text is cut into overlapping windows, so every word is read twice and with both
its neighbours; the text's score is its highest window's.

The network is trained in numpy on Spark's driver with a bounded number of windows.
Which windows to learn from, and the first value of each word's vector, come from
word counts over all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.llm import tables
from fallwatch.llm.flat import characters, chunks, hash_words, lower_ascii, word_spans

WINDOW = 32
STEP = 16
WORD_ROWS = 1 << 14
AFFIX_ROWS = 1 << 11
PAD = WORD_ROWS + 2 * AFFIX_ROWS  # the row of an empty place
SIZE = 12
HIDDEN = 12
SAMPLE_PER_CLASS = 2500
EPOCHS = 8
MIN_STEPS = 320  # few texts are read more often


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def word_rows(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Three table rows for each word, and the index of each text's first word.

    Signs around a word do not count, so ``word,`` is ``word``.
    """
    codes = lower_ascii(codes)
    sign = ((codes < 48) | ((codes > 57) & (codes < 97)) | ((codes > 122) & (codes < 192)))
    codes = np.where(sign, np.uint32(32), codes)
    starts, lengths, first = word_spans(codes, bounds)
    short = np.minimum(lengths, 3)
    return np.column_stack([
        hash_words(codes, starts, lengths) % np.uint64(WORD_ROWS),
        hash_words(codes, starts, short) % np.uint64(AFFIX_ROWS) + np.uint64(WORD_ROWS),
        hash_words(codes, starts + lengths - short, short) % np.uint64(AFFIX_ROWS) + np.uint64(WORD_ROWS + AFFIX_ROWS),
    ]).astype(np.int32).reshape(-1, 3), first


def windows(rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows as positions in ``rows`` (its length: empty), and each one's text.

    A text of up to ``WINDOW`` words has one window, and so has an empty one.
    """
    words = np.diff(first)
    count = np.maximum(1, -(-(words - WINDOW) // STEP) + 1)
    text = np.repeat(np.arange(len(words)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = first[text][:, None] + place[:, None] * STEP + np.arange(WINDOW)
    return np.where(at < first[text + 1][:, None], at, len(rows)), text


class Network:
    """Bidirectional gated recurrent units with attention over the words of a window."""

    def __init__(self, log_odds: np.ndarray, seed: int = 0):
        rnd = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (rnd.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        table = 0.1 * rnd.normal(size=(PAD + 1, SIZE)).astype(np.float32)
        table[:WORD_ROWS, 0] = log_odds
        table[PAD] = 0
        self.p = {"table": table, "attention": weights(2 * HIDDEN), "out": weights(2 * HIDDEN),
                  "bias": np.zeros(1, dtype=np.float32)}
        for way in "fb":
            self.p |= {f"x{way}": weights(SIZE, 3 * HIDDEN), f"h{way}": weights(HIDDEN, 3 * HIDDEN),
                       f"b{way}": np.zeros(3 * HIDDEN, dtype=np.float32)}

    def _read(self, way: str, inputs: np.ndarray, at: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden state at every place; ``inputs`` are projected words, ``at`` picks them."""
        h = np.zeros((len(at), HIDDEN), dtype=np.float32)
        out = np.empty((WINDOW, len(at), HIDDEN), dtype=np.float32)
        for t in range(WINDOW) if way == "f" else reversed(range(WINDOW)):
            a, u = inputs[at[:, t]], h @ self.p[f"h{way}"]
            gates = _sigmoid(a[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(a[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((t, h, z, r, new, u[:, 2 * HIDDEN:]))
            h = new + z * (h - new)
            out[t] = h
        return out

    def _pool(self, states: np.ndarray, empty: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weight = np.exp(np.clip(states @ self.p["attention"], -30, 30)) * ~empty.T + 1e-9
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        return weight, pooled, pooled @ self.p["out"] + self.p["bias"]

    def logits(self, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        """One value for each window of ``at``, positions in ``rows``."""
        vectors = np.vstack([self.p["table"][rows].sum(axis=1), self.p["table"][PAD:]])
        ways = [(w, vectors @ self.p[f"x{w}"] + self.p[f"b{w}"]) for w in "fb"]
        out = []
        for block in np.split(at, range(2048, len(at), 2048)):
            states = np.concatenate([self._read(w, x, block) for w, x in ways], axis=2)
            out.append(self._pool(states, block == len(rows))[2])
        return np.concatenate(out)

    def gradients(self, rows: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over windows given as table rows ``(n, WINDOW, 3)``."""
        n, p = len(rows), self.p
        vectors = p["table"][rows].sum(axis=2).reshape(n * WINDOW, SIZE)
        at = np.arange(n * WINDOW).reshape(n, WINDOW)
        kept: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._read(w, vectors @ p[f"x{w}"] + p[f"b{w}"], at, kept[w]) for w in "fb"], axis=2)
        weight, pooled, logit = self._pool(states, rows[:, :, 0] == PAD)
        d = (_sigmoid(logit) - label).astype(np.float32) / n
        out = {"out": pooled.T @ d, "bias": d.sum(keepdims=True)}
        d_pooled = d[:, None] * p["out"]
        d_weight = np.einsum("nh,tnh->tn", d_pooled, states)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        out["attention"] = np.einsum("tn,tnh->h", d_score, states)
        d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * p["attention"]
        d_vectors = np.zeros_like(vectors)
        for way, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            d_h = np.zeros((n, HIDDEN), dtype=np.float32)
            d_inputs = np.empty((n, WINDOW, 3 * HIDDEN), dtype=np.float32)
            d_hidden = np.zeros_like(p[f"h{way}"])
            for t, h, z, r, new, u in reversed(kept[way]):
                d_h = d_h + d_states[t][:, part]
                d_new = d_h * (1 - z) * (1 - new * new)
                d_gates = np.hstack([d_h * (h - new) * z * (1 - z), d_new * u * r * (1 - r)])
                d_u = np.hstack([d_gates, d_new * r])
                d_inputs[:, t] = np.hstack([d_gates, d_new])
                d_hidden += h.T @ d_u
                d_h = d_h * z + d_u @ p[f"h{way}"].T
            flat = d_inputs.reshape(-1, 3 * HIDDEN)
            out |= {f"h{way}": d_hidden, f"x{way}": vectors.T @ flat, f"b{way}": flat.sum(axis=0)}
            d_vectors += flat @ p[f"x{way}"].T
        out["table"] = np.zeros_like(p["table"])
        for k in range(3):
            np.add.at(out["table"], rows[:, :, k].ravel(), d_vectors)
        out["table"][PAD] = 0
        return out

    def train(self, rows: np.ndarray, label: np.ndarray, min_steps: int = MIN_STEPS, rate: float = 0.004, batch: int = 128) -> None:
        """Adam over shuffled batches."""
        rnd, step = np.random.default_rng(1), 0
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        batches = max(1, len(rows) // batch)
        for _ in range(max(EPOCHS, min_steps // batches)):
            for part in np.array_split(rnd.permutation(len(rows)), batches):
                step += 1
                for k, g in self.gradients(rows[part], label[part]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.p[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """The highest window's probability for each text."""
        out = []
        for held in chunks(texts):
            rows, first = word_rows(*characters(held))
            at, text = windows(rows, first)
            begin = np.flatnonzero(np.diff(text, prepend=-1))
            out.append(_sigmoid(np.maximum.reduceat(self.logits(rows, at), begin)))
        return np.concatenate(out) if out else np.zeros(0)


def _log_odds(rows: DataFrame) -> np.ndarray | None:
    """How much likelier each word row is in texts of label 1; None if a class has no texts."""
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, group in batch.groupby("label"):
                held = np.zeros(WORD_ROWS + 1, dtype=np.int64)
                for texts in chunks(group["text"]):
                    words, first = word_rows(*characters(texts))
                    text = np.repeat(np.arange(len(texts)), np.diff(first))
                    held[:-1] += np.bincount(np.unique(text * WORD_ROWS + words[:, 0]) % WORD_ROWS, minlength=WORD_ROWS)
                held[-1] = len(group)
                place = np.flatnonzero(held)
                yield pd.DataFrame({"label": int(label), "place": place, "n": held[place]})

    table = np.zeros((2, WORD_ROWS + 1))
    for r in (rows.mapInPandas(counts, "label int, place int, n long").groupBy("label", "place")
              .agg(F.sum("n").alias("n")).collect()):
        table[r.label, r.place] = r.n
    if not table[:, -1].all():
        return None
    share = (table[:, :-1] + 1) / (table[:, -1:] + 2)
    return np.clip(np.log(share[1] / share[0]), -3, 3).astype(np.float32)


def fit_toxicity(rows: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Network | None:
    """Learn from ``doc_id, text, label`` with label 0 or 1.

    Words are counted in all rows.  The network is trained with up to ``per_class``
    texts of each label, drawn by a hash of their ids, and of each only the window
    whose words are the most suspicious.  None if a class has no rows.
    """
    rows = rows.where("label in (0, 1)").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label")
    odds = _log_odds(rows)
    if odds is None:
        return None

    def suspicious(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts, label in zip(chunks(batch["text"], max_texts=1), batch["label"]):
                words, first = word_rows(*characters(texts))
                at, _ = windows(words, first)
                padded = np.vstack([words, np.full((1, 3), PAD, dtype=np.int32)])
                best = np.append(odds, 0)[np.minimum(padded[at, 0], WORD_ROWS)].clip(0).sum(axis=1).argmax()
                yield pd.DataFrame({"label": [label], "window": [padded[at[best]].astype("<i4").tobytes()]})

    drawn = tables.drawn(rows.select("doc_id", "label"), "label", "doc_id", per_class).select("doc_id")
    sample = rows.join(F.broadcast(drawn), "doc_id").mapInPandas(suspicious, "label int, window binary").collect()
    sample.sort(key=lambda r: (r.window, r.label))
    given = np.frombuffer(b"".join(r.window for r in sample), dtype="<i4").reshape(-1, WINDOW, 3)
    network = Network(odds)
    network.train(given, np.array([r.label for r in sample], dtype=np.float32))
    return network


def score_toxicity(docs: DataFrame, network: Network | None) -> DataFrame:
    """Adds ``score`` from whole texts, replacing a column of that name.

    Null and empty texts get the score of an empty window; without a network all get 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if shared.value is None:
            return pd.Series(0.0, index=texts.index)
        return pd.Series(shared.value.score(texts).astype(float))

    return docs.withColumn("score", score("text"))


def document_toxicity(spark: SparkSession, data_dir: str, held_out: Column | None = None) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the marked ones.

    ``held_out`` marks the documents whose labels were not used.
    """
    held_out = tables.fold(F.col("doc_id"), 5) == 0 if held_out is None else held_out
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    marks = tables.labels(spark, data_dir).where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    # labels grow with the documents, so they are never broadcast
    marks = marks.where("label in (0, 1)").hint("merge")
    marked = tables.stored(docs.join(marks, "doc_id"), "marked-texts")
    return score_toxicity(docs, fit_toxicity(marked)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
