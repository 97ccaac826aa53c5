import numpy as np
import pytest
from pyspark.sql import functions as F

from fallwatch.llm import language, quality, tables, toxicity, vectors


def test_language_of_held_out_documents(spark, small_dir):
    docs = tables.documents(spark, small_dir)
    model = language.fit_languages(docs, tables.fold(F.col("doc_id"), 5) != 0, per_language=60)
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 - 34 !")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identify_languages(odd, model).collect()} == {("und", 0.0)}
    held = docs.where((tables.fold(F.col("doc_id"), 5) == 0) & F.col("lang").isNotNull()).withColumn("score", F.lit("x"))
    found = language.identify_languages(held, model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    assert language.fit_languages(docs.limit(0), F.lit(True)) is None
    assert language.identify_languages(odd, None).count() == 3


def test_quality_of_held_out_documents(spark, small_dir):
    marked = tables.documents(spark, small_dir).join(tables.labels(spark, small_dir), "doc_id")
    rows = quality.with_statistics(marked).join(marked.select("doc_id", F.col("quality").alias("label")), "doc_id")
    held_out = tables.fold(F.col("doc_id"), 4) == 2
    found = quality.score_quality(rows.where(held_out), quality.fit_quality(rows.where(~held_out))).collect()
    assert np.mean([(r.score >= quality.GOOD) == r.label for r in found]) > 0.9
    assert quality.fit_quality(rows.where("label = 1")) is None
    odd = np.isfinite(quality.text_statistics([None, "", " ", "a", "\n" * 5, "x" * 100_000]))
    assert odd.shape == (6, quality.N_STATISTICS) and odd.all()


def test_network_gradients_and_learning():
    rnd = np.random.default_rng(2)
    network = toxicity.Network(np.zeros(toxicity.WORD_ROWS, dtype=np.float32))
    rows = rnd.integers(0, 300, (200, toxicity.WINDOW, 3)).astype(np.int32)
    rows[:50, 10:] = toxicity.PAD
    label = (rnd.random(200) < 0.5).astype(np.float32)
    rows[label == 1, 4, 0] = 777

    def loss():
        at = np.arange(rows.shape[0] * toxicity.WINDOW).reshape(rows.shape[:2])
        at = np.where(rows[:, :, 0] == toxicity.PAD, at.size, at)
        logit = network.logits(rows.reshape(-1, 3), at).astype(float)
        return np.mean(np.logaddexp(0, logit) - label * logit)

    slopes = network.gradients(rows, label)
    for name in ("hf", "xb", "attention", "bf", "table"):
        place = np.unravel_index(np.abs(slopes[name]).argmax(), slopes[name].shape)
        network.p[name][place] += 0.01
        up = loss()
        network.p[name][place] -= 0.02
        down = loss()
        network.p[name][place] += 0.01
        assert (up - down) / 0.02 == pytest.approx(slopes[name][place], rel=0.05, abs=1e-4)
    network.train(rows, label)
    assert loss() < 0.1


def test_toxic_words_are_found_anywhere(spark):
    """Words made up for the test: texts with "zorg" are marked."""
    rnd = np.random.default_rng(3)
    rows = []
    for i in range(400):
        words = [f"w{k}" for k in rnd.integers(0, 200, rnd.integers(1, 300))]
        if i % 2:
            words[rnd.integers(len(words))] = "Zorg,"
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame(rows + [(400, None, None), (401, "", None)], "doc_id long, text string, label int")
    network = toxicity.fit_toxicity(docs.where("doc_id < 300"))
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, network).collect()}
    assert np.mean([(found[i] >= 0.5) == bool(i % 2) for i in range(300, 400)]) > 0.95
    assert found[400] == found[401] and 0 <= found[400] < 0.5
    assert toxicity.fit_toxicity(docs.limit(0)) is None


def test_windows_cover_every_word_twice():
    first = np.cumsum([0, 0, 5, 32, 33, 100])
    at, text = toxicity.windows(np.zeros((first[-1], 3)), first)
    assert np.bincount(text).tolist() == [1, 1, 1, 2, 6]
    assert set(at.ravel()) == set(range(first[-1] + 1))


@pytest.mark.parametrize("part_size", [1024, 50])
def test_vector_links_equal_brute_force(spark, monkeypatch, part_size):
    monkeypatch.setattr(vectors, "SHARD_SIZE", 60)
    monkeypatch.setattr(vectors, "PART_SIZE", part_size)
    rnd = np.random.default_rng(5)
    base = rnd.normal(size=(150, 16))
    near = base[rnd.integers(0, 30, 150)] + 0.05 * rnd.normal(size=(150, 16))
    hot = base[0] + 0.08 * rnd.normal(size=(80, 16))
    x = np.vstack([base, near, hot, base[:40]]).astype(np.float32)
    rows = [(int(i), v.tolist(), int(i % 3 == 0)) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [], 1), (905, [None], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumn("node", F.lit("x"))
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(frame).collect()}
    label, unit = np.array([r[2] for r in rows]), x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    true = linked.sum(axis=1)
    got = np.array([found[i].n_links for i in range(len(x))])
    assert (got <= true).all() and got.sum() >= 0.95 * true.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i, *_ in odd)
    assert vectors.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_links_of_a_near_copy_group_with_many_centres(spark, monkeypatch):
    """Made-up vectors: half of them are near copies, a group as large as a dozen shards."""
    monkeypatch.setattr(vectors, "SHARD_SIZE", 50)
    monkeypatch.setattr(vectors, "PART_SIZE", 150)
    rnd = np.random.default_rng(8)
    x = rnd.normal(size=(1200, 64))
    x[:600] = x[0] + 0.07 * rnd.normal(size=(600, 64))
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(frame).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.98).sum() - len(x)
    assert true > 300_000
    assert sum(r.n_links for r in found.values()) >= 0.99 * true
    assert found[0].recall >= 0.99
    assert {found[i].component_id for i in range(600)} == {0}
