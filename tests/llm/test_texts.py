"""Secrets, fingerprints and mixing.  All credentials here are made up for the test."""

import random
import re
import string
from collections import defaultdict

from pyspark.sql import functions as F

from fallwatch.llm import fingerprints, mixing, secrets


def test_secret_spans(spark):
    random_key = "qZ7xV2kLp9Wm4RtY8bNc"
    texts = ["😀 Password: 'abcDEF123456' end", "token=short", "api_key=token=abcdefghijkl", "AKIA" + "B2" * 7, "AKIA" + "B" * 13,
             "0123456789abcdef0", f"see {random_key} here", "id 123e4567-e89b-12d3-a456-426614174000", "internationalisation2024", None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "n int, text string, secrets int")
    found = {r.n: [(s.kind, s.start, s.end) for s in r.secrets]
             for r in secrets.secret_spans(docs, secrets.ranks_path()).collect()}
    assert found == {0: [("assign", 2, 25)], 1: [], 2: [("assign", 0, 26)], 3: [("access", 0, 18)], 4: [],
                     5: [("hex", 0, 17)], 6: [("random", 4, 24)], 7: [], 8: [], 9: [], 10: []}
    clean = {r.n: r.text for r in secrets.redact_secrets(docs, secrets.ranks_path()).collect()}
    assert (clean[0], clean[1], clean[6], clean[9], clean[10]) == ("😀 [assign]' end", "token=short", "see [random] here", None, "")


def test_many_secrets_in_one_text():
    """Each of many made-up secrets is found as it is alone."""
    vocabulary = secrets._vocabulary(secrets.ranks_path())
    parts = ["token=abcdefghijkl0123456789abcdef ", "see qZ7xV2kLp9Wm4RtY8bNc here ", "0123456789abcdef0 ", "plain words "]
    expected, text = [], ""
    for part in parts * 500:
        expected += [(len(text) + a, len(text) + b, kind) for a, b, kind in secrets.find_spans(part, vocabulary)]
        text += part
    assert secrets.find_spans(text, vocabulary) == expected and len(expected) >= 1500


def test_random_strings_joined_to_words():
    """Random strings made up for the test are found as often after words as alone."""
    vocabulary, rnd = secrets._vocabulary(secrets.ranks_path()), random.Random(6)
    keys = ["".join(rnd.choices(string.ascii_letters + string.digits, k=20)) for _ in range(300)]
    alone = [k for k in keys if secrets.find_spans(k, vocabulary)]
    assert len(alone) > 280
    for before, after in (("downloads/documents/", ""), ("session_identifier=", ""), ("", "-configuration_settings")):
        for k in alone:
            (a, b, kind), = secrets.find_spans(before + k + after, vocabulary)
            assert a <= len(before) and len(before) + len(k) <= b and kind in ("random", "hex")
    for plain in ("downloads/documents/internationalisation2024", "downloads/documents/archive/configuration/international/123e4567-e89b-12d3-a456-426614174000"):
        assert secrets.find_spans(plain, vocabulary) == []


def test_next_texts_and_edits(spark):
    rnd = random.Random(3)
    texts = [None, "", "one line", "é\n\n😀"] + ["\n".join(str(rnd.random()) * 3 for _ in range(rnd.randrange(1, 60))) for _ in range(60)]
    rows = [(rnd.randrange(10**12), t) for t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit(1))
    rows = sorted((i, t or "") for i, t in rows)
    for slices in (1, 7):
        got = {r.doc_id: (r.text, r.next_text) for r in fingerprints.with_next_text(docs, slices).collect()}
        assert got == {i: (t, rows[(k + 1) % len(rows)][1]) for k, (i, t) in enumerate(rows)}
    assert fingerprints.with_next_text(docs.limit(0), 4).count() == 0

    long = "\n".join(f"paragraph {i} of the text" for i in range(400))
    pairs = [(long, long), (long, long.replace("paragraph 200 ", "section 200 ")), (long, "other"), ("", "")]
    a, b = (fingerprints.merkle_tree(F.col(c)) for c in "ab")
    found = spark.createDataFrame(pairs, "a string, b string").select(
        (a["fingerprint"] == b["fingerprint"]).alias("same"), fingerprints.likeness(a, b).alias("like"),
        fingerprints.edited_sections(a["fingerprint"], b["fingerprint"]).alias("edited")).collect()
    assert [r.same for r in found] == [True, False, False, True]
    assert found[0].like == found[3].like == 1.0 and 0.98 < found[1].like < 1 and found[2].like == 0
    assert found[0].edited == [] and 1 <= len(found[1].edited) <= 2


def test_mix_reaches_targets(spark):
    rnd = random.Random(4)
    rows = [(i, rnd.choice(["a", "b", "b", "b", "c", None]), " w" * rnd.randrange(40)) for i in range(900)]
    rows += [(1000, "tiny", "one two"), (1001, "empty", None), (1001, "empty", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("x"))
    size = {(i, s): len(re.findall(r"\S+", t or "")) for i, s, t in rows}
    plan = mixing.plan_mix(docs).collect()
    sources, taken, target = defaultdict(int), defaultdict(int), {}
    for r in plan:
        assert r["size"] == size[r.doc_id, r.source] and 0 <= r.repeats <= 3
        sources[r.source] += r["size"]
        taken[r.source] += r["size"] * r.repeats
        target[r.source] = r.target
    # raise one common level until the capped shares use up all words
    weight = {s: k % 3 + 1 for k, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        full = sum(min(3 * n, weight[s] * level) for s, n in sources.items())
        low, high = (level, high) if full < sum(sources.values()) else (low, level)
    for s, n in sources.items():
        assert abs(target[s] - min(3 * n, weight[s] * level)) < 1e-3
        assert abs(taken[s] - target[s]) <= 10  # a fraction of one document
    again = mixing.mix_documents(docs)
    assert again.columns == docs.columns
    assert again.count() == sum(r.repeats * (2 if r.doc_id == 1001 else 1) for r in plan)
    assert mixing.mix_documents(docs.limit(0)).count() == 0




def test_mix_with_one_very_long_document(spark):
    """Short documents close the gap that a long one leaves, wherever it is drawn."""
    rows = [(i, "long", "w " * 100) for i in range(1000)] + [(1000, "long", "w " * 100_000)]
    rows += [(2000 + i, "other", "w " * 1000) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for seed, weight in ((1, 1.0), (2, 1.0), (3, 1.0), (4, 0.3), (5, 2.9)):
        weights = spark.createDataFrame([("long", weight), ("other", 4 - weight)], "source string, weight double")
        taken, target = defaultdict(int), {}
        for r in mixing.plan_mix(docs, weights, seed=seed).collect():
            taken[r.source] += r.size * r.repeats
            target[r.source] = r.target
        assert all(0 <= target[s] - taken[s] <= {"long": 100, "other": 1000}[s] for s in target), (seed, taken, target)
