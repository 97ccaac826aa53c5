import random

import corpus_pipeline


def test_documents_stay_when_no_language_is_given(spark, small_dir):
    rows = [(1, "Plain words", None), (2, "Ünder", None), (3, "12 - 34 !", None), (4, "", None), (5, None, None), (6, "\n1 語", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, small_dir)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 6]


def test_all_stages(spark, small_dir):
    """Made-up texts: two languages, copies, a secret, no text and no language given."""
    rnd = random.Random(8)
    words = {"en": "the of and with thing other from that".split(), "de": "der die und nicht über schön mit auch".split()}
    texts = {lang: [" ".join(rnd.choices(own, k=60)) for _ in range(40)] for lang, own in words.items()}
    rows = [(i, text, lang, "web") for i, (lang, text) in enumerate((lang, t) for lang in texts for t in texts[lang])]
    rows += [(100, rows[0][1], "en", "web"), (101, None, "en", "web"), (102, "", None, None), (103, rows[45][1] + " schön über alles", None, "web"),
             (104, " ".join(rnd.choices(words["de"], k=50)) + " token=abcdefghijkl0123456789", None, "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
        kept[name] = docs.collect()
    assert {r.doc_id for r in kept["language"]} == set(range(80)) | {100, 103, 104}
    assert {r.doc_id: r.lang for r in kept["language"]}[104] == "de"
    assert {r.doc_id for r in kept["near copies"]} == set(range(80)) | {104}
    assert [r.text[-8:] for r in kept["secrets"] if r.doc_id == 104] == ["[assign]"]
    tokens = corpus_pipeline.encode_tokens(spark, docs, small_dir)
    assert tokens.columns == ["doc_id", "source", "token_ids"] and tokens.count() == len(kept["mixture"]) > 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, spark.createDataFrame([], docs.schema), small_dir).count() == 0
