import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fallwatch.llm import bpe, token_files

ODD = [None, "", " \n\t ", "Hello WORLD's 123 don't", "<|endoftext|>x<|startoftext|> a<|endoftext|>", "ΑΣ Σ İ ǅ ß",
       "é á̧", "\x1c a\x85b​", "abcabcbcbca" * 90, "日本語😀😀 ½ ² ٣", "x" * 5000, "a b", "word " * 3000]


@pytest.fixture(scope="module")
def texts():
    """Odd texts and random strings made up for the test."""
    rnd = random.Random(1)
    return ODD + ["".join(rnd.choice("inthaeo 'sT1é́ßΣ!\n") for _ in range(rnd.randrange(600))) for _ in range(200)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.tokenizer_path())


def test_merges_equal_the_tokenizers_library(texts, library):
    own = bpe.load(bpe.tokenizer_path())
    for text, ids in zip(texts, own.encode(texts)):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize("extra", [[], ["a\x00b \x00"]])
def test_pieces_encoded_together_equal_whole_texts(texts, library, extra):
    token_files._encoder.cache_clear()
    texts = texts + extra
    found = token_files._encoder(bpe.tokenizer_path())(texts)
    assert [x.tolist() for x in found] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_columns_of_ids(spark, texts, library):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "n int, text string, token_ids string")
    path = bpe.tokenizer_path()
    rows = bpe.decode_ids(bpe.encode_texts(docs, path), path).orderBy("n").collect()
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r.token_ids for r in rows] == ids
    assert [r.decoded for r in rows] == [library.decode(i, skip_special_tokens=False) for i in ids]
    assert bpe.encode_texts(docs.limit(0), path).columns == ["n", "token_ids"]


@pytest.mark.parametrize("top", [1, 256, 50_000, 2**32])
@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_packed_ids(n, top):
    ids = np.random.default_rng(n).integers(0, top, n)
    packed = token_files.pack(ids)
    assert token_files.unpack(packed).tolist() == ids.tolist()
    for i in {0, n // 2, n - 1} if n else ():
        assert token_files.token_at(packed, i) == ids[i]
    with pytest.raises(IndexError):
        token_files.token_at(packed, n)


def test_token_files_keep_order_and_starts(spark, texts, library, tmp_path):
    docs = spark.createDataFrame([(7 * i - 50, t) for i, t in enumerate(texts)] + [(None, "a")], "doc_id long, text string")
    token_files.write_token_files(docs.orderBy(F.rand(1)), str(tmp_path / "ids"), bpe.tokenizer_path())
    rows = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("position").collect()
    assert [r.doc_id for r in rows] == [None] + [7 * i - 50 for i in range(len(texts))]
    start = 0
    for row, text in zip(rows, ["a", *texts]):
        ids = library.encode(text or "", add_special_tokens=False).ids + [token_files.END_OF_DOCUMENT]
        assert (row.start, row.n_tokens, token_files.unpack(row.tokens).tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_pieces_encoded_together_equal_the_library():
    path = bpe.tokenizer_path()
    library = Tokenizer.from_file(path)
    texts = ["Straße!! ÀÉ, don't a,b x.&; İst ª, ß", "a\x00b \x00 word, word", ", . é́ é, <|endoftext|>. Ab", "", None]
    got = token_files._encoder(path)(texts)
    assert [x.tolist() for x in got] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_long_words_in_a_regular_pattern_are_told_apart(library):
    """Words whose letters alternate by the parity of their place's bits, which sums of powers confuse."""
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    texts = [word, word.translate({97: "b", 98: "a"})]
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert expected[0] != expected[1]
    assert [x.tolist() for x in bpe.load(bpe.tokenizer_path()).encode(texts)] == expected
    assert [x.tolist() for x in token_files._encoder(bpe.tokenizer_path())(texts)] == expected
