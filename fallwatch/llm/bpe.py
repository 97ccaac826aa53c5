"""Byte-pair encoding and decoding with the merges of a tokenizer file.

The merges run in numpy for many words at a time: the symbols of all words lie in
one flat array, and in every round each word joins its lowest-ranked pair, the
leftmost of equals.  A pair's rank is found by binary search over the sorted
pair keys of the merge list.  Spark spreads the documents; a task holds one batch
of texts and a bounded memory of encoded pieces.

Supported are tokenizer files of this form: NFC, white space and lower-case
normalisation, words split by a pattern, byte-level symbols, a marker at a word's
end, special tokens taken as such wherever they stand in a text, and no decoder,
so decoding joins the token strings with spaces.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from fallwatch.llm import tables
from fallwatch.llm.vocabulary import Encoded, PieceEncoder, gather

TOKENIZER_FILE = "word_bpe_49k.json"
LONG_WORD = 256  # symbols; longer words are merged one by one with a heap
ROWS_AT_ONCE = 500
_NO_RANK = np.iinfo(np.int64).max


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the tokenizer file in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def _normalised(text: str) -> str:
    """NFC and lower case, letter by letter (a final sigma is no special case)."""
    return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class BytePairEncoding:
    """The vocabulary and merges of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order
        self._merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        symbols = _byte_symbols()
        self._inner = np.array([vocab[s] for s in symbols], dtype=np.int64)
        self._last = np.array([vocab[s + end] for s in symbols], dtype=np.int64)
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if "pattern" in p)
        self._words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self._special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.encode = PieceEncoder(self._encode_pieces)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols in the merge list."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], _NO_RANK)

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges for one long word, in time n log n."""
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = self._rank(np.array(symbols[:-1]), np.array(symbols[1:])).tolist()
        heap = [(r, i, symbols[i], symbols[i + 1]) for i, r in enumerate(ranks) if r != _NO_RANK]
        heapq.heapify(heap)
        rank_of = lru_cache(1 << 16)(lambda a, b: int(self._rank(np.array([a]), np.array([b]))[0]))
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue
            symbols[i], symbols[j] = int(self._merged[rank]), -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for x in (before[i], i):
                if x >= 0 and after[x] < n and (r := rank_of(symbols[x], symbols[after[x]])) != _NO_RANK:
                    heapq.heappush(heap, (r, x, symbols[x], symbols[after[x]]))
        return [s for s in symbols if s >= 0]

    def _encode_words(self, words: Sequence[str]) -> Encoded:
        """Ids of normalised words, none of them empty."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        symbols = self._inner[data]
        ends = np.cumsum(lengths)
        symbols[ends - 1] = self._last[data[ends - 1]]
        word = np.repeat(np.arange(len(words)), lengths)
        done = [(word[:0], symbols[:0])]
        long = lengths > LONG_WORD
        for i in np.flatnonzero(long):
            merged = self._merge_long(symbols[ends[i] - lengths[i]:ends[i]].tolist())
            done.append((np.full(len(merged), i), np.array(merged)))
        symbols, word = symbols[~long[word]], word[~long[word]]
        # rank of the pair that each symbol forms with the next one of its word
        rank = np.full(len(symbols), _NO_RANK)
        pairs = np.flatnonzero(word[1:] == word[:-1])
        rank[pairs] = self._rank(symbols[pairs], symbols[pairs + 1])
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            size = np.diff(first, append=len(word))
            lowest = np.repeat(np.minimum.reduceat(rank, first), size)
            ended = lowest == _NO_RANK
            done.append((word[ended], symbols[ended]))
            # the leftmost lowest pair of every other word
            hit = np.flatnonzero((rank == lowest) & ~ended)
            hit = hit[np.diff(word[hit], prepend=-1) != 0]
            symbols[hit] = self._merged[rank[hit]]
            stay = ~ended
            stay[hit + 1] = False
            at = (np.cumsum(stay) - 1)[hit]
            symbols, word, rank = symbols[stay], word[stay], rank[stay]
            # only pairs that touch a new symbol have a new rank
            for i in (at, at[at > 0] - 1):
                after = np.minimum(i + 1, len(word) - 1)
                joined = (after > i) & (word[after] == word[i])
                rank[i] = np.where(joined, self._rank(symbols[i], symbols[after]), _NO_RANK)
        word, symbols = map(np.concatenate, zip(*done))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def _split(self, piece: str) -> Iterator[str]:
        """Words of a piece of text that may hold special tokens; these stay as they are."""
        at = 0
        for m in self._special.finditer(piece):
            yield from self._words.findall(_normalised(piece[at:m.start()]))
            yield m[0]
            at = m.end()
        yield from self._words.findall(_normalised(piece[at:]))

    def _encode_pieces(self, pieces: list[str]) -> Encoded:
        joined = " ".join(pieces)
        if self._special.search(joined):
            parts = [list(self._split(p)) for p in pieces]
        else:
            find = self._words.findall
            parts = [[p] if p.isalpha() else find(p) for p in _normalised(joined).split(" ")]
        flat = list(chain.from_iterable(parts))
        # no word that the pattern finds mixes letters and signs, so none equals a special token
        special = [w for w in dict.fromkeys(self._special.findall(joined))]
        words = list({*flat}.difference(special))
        ids, lengths = self._encode_words(words)
        ids = np.concatenate([ids, np.array([self.special[w] for w in special], dtype=np.int64)])
        lengths = np.concatenate([lengths, np.ones(len(special), dtype=np.int64)])
        row = {w: i for i, w in enumerate(words + special)}
        rows = np.fromiter(map(row.__getitem__, flat), np.int64, len(flat))
        ids, lengths = gather((ids, lengths), rows)
        per_piece = np.zeros(len(pieces), dtype=np.int64)
        np.add.at(per_piece, np.repeat(np.arange(len(pieces)), [len(p) for p in parts]), lengths)
        return ids, per_piece

    def decode(self, ids: np.ndarray) -> str:
        """The token strings joined with spaces."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(1)
def load(path: str) -> BytePairEncoding:
    """The tokenizer of a file, read once in each process."""
    return BytePairEncoding(path)


def encode_texts(df: DataFrame, path: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Replaces a text column by its token ids, ``array<int>`` (null text: no tokens).

    ``out`` becomes the last column, in place of another one of that name.  Results
    leave a task in small batches, so its memory does not grow with the table.
    """
    kept = [c for c in df.columns if c not in (text, out)]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load(path).encode
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids = encode(part.column(len(kept)).to_pylist())
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], names=[*kept, out])

    rows = df.select(*kept, text)
    return rows.mapInArrow(encoded, StructType([*rows.schema.fields[:-1], StructField(out, ArrayType(IntegerType()))]))


def decode_ids(df: DataFrame, path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Adds the text that a column of token ids decodes to (null: empty)."""
    @F.pandas_udf("string")
    def decoded(column: pd.Series) -> pd.Series:
        return pd.Series([load(path).decode(np.asarray(x)) if x is not None else "" for x in column])

    return df.withColumn(out, decoded(F.col(ids)))


def round_trip_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document: token count and digests of ids and decoded text.

    Ids are hashed as little-endian unsigned 32-bit integers, decoded text as UTF-8.
    """
    path = tokenizer_path()

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(path)
        for batch in batches:
            ids = bpe.encode(batch["text"].tolist())
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_tokens": [len(x) for x in ids],
                "ids_sha256": [sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids],
                "decoded_sha256": [sha256(bpe.decode(x).encode("utf-8", "surrogatepass")).hexdigest() for x in ids]})

    return tables.documents(spark, data_dir).select("doc_id", "text").mapInPandas(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
