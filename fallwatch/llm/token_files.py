"""Token ids in binary files from which any single token can be read.

The ids of a document are stored as directly addressable codes: each id is cut
into 8-bit chunks, lowest first, and the chunks of one level lie together.  A
bitmap beside each level says which ids continue on the next, and a directory
holds the number of set bits before every 512th bit, so the place of an id on the
next level is one addition and one count over at most 512 bits.  Nothing before
the id has to be decoded.

The files are Parquet with one row for each document, in ascending order of ids,
written by Spark to any file system; ``position`` grows along all files.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fallwatch.llm import tables
from fallwatch.llm.bpe import tokenizer_path
from fallwatch.llm.vocabulary import Encoded, PieceEncoder, gather
from fallwatch.session import scratch_path

END_OF_DOCUMENT = 2
_DIRECTORY_BITS = 512
_MARK = "\x00"  # stands between pieces that are encoded together
_WORD_END = "</w>"
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+([,.;:!?&]*)")  # one word, or a word and a run of signs


def pack(ids: np.ndarray) -> bytes:
    """The levels of a sequence of ids below 2**32.

    Each level is: number of ids on it (4 bytes), one byte for each, the bitmap of
    those that continue, and the directory (4 bytes for every 512 bits).  The last
    level is the one where no id continues.
    """
    out, rest = [], np.asarray(ids, dtype=np.uint32)
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), _DIRECTORY_BITS), dtype=np.uint32) if len(more) else more
        directory = np.cumsum(blocks, dtype=np.uint32) - blocks
        out += [np.uint32(len(rest)).tobytes(), (rest & 255).astype(np.uint8).tobytes(), bits.tobytes(),
                directory.astype("<u4").tobytes()]
        if not more.any():
            return b"".join(out)
        rest = rest[more] >> 8


def _levels(packed: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks, bitmap and directory of each level, as views of the packed bytes."""
    at = 0
    while at < len(packed):
        n = int(np.frombuffer(packed, "<u4", 1, at)[0])
        bits, blocks = -(-n // 8), -(-n // _DIRECTORY_BITS)
        yield (np.frombuffer(packed, np.uint8, n, at + 4), np.frombuffer(packed, np.uint8, bits, at + 4 + n),
               np.frombuffer(packed, "<u4", blocks, at + 4 + n + bits))
        at += 4 + n + bits + 4 * blocks


def unpack(packed: bytes) -> np.ndarray:
    """All ids."""
    out, open_ = None, None
    for level, (chunk, bitmap, _) in enumerate(_levels(packed)):
        if out is None:
            out, open_ = chunk.astype(np.uint32), np.arange(len(chunk))
        else:
            out[open_] |= chunk.astype(np.uint32) << np.uint32(8 * level)
        open_ = open_[np.unpackbits(bitmap, count=len(chunk), bitorder="little").astype(bool)]
    return out


def token_at(packed: bytes, position: int) -> int:
    """The id at one position, read without decoding any other."""
    value = 0
    for level, (chunk, bitmap, directory) in enumerate(_levels(packed)):
        if not 0 <= position < len(chunk):
            raise IndexError(position)
        value |= int(chunk[position]) << (8 * level)
        if not bitmap[position >> 3] >> (position & 7) & 1:
            break
        block = position // _DIRECTORY_BITS
        before = np.unpackbits(bitmap[block * _DIRECTORY_BITS // 8:position // 8 + 1], bitorder="little")
        position = int(directory[block]) + int(before[:position % _DIRECTORY_BITS].sum())
    return value


@lru_cache(1)
def _encoder(path: str) -> PieceEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    mark, = tokenizer.encode(_MARK, add_special_tokens=False).ids
    ends_word = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith(_WORD_END)]] = True

    def ids_of(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.int64) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_plain(pieces: list[str], words: np.ndarray) -> Encoded:
        """Pieces of which the number of words is known: each word has one token that ends it."""
        ids, = ids_of([" ".join(pieces)])
        return ids, np.diff(np.flatnonzero(ends_word[ids])[np.cumsum(words) - 1], prepend=-1)

    def encode_other(pieces: list[str]) -> Encoded:
        ids, = ids_of([f" {_MARK} ".join(pieces)])
        marks = np.flatnonzero(ids == mark)
        if len(marks) == len(pieces) - 1:
            return ids[ids != mark], np.diff(marks, prepend=-1, append=len(ids)) - 1
        # a piece holds the mark itself
        found = ids_of(pieces)
        return np.concatenate(found), np.array(list(map(len, found)))

    def encode(pieces: list[str]) -> Encoded:
        # one long text costs the library half as much as many short ones
        words = np.array([1 + bool(m[1]) if m else 0 for m in map(_PLAIN.fullmatch, pieces)])
        plain, other = np.flatnonzero(words), np.flatnonzero(words == 0)
        parts = [encode_plain([pieces[i] for i in plain], words[plain])] if len(plain) else []
        parts += [encode_other([pieces[i] for i in other])] if len(other) else []
        ids, lengths = map(np.concatenate, zip(*parts))
        return gather((ids, lengths), np.argsort(np.concatenate([plain, other])))

    return PieceEncoder(encode)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int = END_OF_DOCUMENT) -> None:
    """Encode ``doc_id, text`` and write ``doc_id, position, n_tokens, tokens`` to a new folder.

    ``end`` follows each document's ids.  A null text has only that one.  Documents
    lie in ascending order of ids, null ids first; those that share an id stay
    separate rows, in any order.  The texts are dealt out by ranges of ids, so a
    task holds one batch at a time, however many documents there are.
    """
    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder(tokenizer)
        for batch in batches:
            ids = [np.append(x, end) for x in encode(batch["text"].tolist())]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_tokens": list(map(len, ids)),
                                "tokens": list(map(pack, ids))})

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(encoded, "doc_id long, n_tokens long, tokens binary")
     .withColumn("position", F.monotonically_increasing_id()).write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the files with ``start``, the number of ids in all documents before.

    Sums run inside each written slice; only one row per slice is summed across them.
    """
    files = spark.read.parquet(folder).withColumn("slice", F.shiftright("position", 33))
    inside = Window.partitionBy("slice").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (files.groupBy("slice").agg(F.sum("n_tokens").alias("n"))
              .select("slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("slice_start")))
    starts = files.select("slice", "position", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("inside"))
    starts = starts.join(slices, "slice").select("position", (F.col("slice_start") + F.col("inside")).alias("start"))
    return files.drop("slice").join(starts, "position")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ids of all documents and reads them back: start, length and CRC-32 of each.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    folder = scratch_path(spark, "token-files")
    write_token_files(tables.documents(spark, data_dir), folder, tokenizer_path())

    def checked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [unpack(x) for x in batch.pop("tokens")]
            yield batch.assign(n_tokens=list(map(len, ids)), ids_crc32=[zlib.crc32(x.astype("<u4").tobytes()) for x in ids])

    digests = spark.read.parquet(folder).select("position", "doc_id", "tokens").mapInPandas(
        checked, "position long, doc_id long, n_tokens long, ids_crc32 long")
    starts = read_token_files(spark, folder).select("position", "start")
    return digests.join(starts, "position").select("doc_id", "start", "n_tokens", "ids_crc32")
