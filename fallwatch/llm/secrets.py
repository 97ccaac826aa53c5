"""Secrets in texts: known forms, and random strings by token efficiency.

Three patterns find assignments to secret-like names, access key ids and long hex
strings.  Beyond these, a tokenizer's vocabulary tells writing from random
strings: words and names are made of frequent parts and take few tokens, random
strings take a token for every one or two characters.  Where words are joined to
other strings by separators, the parts are looked at one by one.  Digests of the usual
lengths, UUIDs and strings without both letters and digits are no candidates.
Positions count code points, the end is exclusive.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.llm import tables

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Parts of a candidate: between separators of one kind, and between any.
PARTS = [re.compile(f"[^{separators}]{{16,}}") for separators in ("/", "=", "+", "_", "-", "/=+_-")]
MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")
#: Hex digests of 128, 160, 224, 256, 384 and 512 bits, and UUIDs.
KNOWN = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                   r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})")
MAX_CHARS_PER_TOKEN = 2.0

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How that vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Span = tuple[int, int, str]


def ranks_path(folder: str | None = None) -> str:
    """Path of the vocabulary in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


@lru_cache(1)
def _vocabulary(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _is_random(text: str, vocabulary: tiktoken.Encoding, max_ratio: float) -> bool:
    return bool(MIXED.match(text)) and not KNOWN.fullmatch(text) \
        and len(text) < max_ratio * len(vocabulary.encode_ordinary(text))


def _random_parts(text: str, vocabulary: tiktoken.Encoding, max_ratio: float,
                  taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Random strings in a candidate: all of it, or else its longest random parts, clear of the ``taken`` places."""
    if not MIXED.match(text) or KNOWN.fullmatch(text):
        return []
    spans = {(0, len(text))} | {m.span() for part in PARTS for m in part.finditer(text)}
    found: list[tuple[int, int]] = []
    for a, b in sorted(spans, key=lambda s: (s[0] - s[1], s)):
        if not any(c < b and a < d for c, d in taken + found) and _is_random(text[a:b], vocabulary, max_ratio):
            found.append((a, b))
    return found


def find_spans(text: str, vocabulary: tiktoken.Encoding, max_ratio: float = MAX_CHARS_PER_TOKEN) -> list[Span]:
    """``(start, end, kind)`` of every secret, by start and then in the order of ``KINDS``.

    A random string counts only where no pattern has found a secret.
    """
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12] \
        if ":" in text or "=" in text else []
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    ahead, near = deque(sorted(found)), []
    for m in CANDIDATE.finditer(text):
        at = m.start()
        while ahead and ahead[0][0] < m.end():
            near.append(ahead.popleft())
        near = [span for span in near if at < span[1]]
        taken = [(a - at, b - at) for a, b, _ in near]
        found += [(at + a, at + b, 3) for a, b in _random_parts(m[0], vocabulary, max_ratio, taken)]
    return [(a, b, KINDS[kind]) for a, b, kind in sorted(found, key=lambda s: (s[0], s[2]))]


def secret_spans(df: DataFrame, ranks: str, text: str = "text", out: str = "secrets",
                 max_ratio: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """Adds the secrets of a text column as ``array<struct<start, end, kind>>``.

    Null and empty texts have none.  ``out`` replaces a column of that name.
    """
    @F.pandas_udf("array<struct<start:int, end:int, kind:string>>")
    def spans(texts: pd.Series) -> pd.Series:
        vocabulary = _vocabulary(ranks)
        return pd.Series([[{"start": a, "end": b, "kind": kind} for a, b, kind in
                           (find_spans(t, vocabulary, max_ratio) if t else [])] for t in texts], dtype=object)

    return df.withColumn(out, spans(F.col(text)))


def redact_secrets(df: DataFrame, ranks: str, text: str = "text", max_ratio: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """Replaces every secret in a text column by ``[kind]``; overlapping ones by the first one's."""
    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        vocabulary = _vocabulary(ranks)

        def clean(t: str | None) -> str | None:
            parts, at = [], 0
            for a, b, kind in find_spans(t, vocabulary, max_ratio) if t else ():
                if a >= at:
                    parts += [t[at:a], f"[{kind}]"]
                at = max(at, b)
            return "".join([*parts, t[at:]]) if parts else t

        return pd.Series([clean(t) for t in texts], dtype=object)

    return df.withColumn(text, redacted(F.col(text)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: a count for each pattern, and all spans as text.

    ``spans`` lists ``kind:start:end``; ``base_sha256`` is the digest of the same
    list without random strings.
    """
    ranks = ranks_path()

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(ranks)
        for batch in batches:
            found = [find_spans(t, vocabulary) if t else [] for t in batch["text"]]
            named = [[f"{kind}:{a}:{b}" for a, b, kind in spans] for spans in found]
            base = [",".join(n for n in names if not n.startswith(KINDS[3])) for names in named]
            counts = {f"n_{k}": [sum(s[2] == k for s in spans) for spans in found] for k in KINDS}
            yield pd.DataFrame({"doc_id": batch["doc_id"], **counts, "spans": [",".join(n) for n in named],
                                "base_sha256": [sha256(b.encode()).hexdigest() for b in base]})

    return tables.documents(spark, data_dir).select("doc_id", "text").mapInPandas(
        scanned, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long")
