"""Batches of texts as flat numpy arrays: characters, words, word hashes.

Operators that look at every character or word of a batch work on one array
for the whole batch instead of looping over texts.  A word is a maximal run of
characters other than space, tab, line feed, vertical tab, form feed and
carriage return.  Hashes are 64-bit and equal for equal words on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def chunks(texts: Sequence[str | None], max_chars: int = 1 << 19, max_texts: int = 1 << 16) -> Iterator[list[str]]:
    """Consecutive slices of ``texts`` of about ``max_chars`` characters.  Nulls become
    empty; one longer text stands alone."""
    held: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if held and (size + len(text) > max_chars or len(held) == max_texts):
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def characters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in a row, and where each text begins (one more entry
    than texts)."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    bounds = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    return codes, bounds


def is_space(codes: np.ndarray) -> np.ndarray:
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


def lower_ascii(codes: np.ndarray) -> np.ndarray:
    """A to Z in lower case, everything else as it is."""
    return codes + (((codes >= 65) & (codes <= 90)) * np.uint32(32))


def word_spans(codes: np.ndarray, bounds: np.ndarray,
               outside: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First position and length of every word, and the index of the first word of
    each text (one more entry than texts).  ``outside`` marks the characters between
    words, white space if it is not given."""
    inside = np.empty(len(codes) + 1, dtype=bool)
    inside[:-1] = ~(is_space(codes) if outside is None else outside)
    inside[-1] = False
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    begins = bounds[:-1][bounds[:-1] < len(codes)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    # a word ends before the next space, the next word's text or the end
    spaces = np.flatnonzero(~inside)
    ends = spaces[np.searchsorted(spaces, starts)] if len(starts) else starts
    if len(starts):
        ends = np.minimum(ends, bounds[np.searchsorted(bounds, starts, side="right")])
    return starts, ends - starts, np.searchsorted(starts, bounds)


def hash_words(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's characters.

    Every letter is scattered together with its place before the sum, so words whose
    letters differ in a regular pattern don't cancel out.
    """
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    places = mix(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64) * _MULTIPLIER)
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(offsets, lengths)
    letters = codes[place + np.repeat(starts, lengths)].astype(np.uint64)
    letters *= _MIX_1
    letters ^= places[place]
    letters ^= letters >> np.uint64(32)
    letters *= _MIX_2
    letters ^= letters >> np.uint64(29)
    return mix(np.add.reduceat(letters, offsets))
