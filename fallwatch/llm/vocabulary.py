"""Token ids of whole texts from the ids of their distinct pieces.

A tokenizer that never joins characters across white space gives a text the ids
of its space-separated pieces in a row.  Pieces repeat, so each one is encoded
once and kept, and texts become lookups in flat arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from fallwatch.llm.flat import characters, chunks, hash_words, word_spans

Encoded = tuple[np.ndarray, np.ndarray]  # ids of several strings in a row, and how many each has


def gather(encoded: Encoded, rows: np.ndarray) -> Encoded:
    """The ids of the strings at ``rows``, which may repeat, in that order."""
    ids, lengths = encoded
    starts = np.cumsum(lengths) - lengths
    lengths, starts = lengths[rows], starts[rows]
    after = np.cumsum(lengths)
    total = int(after[-1]) if len(after) else 0
    return ids[np.repeat(starts - after + lengths, lengths) + np.arange(total)], lengths


class PieceEncoder:
    """Encodes batches of texts through a memory of encoded pieces.

    ``encode`` gets distinct pieces and returns their ids in a row and the number
    of ids of each.  Pieces are told apart by a 64-bit hash.  The memory starts
    afresh when it holds more than ``max_pieces``.
    """

    def __init__(self, encode: Callable[[list[str]], Encoded], max_pieces: int = 400_000):
        self._encode, self._max = encode, max_pieces
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._rows = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self._known: Encoded = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def _place(self, hashes: np.ndarray) -> np.ndarray:
        return np.minimum(np.searchsorted(self._hashes, hashes), max(len(self._hashes) - 1, 0))

    def __call__(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        out: list[np.ndarray] = []
        for held in chunks(texts):
            codes, bounds = characters(held)
            starts, lengths, first = word_spans(codes, bounds)
            hashes, sample, piece = np.unique(hash_words(codes, starts, lengths), return_index=True, return_inverse=True)
            if len(self._hashes) > self._max:
                self._forget()
            new = self._hashes[self._place(hashes)] != hashes if len(self._hashes) else np.ones(len(hashes), dtype=bool)
            if new.any():
                text, at = "".join(held), sample[new]
                encoded = self._encode([text[a:a + n] for a, n in zip(starts[at].tolist(), lengths[at].tolist())])
                place = np.searchsorted(self._hashes, hashes[new])
                self._rows = np.insert(self._rows, place, len(self._rows) + np.arange(len(at)))
                self._hashes = np.insert(self._hashes, place, hashes[new])
                self._known = tuple(map(np.concatenate, zip(self._known, encoded)))
            ids, counts = gather(self._known, self._rows[self._place(hashes)][piece])
            after = np.append(0, np.cumsum(counts))
            out += np.split(ids, after[first[1:]])[:-1]
        return out
