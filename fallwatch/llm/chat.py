"""Conversations as training text, with the parts to learn from marked.

A template says how a turn opens and closes, whose texts count towards the loss and
who may speak after whom.  Texts may hold the template's own control strings: a backslash
after the first character keeps such a string from acting as one, and one more is
added where backslashes already stand there, so every text can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallwatch.llm import tables

BEGIN = ""  # the state before a conversation's first turn

FORMATTED = "conv_id long, turn long, in_order boolean, segments array<struct<text:string,loss:boolean>>"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, in_order boolean")


@dataclass(frozen=True)
class Template:
    """``opening``, role, line feed, text, ``closing``; all texts of ``trained`` roles count.

    ``after`` maps each state, the last speaker, to those who may speak next.  Control
    strings have two characters or more and no backslash.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"
    trained: frozenset[str] = frozenset({"assistant"})
    after: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        BEGIN: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def _controls(self, backslash: str) -> str:
        return "|".join(rf"(?<={re.escape(c[0])}){backslash}(?=\\*{re.escape(c[1:])})" for c in (self.opening, self.closing))

    def escape(self, text: str) -> str:
        return re.sub(self._controls(""), r"\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(self._controls(r"\\"), "", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn as text segments, each with whether it counts towards the loss."""
        name = role.replace("\\", "\\\\").replace("\n", "\\n")
        return [(f"{self.opening}{self.escape(name)}\n", False), (self.escape(text), role in self.trained), (self.closing, False)]

    def read(self, pieces: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Role and text of every turn in a formatted conversation that comes in pieces."""
        held: list[str] = []
        for piece in pieces:
            held.append(piece)
            if self.closing not in piece:
                continue
            *turns, rest = "".join(held).split(self.closing)
            held = [rest]
            for turn in turns:
                name, text = turn.removeprefix(self.opening).split("\n", 1)
                name = re.sub(r"\\(.)", lambda m: m[1].replace("n", "\n"), self.unescape(name))
                yield name, self.unescape(text)


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """The segments of each turn of ``conv_id, turn, role, text``, each conversation's in order.

    ``in_order`` tells whether the speaker may follow the one before.  Turns out of order
    are formatted like all others; an unknown speaker leaves the state as it was.  Turns without a
    number come first, and those with the same number go by role, then text.  Null
    roles and texts are empty.  Null ids form one conversation.
    """
    def formatted(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            state = BEGIN
            for _, turn, role, text in own:
                segments = [{"text": t, "loss": loss} for t, loss in template.segments(role, text)]
                yield conv_id, turn, role in template.after[state], segments
                state = role if role in template.after else state

    empty = F.lit("")
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return tables.stream_rows(ordered, formatted, FORMATTED)


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Digests of what each formatted conversation holds, from its segments alone.

    Takes the rows of ``format_turns`` as they come.  ``turns_sha256`` covers role, line feed, text,
    line feed of each turn; ``loss_chars`` and ``loss_sha256`` cover the texts under the
    loss mask.
    """
    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            turns, learned = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            sound = True

            def pieces() -> Iterator[str]:
                nonlocal loss_chars, chars, sound
                for _, _, in_order, segments in own:
                    sound &= in_order
                    for segment in segments:
                        chars += len(segment["text"])
                        if segment["loss"]:
                            text = template.unescape(segment["text"])
                            loss_chars += len(text)
                            learned.update(text.encode("utf-8", "surrogatepass"))
                        yield segment["text"]

            for role, text in template.read(pieces()):
                n_turns += 1
                turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars, sound

    return tables.stream_rows(formatted, digests, DIGESTS)
