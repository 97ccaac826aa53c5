"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then user and
assistant in turns, an assistant last.  Turns that are blank or said before must
go.  The edits and what they cost:

* D, delete: 4
* I, insert an empty turn of the user or the assistant: 3
* K, keep: 0, or 3 if the text breaks off without a full stop
* R, give the turn to the user or the assistant: 3 more than keeping it

Every repair is a path through a lattice with one layer per turn and, in each layer,
one node for each kind of turn that the repaired conversation may have ended on.  An
auction finds the shortest paths: a node's price rises until its cheapest arc pays for it,
while a path from the node extends over arcs that pay and contracts where none does.
Layers are settled from the last to the first, so a path stops at the next settled
node.  The final prices are the costs still to come, arcs that exactly pay for
their node lead on along cheapest repairs, and following the first of them in the
order D, I, K, R gives the first of all cheapest repairs.  Only price differences
matter to a layer and few combinations exist, so each is auctioned once and kept.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fallwatch.llm import tables

COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATED_COST = 3
START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ended on so far
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
END = ("end", None)  # stands behind the last turn
MUST_GO = ("blank", "duplicate")
SOUND_PAIRS = ("su", "ua", "au")

REPAIRED = "conv_id long, turn long, old_role string, fault string, edit string, role string, text string"
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")

Turn = tuple[str, str | None]  # first letter of the role, fault


def _given(node: int) -> int:
    """Where an inserted or reassigned turn leads: the assistant answers the user."""
    return ASSISTANT if node == USER else USER


def _kept(node: int, initial: str) -> int | None:
    """Where a turn leads that keeps its role, or None if it is out of place."""
    if initial == "s":
        return SYSTEM if node == START else None
    return _given(node) if initial == {USER: "u", ASSISTANT: "a"}[_given(node)] else None


def _arcs(turn: Turn, node: int) -> list[tuple[str, int, int, bool]]:
    """Edit, cost, next node and whether it lies in the next layer, by edit."""
    insert = ("I", COSTS["I"], _given(node), False)
    if turn == END:
        return [("", 0, node, True), insert] if node in (START, ASSISTANT) else [insert]
    initial, fault = turn
    arcs = [("D", COSTS["D"], node, True), insert]
    if fault not in MUST_GO:
        extra = TRUNCATED_COST if fault == "truncated" else 0
        if _kept(node, initial) is not None:
            arcs.append(("K", extra, _kept(node, initial), True))
        arcs.append(("R", COSTS["R"] + extra, _given(node), True))
    return arcs


@cache
def _layer(turn: Turn, ahead: tuple[int, ...]) -> tuple[tuple[str, ...], tuple[int, ...]]:
    """The edit to follow from each node of a turn, and the nodes' prices above the lowest.

    ``ahead`` has the settled prices of the next layer.
    """
    prices, settled = [min(ahead)] * 4, set()

    def offers(node: int) -> list[tuple[int, str, int, bool]]:
        return [(cost + (ahead if onward else prices)[to], edit, to, onward) for edit, cost, to, onward in _arcs(turn, node)]

    for origin in range(4):
        path = [origin]
        while path[-1] not in settled:
            node = path[-1]
            best, _, to, onward = min(offers(node))
            if prices[node] < best:
                prices[node] = best
                if len(path) > 1:
                    path.pop()
            elif onward:
                break
            else:
                path.append(to)
        settled.update(path)
    edits = tuple(next(edit for paid, edit, _, _ in offers(node) if paid == prices[node]) for node in range(4))
    return edits, tuple(p - min(prices) for p in prices)


def cheapest_edits(turns: Sequence[Turn]) -> Iterator[tuple[str, int]]:
    """The edits of the first cheapest repair in order, each with the node it leads to."""
    layers, ahead = [], (0, 0, 0, 0)
    for turn in (END, *reversed(turns)):
        edits, ahead = _layer(turn, ahead)
        layers.append(edits)
    node = START
    for turn in (*turns, END):
        edits = layers.pop()
        while edits[node] == "I":
            node = _given(node)
            yield "I", node
        if turn != END:
            edit = edits[node]
            node = {"D": node, "K": _kept(node, turn[0]), "R": _given(node)}[edit]
            yield edit, node


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's turns twice in a row: first without their texts, to plan
    the repair on, then with them.

    No task holds the texts of a conversation, however long it is.  Turns with the
    same number follow each other by role, then text.
    """
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    keys = {"begins": F.substring("text", 1, 32), "digest": F.unhex(F.sha2("text", 256))}
    first = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    outline = (turns.withColumns(keys).withColumn("last", last).drop("text")
               .withColumn("again", F.row_number().over(first) > 1)
               .withColumn("fault", F.when(F.col("last") == "", "blank").when(F.col("again"), "duplicate")
                           .when(~F.col("last").isin(".", "!", "?"), "truncated")))
    both = outline.select("conv_id", "turn", "role", "begins", "digest", "again", "fault", F.lit(None).cast("string").alias("text"))
    both = both.unionByName(turns, allowMissingColumns=True).repartition("conv_id")
    return (both.withColumns({name: F.coalesce(name, key) for name, key in keys.items()})
            .sortWithinPartitions("conv_id", F.col("text").isNotNull(), "turn", "role", "begins", "digest", "again")
            .select("conv_id", "turn", "role", "fault", "text"))


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, own in groupby(rows, itemgetter(0)):
        outline, edits = [], None
        for _, turn, role, fault, text in own:
            if text is None:
                outline.append((role[:1], fault))
                continue
            if edits is None:
                edits, faults = cheapest_edits(outline), (fault for _, fault in outline)
            for edit, node in edits:
                if edit != "I":
                    break
                yield conv_id, None, None, None, edit, ROLE_NAMES[node], ""
            new_role = {"D": None, "K": role, "R": ROLE_NAMES.get(node)}[edit]
            yield conv_id, turn, role, next(faults), edit, new_role, text
        for edit, node in edits:
            yield conv_id, None, None, None, edit, ROLE_NAMES[node], ""


def repair_turns(turns: DataFrame) -> DataFrame:
    """One row per edit to ``conv_id, turn, role, text``, each conversation's in order.

    ``edit`` is D, I, K or R.  ``role`` is the role after it, null for deleted turns;
    ``old_role`` and ``turn`` are null for inserted ones.  ``fault`` is the first that holds of
    ``blank`` (null or only white space), ``duplicate`` (role and text came before) and
    ``truncated`` (the last character but white space is none of ``.!?``).  Turns without
    a number come first.  Null ids form one conversation; null roles and texts are empty.
    """
    return tables.stream_rows(_in_order(turns), _repaired, REPAIRED)


def _summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, own in groupby(rows, itemgetter(0)):
        faults, audit, digest = Counter(), [], hashlib.sha256()
        low = high = before = None
        distinct = illegal = cost = 0
        between = ""
        for _, turn, old_role, fault, edit, role, text in own:
            audit.append(edit)
            cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
            if edit != "I":
                initial = old_role[:1]
                illegal += before is not None and before + initial not in SOUND_PAIRS
                before = initial
                faults[fault] += 1
                if turn is not None:
                    low = turn if low is None else low
                    distinct += turn != high
                    high = turn
            if edit != "D":
                digest.update(f"{between}{role}:{text}".encode("utf-8", "surrogatepass"))
                between = "\n"
        gaps = 0 if low is None else high - low + 1 - distinct
        yield (conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost,
               "".join(audit), digest.hexdigest())


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair did.

    Takes the rows of ``repair_turns`` as they come.  ``gaps`` counts missing turn
    numbers, ``illegal`` neighbouring turns that cannot follow each other, ``audit`` lists the
    edits, and ``repaired_sha256`` covers the repaired ``role:text`` lines.
    """
    return tables.stream_rows(repaired, _summaries, SUMMARY)
