"""Repairing and formatting conversations.  All turns here are made up for the test."""

import hashlib
import heapq
import itertools
import random
import re

from pyspark.sql import functions as F

from fallwatch.llm import chat, repair

TURNS = "conv_id long, turn long, role string, text string, edit int"
ROLES = ["user", "assistant", "system", "tool", "", None]
TEXTS = ["Hi.", "Yes!", "Why?  \n", "so", "and then", "", " \t\n", None, "é.", "a.b"]


def cheapest_repair(rows):
    """Cost, edits and lines of the cheapest repair: best-first search over all edits."""
    seen, faults = set(), []
    for role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, kept, lines = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", kept):
            return faults, cost, audit, "\n".join(lines)
        if (at, kept[-1:]) in done:
            continue
        done.add((at, kept[-1:]))
        given = "assistant" if kept.endswith("u") else "user"
        heapq.heappush(queue, (cost + 3, audit + "I", at, kept + given[0], (*lines, given + ":")))
        if at < len(rows):
            (role, text), fault = rows[at], faults[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, kept, lines))
            for edit, new, extra in (("K", role, 0), ("R", given, 3)):
                if fault not in ("blank", "duplicate") and re.fullmatch("s?(ua)*u?", kept + (new[:1] or "-")):
                    heapq.heappush(queue, (cost + extra + 3 * (fault == "truncated"), audit + edit, at + 1, kept + new[:1], (*lines, f"{new}:{text}")))


def test_repairs_are_the_cheapest(spark):
    rnd = random.Random(11)
    rows = [(c, rnd.choice([None, *range(9)]), rnd.choice(ROLES), rnd.choice(TEXTS), 1) for c in range(250) for _ in range(rnd.randrange(1, 9))]
    rows += [(None, 3, "user", "Hello.", 1), (None, 4, "assistant", "Hello.", 1)]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    found = {r.conv_id: r for r in repair.summarize_repairs(repair.repair_turns(turns)).collect()}
    assert len(found) == len({r[0] for r in rows})
    for conv_id, own in itertools.groupby(rows, lambda r: r[0]):
        own = sorted(((t is not None, t or 0, r or "", x or "") for _, t, r, x, _ in own))
        faults, cost, audit, text = cheapest_repair([(r, x) for _, _, r, x in own])
        numbers = [t for known, t, *_ in own if known]
        roles = [r[:1] for _, _, r, _ in own]
        r = found[conv_id]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), own
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
    assert repair.summarize_repairs(repair.repair_turns(turns.limit(0))).count() == 0


def test_long_conversation_is_repaired_as_a_whole():
    """Losing the first of many turns costs one edit, not one for every turn."""
    turns = [("a", None), ("u", None)] * 50_000 + [("a", None)]
    edits = [e for e, _ in repair.cheapest_edits(turns)]
    assert edits[0] == "I" and set(edits[1:]) == {"K"}


def test_formatted_conversations_read_back(spark):
    rnd = random.Random(13)
    parts = ["<turn>", "</turn>", "<", "\\", "turn>", "/turn>", "\n", "é😀", "n", " "]
    texts = [None] + ["".join(rnd.choices(parts, k=rnd.randrange(12))) for _ in range(400)]
    template = chat.Template()
    for text in texts[1:]:
        assert template.unescape(template.escape(text)) == text
        assert "<turn>" not in template.escape(text) and "</turn>" not in template.escape(text)
    roles = ["user", "assistant", "system", None, "a\nb\\n</turn>"]
    rows = [(c, t, rnd.choice(roles), rnd.choice(texts), 0) for c in range(60) for t in range(rnd.randrange(1, 9))]
    formatted = chat.format_turns(spark.createDataFrame(rows, TURNS).repartition(3))
    for r in chat.read_back(formatted).collect():
        own = [(role or "", text or "") for c, _, role, text, _ in rows if c == r.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(learned))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert r.in_order == bool(re.fullmatch("s?(ua)*u?", "".join({"user": "u", "assistant": "a", "system": "s"}.get(a, "-") for a, _ in own)))
    assert chat.read_back(formatted.where(F.lit(False))).count() == 0
