"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from loanlens.llm import conversation_repair


def search(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cheapest edits by Dijkstra's search over (turn, roles so far), least audit first among equal costs.

    `turns` has each turn's role initial and fault.
    """
    legal = lambda made: re.fullmatch(r"(s?(ua)*u?)?", made)
    short = lambda made: made[:1] + made[1:][-2:] if len(made) > 3 else made
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, made, out = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", made):
            return cost, audit, list(out)
        if (at, short(made), len(made) % 2) in done:
            continue
        done.add((at, short(made), len(made) % 2))

        def go(edit: str, more: int, role: str, moves: int, source: int | None) -> None:
            if not role or legal(made + role):
                heapq.heappush(heap, (cost + more, audit + edit, at + moves, made + role, out + (((role, source),) if role else ())))

        for role in "ua":
            go("I", 5, role, 0, None)
        if at < len(turns):
            role, fault = turns[at]
            go("D", 2, "", 1, None)
            if fault not in ("blank", "duplicate"):
                stays = 5 if fault == "truncated" else 0
                go("K", stays, role or "?", 1, at)
                for new in "ua":
                    go("R", stays + 1, new, 1, ~at)
    raise AssertionError("no repair")


def expected(rows: list[tuple]) -> tuple:
    """gaps, blank, duplicate, truncated, illegal, cost, audit and digest of one conversation's rows (turn, role, text)."""
    rows = sorted(((t is not None, t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0], r[1] or 0, *r[2:]))
    seen, turns = set(), []
    for _, _, role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "none" if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role[:1], fault))
    known = [t for _, t, _, _ in rows if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    cost, audit, made = search(turns)
    lines = []
    for role, source in made:
        named = {"u": "user", "a": "assistant"}
        if source is None:
            lines.append(named[role] + ":")
        else:
            lines.append(f"{named[role]}:{rows[~source][3]}" if source < 0 else f"{rows[source][2]}:{rows[source][3]}")
    count = lambda fault: sum(f == fault for _, f in turns)
    return (gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def conversations() -> list[tuple]:
    """Made-up chat turns with every kind of fault."""
    rng = random.Random(3)
    rows = [(1000, None, None, None), (1001, 5, "user", "Hi."), (1002, 0, "system", "Be kind."), (1003, 1, "", "x."), (1003, 2, "tool", "x.")]
    for conv in range(150):
        at = rng.choice([0, 0, 3])
        for _ in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", "Yes.", "Why? ", "cut off", " \n\t", "", None, "a\x0b", f"Nr {rng.random()}!", "É𝛼."])
            turn = rng.choice([at, at, None]) if rng.random() < 0.2 else at
            rows += [(conv, turn, role, text)] * rng.choice([1, 1, 1, 2])
            at += rng.choice([1, 1, 1, 0, 2])
    return rows


def test_equals_a_search_over_all_edits(spark):
    rows = conversations()
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, row string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*{r[0] for r in rows}, -5, -5]], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_report(frame, ids).collect()}
    assert found.pop(-5) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert len(found) == len({r[0] for r in rows})
    for conv, result in found.items():
        assert result == expected([r[1:] for r in rows if r[0] == conv]), conv


def test_a_conversation_spread_over_many_partitions(spark):
    turns = [(7, n, ("user", "assistant")[n % 2], f"turn {n}.") for n in range(5000) if n != 2501]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        signatures = conversation_repair._signatures(conversation_repair._symbols(conversation_repair._placed(frame)))
        assert len(signatures.first().pieces) > 1
        audited, repaired = conversation_repair.repair(frame)
    finally:
        spark.conf.unset(coalesce)
    row = audited.first()
    assert (row.gaps, row.illegal, row.cost, len(row.audit), row.audit.count("D")) == (1, 1, 2, 4999, 1)
    found = repaired.orderBy("place").collect()
    assert [r.role for r in found] == ["user", "assistant"] * 2499 and [r.place for r in found] == list(range(4998))


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.repair_report(empty, empty.select("conv_id")).count() == 0
