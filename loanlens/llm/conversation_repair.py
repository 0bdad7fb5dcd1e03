"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Each turn can be kept, get another role or be
deleted, and empty turns can be inserted.

Only a turn's role and fault matter for the edits, so a conversation is
reduced to a signature of one character per turn. Conversations that end alike
have signatures that share a suffix. All signatures form an automaton whose
nodes are the distinct suffixes, each stored once. From the end backwards,
every node gets the cost to go and the best first edit per state of the
grammar. The edits of a conversation are then read off from its own node.

Signatures are sorted by their reverse, so a task meets every shared suffix in
one run and keeps only the path to the current signature.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import written

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST = 1, 2, 5
#: Added for a truncated turn that stays.
TRUNCATED_COST = 5

ROLES = "sua"
FAULTS = ("none", "blank", "duplicate", "truncated")
#: Grammar states: at the start, after a system, user and assistant turn. Per state, the state after a system, user, assistant and other turn.
STEPS = ((1, 2, None, None), (None, 2, None, None), (None, None, 3, None), (None, 2, None, None))
#: Per state, the state after an inserted turn or one with a new role, and that turn's role.
GIVEN = (2, 2, 3, 2)
GIVEN_ROLE = ("user", "user", "assistant", "user")
MAY_END = (0, 3)
LEGAL = {(0, 1), (1, 2), (2, 1)}

SPACE = " \t\n\x0b\x0c\r"
#: Rows sent from a task at once.
BATCH_ROWS = 1 << 16


class Suffixes:
    """The automaton's path to one reversed signature: a node per suffix, the shortest first."""

    def __init__(self):
        self.turns, self.costs, self.edits, self.illegal = "", array("q"), bytearray(), array("q")
        self._add([(0, " ") if state in MAY_END else (1 << 60, DELETE) for state in range(4)], 0)

    def _add(self, best: list[tuple[int, str]], illegal: int) -> None:
        # letters of equal cost differ in their first edit, so the least letter gives the least audit
        for _ in best:
            best = [min(b, (INSERT_COST + best[GIVEN[state]][0], INSERT)) for state, b in enumerate(best)]
        self.costs.extend(cost for cost, _ in best)
        self.edits.extend("".join(edit for _, edit in best).encode())
        self.illegal.append(illegal)

    def move_to(self, turns: str) -> None:
        """Drop the nodes that `turns` does not share, and work out its new ones."""
        same, most = 0, min(len(turns), len(self.turns))
        while same < most and turns[same] == self.turns[same]:
            same += 1
        del self.costs[4 * same + 4:], self.edits[4 * same + 4:], self.illegal[same + 1:]
        self.turns = turns
        for k in range(same, len(turns)):
            role, fault = divmod(ord(turns[k]) - 65, len(FAULTS))
            after, best = self.costs[-4:], []
            for state in range(4):
                choices = [(DELETE_COST + after[state], DELETE)]
                if FAULTS[fault] in ("none", "truncated"):
                    stays = TRUNCATED_COST if FAULTS[fault] == "truncated" else 0
                    choices.append((stays + REROLE_COST + after[GIVEN[state]], REROLE))
                    if STEPS[state][role] is not None:
                        choices.append((stays + after[STEPS[state][role]], KEEP))
                best.append(min(choices))
            follows = k and (role, (ord(turns[k - 1]) - 65) // len(FAULTS)) not in LEGAL
            self._add(best, self.illegal[-1] + follows)

    def audit(self) -> str:
        """The cheapest edits of the whole signature."""
        node, state, edits = len(self.turns), 0, []
        while (edit := chr(self.edits[4 * node + state])) != " ":
            edits.append(edit)
            if edit == KEEP:
                state = STEPS[state][(ord(self.turns[node - 1]) - 65) // len(FAULTS)]
            elif edit != DELETE:
                state = GIVEN[state]
            node -= edit != INSERT
        return "".join(edits)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    suffixes = Suffixes()
    for batch in batches:
        found = []
        for turns in batch["turns"].to_pylist():
            suffixes.move_to(turns)
            faults = [sum(turns.count(chr(65 + role * len(FAULTS) + fault)) for role in range(4)) for fault in range(1, 4)]
            found.append((turns, *faults, suffixes.illegal[-1], suffixes.costs[-4], suffixes.audit()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["turns", *FAULTS[1:], "illegal", "cost", "audit"]) if found else batch.slice(0, 0)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn of the repaired conversations: its place, and the row it comes from or its new role."""
    names, out = ["conv_id", "place", "row", "new_role"], []
    send = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string()))], names)
    for batch in batches:
        for conv, pieces, audit in zip(*(batch[c].to_pylist() for c in ("conv_id", "pieces", "audit"))):
            rows = (row for p in pieces for row in range(p["row"], p["row"] + len(p["turns"])))
            place, length = 0, len(audit) - audit.count(DELETE)
            for edit in audit:
                # inserted turns get a number that no row has
                row = -1 - place if edit == INSERT else next(rows)
                if edit == DELETE:
                    continue
                # an odd number of turns starts with a system turn, which is always a kept one
                role = None if edit == KEEP else ("user", "assistant")[(place - length % 2) % 2]
                out.append((conv, place, row, role))
                place += 1
                if len(out) == BATCH_ROWS:
                    yield send()
                    out = []
    if out:
        yield send()


def _text_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 per conversation of its sorted turns, holding one batch and a running digest."""
    now, digest = None, None
    for batch in batches:
        done = []
        for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
            if digest is None or conv != now:
                if digest:
                    done.append((now, digest.hexdigest()))
                now, digest = conv, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield _digest_rows(done)
    yield _digest_rows([(now, digest.hexdigest())] if digest else [])


def _digest_rows(done: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], kind) for k, kind in enumerate((pa.int64(), pa.string()))], ["conv_id", "repaired_sha256"])


def _placed(rows: DataFrame) -> DataFrame:
    """The rows in a table, numbered in the order of conversation, turn, role and text."""
    rows = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    return written(rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions("conv_id", "turn", "role", "text")
                   .withColumn("row", F.monotonically_increasing_id()), "turns")


def _symbols(placed: DataFrame) -> DataFrame:
    """Role and first fault of each row as one character: conv_id, row, symbol."""
    seen = F.rtrim("text", F.lit(SPACE))
    first = placed.groupBy("conv_id", "role", F.sha2(F.col("text").cast("binary"), 256)).agg(F.min("row").alias("row")).select("row", F.lit(True).alias("is_first"))
    fault = F.when(F.col("end") == "", 1).when(F.col("is_first").isNull(), 2).when(~F.col("end").isin(".", "!", "?"), 3).otherwise(0)
    role = F.instr(F.lit(ROLES), F.col("initial"))
    # an empty role has no place among the known ones either
    number = F.when((role == 0) | (F.col("initial") == ""), len(ROLES)).otherwise(role - 1)
    return (placed.select("conv_id", "row", F.substring("role", 1, 1).alias("initial"), F.right(seen, F.lit(1)).alias("end")).join(first, "row", "left")
            .select("conv_id", "row", F.char(number * len(FAULTS) + fault + 65).alias("symbol")))


def _signatures(symbols: DataFrame) -> DataFrame:
    """Each conversation's signature, and the pieces it is made of.

    A piece is the part of a conversation in one partition of the sorted table,
    so even a huge conversation is put together from bounded groups.
    """
    turns = F.array_sort(F.collect_list(F.struct("row", "symbol")))
    pieces = (symbols.groupBy("conv_id", F.shiftright("row", 33)).agg(turns.alias("t"))
              .select("conv_id", F.struct(F.col("t")[0]["row"].alias("row"), F.array_join("t.symbol", "").alias("turns")).alias("piece")))
    return (pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
            .withColumn("turns", F.reverse(F.array_join("pieces.turns", ""))))


def repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audit and repair conversations, given as rows of conv_id, turn, role and text.

    Rows are taken by turn, a null turn first, and rows of equal turn by role and
    text. Null roles and texts count as one space. A blank turn or one that
    repeats an earlier one has to go.

    Returns two tables. The first has one row per conversation: gaps (missing
    turn numbers), blank, duplicate and truncated (turns by their first fault),
    illegal (neighbours whose roles cannot follow each other), cost and audit,
    the initials of the cheapest edits (of equally cheap ones, the first in
    ASCII order). The second has the repaired turns: conv_id, place, role, text.
    """
    placed = _placed(rows)
    signatures = written(_signatures(_symbols(placed)), "signatures")
    distinct = signatures.select("turns").distinct().repartitionByRange("turns").sortWithinPartitions("turns")
    audits = written(distinct.mapInArrow(_audits, "turns string, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"), "audits")
    audited = signatures.join(audits, "turns")

    edited = audited.select("conv_id", "pieces", "audit").mapInArrow(_edited, "conv_id bigint, place bigint, row bigint, new_role string")
    repaired = edited.join(placed.select("row", "role", "text"), "row", "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    per_conversation = _combined("conv_id", audited.drop("pieces", "turns"), placed.groupBy("conv_id").agg(gaps.alias("gaps")))
    return per_conversation, repaired


def _combined(key: str, *parts: DataFrame) -> DataFrame:
    """Columns of several tables with one row per key, side by side; a null key is a key like any other."""
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    return whole.groupBy(key).agg(*(F.max(c).alias(c) for c in whole.columns if c != key))


def repair_report(rows: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """`repair` with a digest of each repaired conversation, for all `conv_ids`, those without rows included."""
    audited, repaired = repair(rows)
    lines = (repaired.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line"))
    digests = lines.mapInArrow(_text_digests, "conv_id bigint, repaired_sha256 string")
    counts = ["gaps", *FAULTS[1:], "illegal", "cost"]
    whole = _combined("conv_id", audited, digests, conv_ids.select(F.col("conv_id").cast("long")).distinct())
    return whole.select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
