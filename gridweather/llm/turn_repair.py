"""The cheapest edits that give a conversation a legal order of turns.

A legal conversation is an optional system turn, then user and assistant in turn,
each user answered; no turns at all are legal too. Repairs are deductions over a
weighted hypergraph. An item says that the last ``read`` turns can follow a state
(what stood before them); a deduction makes an item from one edit and a lighter
item. Items leave an agenda by cost, then turns read, then the edits' initials,
so the first time that an item leaves it, it has its lightest derivation (Knuth's
rule for superior functions). The search ends when the item of all turns leaves.

In any state an edit's initial determines the state after it. Two derivations of
an item that cost the same thus differ first where their initials do, and each
item need only remember its first edit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import islice, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.llm.batches import groups

_SPACES = " \t\n\x0b\x0c\r"
KEEP, DELETE, INSERT, REROLE = "KDIR"
COST = {KEEP: 0, DELETE: 4, INSERT: 3, REROLE: 3}
#: Added for a turn that breaks off in mid-sentence and stays.
TRUNCATED_COST = 3

#: States: nothing yet, after a system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: What an inserted turn, or one with a new role, has to be.
_DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_BEFORE_DUE = {after: [s for s in _DUE if _DUE[s] == after] for after in range(4)}
_BEFORE_KEPT = {(after, initial): [s for s, i in _KEPT if i == initial and _KEPT[s, i] == after] for after in range(4) for initial in "sua"}
_ROLE = {USER: "user", ASSISTANT: "assistant"}


class Turn(NamedTuple):
    """What the search needs to know of a turn: its role's initial and its first fault, if any."""

    initial: str
    fault: str | None


def lightest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The least cost of a legal conversation, and its edits' initials in order; of equally cheap ones the least in ASCII."""
    agenda = [(0, 0, "", START, START), (0, 0, "", ASSISTANT, ASSISTANT)]
    first: dict[tuple[int, int], tuple[str, int]] = {}
    cost = 0
    while (len(turns), START) not in first:
        cost, read, edit, state, after = heappop(agenda)
        if (read, state) in first:
            continue
        first[read, state] = edit, after
        for before in _BEFORE_DUE[state]:
            if (read, before) not in first:
                heappush(agenda, (cost + COST[INSERT], read, INSERT, before, state))
        if read == len(turns):
            continue
        turn = turns[-read - 1]
        heappush(agenda, (cost + COST[DELETE], read + 1, DELETE, state, state))
        if turn.fault in (None, "truncated"):
            stays = cost + (TRUNCATED_COST if turn.fault else 0)
            for before in _BEFORE_KEPT.get((state, turn.initial), []):
                heappush(agenda, (stays + COST[KEEP], read + 1, KEEP, before, state))
            for before in _BEFORE_DUE[state]:
                heappush(agenda, (stays + COST[REROLE], read + 1, REROLE, before, state))
    edits, left, state = [], len(turns), START
    while (edit := first[left, state][0]) != "":
        edits.append(edit)
        state, left = first[left, state][1], left - (edit != INSERT)
    return cost, "".join(edits)


def _texts(rows: pa.Table) -> Iterator[tuple[str, str]]:
    for batch in rows.select(["role", "text"]).to_batches(max_chunksize=1000):
        for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
            yield role or "", text or ""


def describe(rows: pa.Table) -> list[Turn]:
    """Each turn's initial and first fault: blank, duplicate (role and text of an earlier one) or truncated."""
    seen, turns = set(), []
    for role, text in _texts(rows):
        end = text.rstrip(_SPACES)[-1:]
        digest = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
        fault = "blank" if not end else "duplicate" if digest in seen else "truncated" if end not in ".!?" else None
        seen.add(digest)
        turns.append(Turn(role[:1], fault))
    return turns


def apply_edits(rows: Iterable[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """(role, text) of the repaired conversation."""
    state, rows = START, iter(rows)
    for edit in edits:
        role, text = next(rows) if edit != INSERT else ("", "")
        if edit == KEEP:
            state = _KEPT[state, role[:1]]
            yield role, text
        elif edit != DELETE:
            state = _DUE[state]
            yield _ROLE[state], text


def _by_conversation(turns: DataFrame) -> DataFrame:
    """Turns with all of a conversation in one partition, in order, under a string ``conversation`` that is never null."""
    alone = F.concat(F.lit("row "), F.monotonically_increasing_id().cast("string"))
    rows = turns.select(F.coalesce(F.col("conv_id").cast("string"), alone).alias("conversation"), "conv_id", "turn", "role", "text")
    return rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text): every conversation of ``turns`` (conv_id, turn, role, text) after its cheapest repair.

    Turns are taken by turn (null first), then role and text, and numbered anew
    from 0. A null role or text is an empty one; a turn without role can't keep it.
    Repeated rows are duplicates, of which one stays. Each row with a null conv_id
    is a conversation of its own. One task reads a conversation in small parts,
    but needs all of it, since any turn can change the edits of the others.
    """

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, "conversation"):
            repaired = enumerate(apply_edits(_texts(rows), lightest_edits(describe(rows))[1]))
            while part := list(islice(repaired, 1000)):
                turn, role, text = zip(*((at, *said) for at, said in part), strict=True)
                conversation = pa.repeat(rows.column("conv_id")[0], len(part))
                yield pa.record_batch([conversation, pa.array(turn, pa.int64()), pa.array(role, pa.string()), pa.array(text, pa.string())], ["conv_id", "turn", "role", "text"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _by_conversation(turns).mapInArrow(repair, f"conv_id {kind}, turn long, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: its faults, the cost and initials of its edits, and a digest of the result.

    gaps counts turn numbers missing between the first and the last; illegal counts
    neighbours that can't follow each other. repaired_sha256 is over role:text of
    the repaired turns, joined by line feeds. Rows are read as by ``repair_conversations``.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reports = map(describe_repair, groups(batches, "conversation"))
        while part := list(islice(reports, 1000)):
            ids, *found = zip(*part, strict=True)
            yield pa.record_batch([pa.concat_arrays(ids), *[pa.array(column) for column in found]], ["conv_id", *counts, "audit", "repaired_sha256"])

    def describe_repair(rows: pa.Table) -> tuple:
        facts = describe(rows)
        faults = [turn.fault for turn in facts]
        numbers = set(rows.column("turn").to_pylist()) - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in pairwise(facts))
        cost, audit = lightest_edits(facts)
        digest, between = hashlib.sha256(), ""
        for role, text in apply_edits(_texts(rows), audit):
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        found = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
        return rows.column("conv_id").chunk(0)[:1], gaps, *found, illegal, cost, audit, digest.hexdigest()

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _by_conversation(turns).mapInArrow(report, f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
