"""Repair of conversations whose turns were lost, emptied, repeated, cut off or given a wrong role.

A sound conversation is an optional system turn and then user and assistant in turn, ending with the
assistant.  The cheapest edits that make one are a shortest path through a lattice of (rows used,
role spoken last), found by Dijkstra's search from both ends at once.  A conversation is read as a
stream of short runs of rows: a run's paths continue those of the run before it, so a task holds
neither a long conversation's texts nor its lattice.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: Role spoken last; nothing yet is the empty string.
ROLES = ("", "s", "u", "a")
NEXT_ROLE = {"": "user", "s": "user", "u": "assistant", "a": "user"}
#: A conversation may end here.
COMPLETE = ("", "a")
LEGAL_PAIRS = ("su", "ua", "au")
GONE, OTHER = "x", "o"
RUN_ROWS, RUN_CHARACTERS = 64, 1 << 22


def _edits(row: str, last: str) -> Iterator[tuple[str, int, str]]:
    """(edit, cost, role spoken last after it) for the ways to use up ``row``."""
    yield DELETE, DELETE_COST, last
    if row != GONE:
        cut = TRUNCATED_COST if row.isupper() else 0
        yield REROLE, REROLE_COST + cut, NEXT_ROLE[last][0]
        role = row.lower()
        if role == NEXT_ROLE[last][0] or (role == "s" and last == ""):
            yield KEEP, cut, role


@lru_cache(maxsize=1 << 16)
def cheapest_edits(rows: str, first: str, ends: tuple[str, ...]) -> tuple[int, str] | None:
    """The lowest cost and, of the edits that reach it, the least string of initials; None if no edits
    lead from the role ``first`` to one of ``ends``.

    ``rows`` has a letter per row: the initial s, u or a of its role or ``OTHER``, upper-case if its
    text is cut off, or ``GONE`` if it must be deleted.
    """
    edges = defaultdict(list), defaultdict(list)
    for place in range(len(rows) + 1):
        for last in ROLES:
            node = place, last
            steps = [(INSERT, INSERT_COST, (place, NEXT_ROLE[last][0]))]
            if place < len(rows):
                steps += [(edit, cost, (place + 1, role)) for edit, cost, role in _edits(rows[place], last)]
            for edit, cost, after in steps:
                edges[0][node].append((edit, cost, after))
                edges[1][after].append((edit, cost, node))
    starts = [(0, first)], [(len(rows), end) for end in ends]
    labels = [{node: (0, "") for node in side} for side in starts]
    # Equal costs go on in the order of rows, so a label is final when its node is taken.
    heaps = [[(0, 0, node) for node in side] for side in starts]
    taken = set(), set()
    best = 0 if labels[0].keys() & labels[1].keys() else float("inf")
    # A pair of fronts that still adds up to the best cost may hold another path of that cost.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, _, node = heappop(heaps[side])
        if node in taken[side]:
            continue
        taken[side].add(node)
        audit = labels[side][node][1]
        for edit, step, other in edges[side][node]:
            label = cost + step, edit + audit if side else audit + edit
            if other not in labels[side] or label < labels[side][other]:
                labels[side][other] = label
                heappush(heaps[side], (label[0], abs(other[0] - starts[side][0][0]), other))
                if other in labels[1 - side]:
                    best = min(best, label[0] + labels[1 - side][other][0])
    return min(((labels[0][node][0] + labels[1][node][0], labels[0][node][1] + labels[1][node][1])
                for node in labels[0].keys() & labels[1].keys()), default=None)


class _Conversation:
    """What is known of one conversation after the rows read so far."""

    def __init__(self) -> None:
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first_turn = self.last_turn = None
        self.n_turns = 0
        self.before = None
        self.settled: list[str] = []
        # For every role that may have been spoken last: cost, edits since ``settled``, text digest.
        self.paths = {"": (0, "", hashlib.sha256())}
        self.run: list[tuple[str, str]] = []
        self.kinds: list[str] = []
        self.held = 0

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.n_turns += 1
        initial = role[:1]
        self.illegal += self.before is not None and self.before + initial not in LEGAL_PAIRS
        self.before = initial
        end = text.rstrip(SPACE)[-1:]
        kind = initial if initial and initial in "sua" else OTHER
        if not end:
            self.blank += 1
            kind = GONE
        elif again:
            self.duplicate += 1
            kind = GONE
        elif end not in ".!?":
            self.truncated += 1
            kind = kind.upper()
        self.kinds.append(kind)
        self.run.append((role, text))
        self.held += len(text)
        if len(self.run) >= RUN_ROWS or self.held >= RUN_CHARACTERS:
            self._go_on([(role,) for role in ROLES])

    def _go_on(self, ends: list[tuple[str, ...]]) -> None:
        """Carries the paths over the rows held, to the cheapest one for each of ``ends``."""
        kinds, paths = "".join(self.kinds), {}
        for end in ends:
            found = []
            for last, (cost, edits, _) in self.paths.items():
                more = cheapest_edits(kinds, last, end)
                if more:
                    found.append((cost + more[0], edits + more[1], last, more[1]))
            if found:
                cost, edits, last, new = min(found)
                paths[end[0]] = cost, edits, self._written(last, new)
        common = os.path.commonprefix([edits for _, edits, _ in paths.values()])
        self.settled.append(common)
        self.paths = {end: (cost, edits[len(common):], digest) for end, (cost, edits, digest) in paths.items()}
        self.run, self.kinds, self.held = [], [], 0

    def _written(self, last: str, edits: str):
        """The digest after the rows held are repaired by ``edits`` and written, a line each."""
        digest, rows = self.paths[last][2].copy(), iter(self.run)
        for edit in edits:
            role, text = (None, "") if edit == INSERT else next(rows)
            if edit == DELETE:
                continue
            role = role if edit == KEEP else NEXT_ROLE[last]
            digest.update(f"{chr(10) if last else ''}{role}:{text}".encode())
            last = role[0]
        return digest

    def result(self) -> dict:
        self._go_on([COMPLETE])
        (cost, edits, digest), = self.paths.values()
        gaps = self.last_turn - self.first_turn + 1 - self.n_turns if self.n_turns else 0
        return {"gaps": gaps, "blank": self.blank, "duplicate": self.duplicate,
                "truncated": self.truncated, "illegal": self.illegal, "cost": cost,
                "audit": "".join(self.settled) + edits, "repaired_sha256": digest.hexdigest()}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The faults of every conversation of ``turns`` (conv_id, turn, role, text) and its repair.

    Rows count in the order of ``turn``, those without one first and equal ones by role and text.
    ``gaps`` are the numbers missing between the first and the last turn.  A row's first fault
    counts: ``blank`` (white space only), ``duplicate`` (role and text came before) or ``truncated``
    (the last character is none of .!?).  ``illegal`` counts neighbours whose roles cannot follow each
    other.  ``audit`` has the initials of the cheapest edits, in order: Keep, Rerole (to user or
    assistant), Delete (a must for blank and duplicate rows) and Insert (an empty turn); ``cost`` is
    their cost, and ``repaired_sha256`` the digest of the repaired ``role:text`` lines.

    A row with neither role nor text stands for a lost message: it only makes sure that its
    conversation is listed, with zeros and an empty audit if nothing is left of it.  A null role or
    text beside the other is empty.  Rows without a conversation id are left out.
    """
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, conversation = None, None
        for batch in batches:
            done = []
            for conv_id, turn, role, text, again in zip(*(column.to_pylist() for column in batch.columns)):
                if conversation is None or conv_id != open_id:
                    if conversation:
                        done.append({"conv_id": open_id, **conversation.result()})
                    open_id, conversation = conv_id, _Conversation()
                if role is not None or text is not None:
                    conversation.add(turn, role or "", text or "", again)
            yield pa.RecordBatch.from_pylist(done, schema)
        if conversation:
            yield pa.RecordBatch.from_pylist([{"conv_id": open_id, **conversation.result()}], schema)

    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"),
        F.col("text").cast("string").alias("text"))
    in_order = F.asc_nulls_first("turn")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(in_order)
    ordered = (rows.withColumn("again", F.row_number().over(same) > 1).repartition("conv_id")
               .sortWithinPartitions("conv_id", in_order, "role", "text", "again"))
    kind = rows.schema["conv_id"].dataType
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    from pyspark.sql.pandas.types import to_arrow_type
    schema = pa.schema([("conv_id", to_arrow_type(kind)), *((name, pa.int64()) for name in counts),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return ordered.mapInArrow(repaired, f"conv_id {kind.simpleString()}, "
                              + ", ".join(f"{name} long" for name in counts)
                              + ", audit string, repaired_sha256 string")
