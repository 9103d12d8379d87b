"""Repair of damaged conversations with the fewest edits, in one pass over their sorted turns.

Each conversation's turns come to one task in order. The search keeps, for each role that
the repaired text can end with, the cheapest way to get there, together with a running
hash of the text repaired so far; the choices are noted in two bytes a turn, in a file once
they are many. So a conversation may be far longer than a task's memory. A text hash can
only be taken in order, which is why a conversation isn't spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from tempfile import SpooledTemporaryFile
from typing import IO

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\v\f\r"
DELETE, KEEP, REROLE = range(3)  # in the order of their initials D, K, R
INITIALS = b"DKR"
PRICES = {DELETE: 2, KEEP: 0, REROLE: 1}
TRUNCATED = 5  # what a truncated turn costs unless it is deleted
NOTHING, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with
BEFORE = {SYSTEM: [NOTHING], USER: [NOTHING, SYSTEM, ASSISTANT], ASSISTANT: [USER]}
ROLES = {USER: "user", ASSISTANT: "assistant"}
IN_ORDER = {"su", "ua", "au"}
HELD = 1 << 20  # bytes of noted choices kept in memory

RESULT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


@dataclass
class Way:
    """The cheapest edits that lead to one ending; of equally cheap ones those whose initials sort first."""

    cost: int
    place: int  # among the endings' edits so far, sorted by initials
    text: hashlib._Hash


@dataclass
class Repair:
    """The state of one conversation between two turns."""

    conv_id: int
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    turns: int = 0
    first: int | None = None
    last: int | None = None
    initial: str | None = None
    ways: dict[int, Way] = field(default_factory=lambda: {NOTHING: Way(0, 0, hashlib.sha256())})
    choices: IO[bytes] = field(default_factory=lambda: SpooledTemporaryFile(HELD))

    def take(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in IN_ORDER
        self.initial = initial
        end = text.rstrip(WHITE)[-1:]
        spoilt = not end or repeated
        cut = not spoilt and end not in ".!?"
        self.blank += not end
        self.duplicate += bool(end) and repeated
        self.truncated += cut
        self.edit(role, initial, text, spoilt, TRUNCATED * cut)

    def edit(self, role: str, initial: str, text: str, spoilt: bool, extra: int) -> None:
        options = {end: [(way.cost + PRICES[DELETE], way.place, DELETE, end)] for end, way in self.ways.items()}
        for end, starts in BEFORE.items() if not spoilt else ():
            edits = [KEEP] * (initial == " sua"[end]) + [REROLE] * (end in ROLES)
            options.setdefault(end, []).extend(
                (self.ways[start].cost + PRICES[edit] + extra, self.ways[start].place, edit, start)
                for start in starts
                if start in self.ways
                for edit in edits
            )
        best = {end: min(found) for end, found in options.items() if found}
        order = {x[1:3]: k for k, x in enumerate(sorted(best.values(), key=lambda x: x[1:3]))}
        ways, noted = {}, 0
        for end, (cost, place, edit, start) in best.items():
            hashed = self.ways[start].text
            if edit != DELETE:
                hashed = hashed.copy()
                hashed.update(f"{'' if start == NOTHING else chr(10)}{ROLES[end] if edit == REROLE else role}:{text}".encode())
            ways[end] = Way(cost, order[place, edit], hashed)
            noted |= (edit << 2 | start) << 4 * end
        self.ways = ways
        self.choices.write(noted.to_bytes(2, "little"))

    def result(self) -> tuple:
        end = min((e for e in (NOTHING, ASSISTANT) if e in self.ways), key=lambda e: (self.ways[e].cost, self.ways[e].place))
        way = self.ways[end]
        audit = bytearray(self.choices.tell() // 2)
        for stop in range(len(audit), 0, -HELD):
            start = max(0, stop - HELD)
            self.choices.seek(2 * start)
            noted = self.choices.read(2 * (stop - start))
            for k in range(stop - start - 1, -1, -1):
                choice = int.from_bytes(noted[2 * k : 2 * k + 2], "little") >> 4 * end & 15
                audit[start + k], end = INITIALS[choice >> 2], choice & 3
        self.choices.close()
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        faults = (self.blank, self.duplicate, self.truncated, self.illegal)
        return (self.conv_id, gaps, *faults, way.cost, audit.decode(), way.text.hexdigest())


def repair_runs(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One result per run of equal conv_id; a conversation may go on from one table to the next."""
    columns = [part.split()[0] for part in RESULT.split(", ")]
    now: Repair | None = None
    for table in tables:
        done = []
        for conv_id, turn, unnumbered, role, text, repeated in table.itertuples(index=False, name=None):
            if now is None or now.conv_id != conv_id:
                if now:
                    done.append(now.result())
                now = Repair(conv_id)
            now.take(None if unnumbered else turn, role, text, repeated)
        yield pd.DataFrame(done, columns=columns)
    if now:
        yield pd.DataFrame([now.result()], columns=columns)


def repaired(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation in ``messages`` (conv_id, turn, role, text) and its cheapest repair.

    Turns are taken in order of turn (NULL first), role and text. Of each turn the first fault
    counts: blank, duplicate (role and text occurred before) or truncated (its last visible
    character is none of ``.!?``). gaps are turn numbers that are missing between the first
    and the last; illegal are neighbours whose roles don't follow each other.

    A repaired conversation is empty or alternates user and assistant, perhaps after a
    system turn, judged by the roles' initials. Edits are D (delete, 2), K (keep, 0) and R
    (give it the role user or assistant, 1); blank and duplicate turns must go, and a
    truncated one that stays costs 5 more. Inserting an empty turn for 5 is allowed too but
    never pays: deleting the turn that it would pair with costs 2. ``audit`` has an initial
    per turn, the first in ASCII order of the cheapest; ``repaired_sha256`` hashes the
    ``role:text`` lines that remain.

    NULL roles and texts count as one space. Conversations of ``conversations`` (conv_id)
    without any message get zeros, an empty audit and the hash of nothing. Rows without a
    conv_id are left out; extra columns are ignored.
    """
    text = {c: F.coalesce(c, F.lit(" ")) for c in ("role", "text")}
    rows = messages.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ordered = (
        rows.withColumns(text)
        .repartition("conv_id")
        .select(
            "conv_id",
            F.coalesce("turn", F.lit(0)).alias("turn"),
            F.isnull("turn").alias("unnumbered"),
            "role",
            "text",
            (F.row_number().over(copies) > 1).alias("repeated"),
        )
        .sortWithinPartitions("conv_id", F.desc("unnumbered"), "turn", "role", "text", "repeated")
    )
    found = ordered.mapInPandas(repair_runs, RESULT)
    if conversations is None:
        return found
    nothing = {c: 0 for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    every = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return every.join(found, "conv_id", "left").fillna(nothing | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
