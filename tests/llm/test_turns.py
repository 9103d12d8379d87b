"""Repair of conversations against a plain search over all edits, insertions included."""

import hashlib
import random
import re
from functools import cache

from roofline.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def plain_repair(rows):
    """The cheapest edits of rows in order, by trying each edit and insertion at each place."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    faults, seen = [], set()
    for _, role, text in rows:
        body = re.sub(r"[ \t-\r]+\Z", "", text)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))

    @cache
    def rest(k, end, inserted):
        found = []
        if k == len(rows):
            if end in ("", "a"):
                found.append((0, "", ()))
        else:
            _, role, text = rows[k]
            after = rest(k + 1, end, 0)
            found.append((after[0] + 2, "D" + after[1], after[2]))
            if faults[k] not in ("blank", "duplicate"):
                for new, price, letter in ((role, 0, "K"), ("user", 1, "R"), ("assistant", 1, "R")):
                    if end + new[:1] in ("s", "u", "su", "ua", "au"):
                        after = rest(k + 1, new[:1], 0)
                        found.append((after[0] + price + 5 * (faults[k] == "truncated"), letter + after[1], (f"{new}:{text}", *after[2])))
        for new in ("user", "assistant") if inserted < 3 else ():
            if end + new[:1] in ("u", "su", "ua", "au"):
                after = rest(k, new[:1], inserted + 1)
                found.append((after[0] + 5, "I" + after[1], (f"{new}:", *after[2])))
        return min(found) if found else (10**9, "", ())

    cost, audit, lines = rest(0, "", 0)
    numbers = {r[0] for r in rows} - {None}
    initials = [r[1][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def invented(n):
    """Made-up conversations with every kind of damage, repeated rows and missing values."""
    pick = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No?", "cut off", "", " \n", None, "é日!", "end. \t\n", "a. b"]
    for conv_id in range(n):
        for turn in range(pick.randrange(1, 11)):
            row = (conv_id, pick.choice([turn, turn, turn, 2 * turn, None]), pick.choice(roles), pick.choice(texts) if pick.random() < 0.5 else f"{turn}.", "x")
            yield from [row] * pick.choice([1, 1, 1, 2])


def test_repairs_are_the_cheapest_and_counts_are_right(spark):
    rows = list(invented(400))
    every = spark.range(402).withColumnRenamed("id", "conv_id")
    table = spark.createDataFrame([*rows, (None, 1, "user", "x", "x")], SCHEMA)
    found = {r.conv_id: tuple(r)[1:] for r in turns.repaired(table, every).collect()}
    by_id = {}
    for conv_id, *row, _ in rows:
        by_id.setdefault(conv_id, []).append(tuple(row))
    assert found.keys() == set(range(402))
    assert {k: plain_repair(v) for k, v in by_id.items()} == {k: v for k, v in found.items() if k < 400}
    assert found[401] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert turns.repaired(table.limit(0)).count() == 0


def test_conversation_longer_than_batches_and_memory(spark, monkeypatch):
    monkeypatch.setattr(turns, "HELD", 1000)
    n = 30_000
    role = "CASE WHEN id % 1000 = 7 THEN 'tool' WHEN id % 2 = 0 THEN 'user' ELSE 'assistant' END"
    table = spark.range(n).selectExpr("1 AS conv_id", "id AS turn", f"{role} AS role", "concat(id, '.') AS text")
    (found,) = turns.repaired(table).collect()
    assert found.cost == n // 1000 and found.illegal == 2 * n // 1000
    assert found.audit == "".join("R" if k % 1000 == 7 else "K" for k in range(n))
    lines = "\n".join(f"{'assistant' if k % 2 else 'user'}:{k}." for k in range(n))
    assert found.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
