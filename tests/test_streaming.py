"""Streams give the batch results however their input is cut, with late markers and after restarts."""

import json
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from roofline.operators import ingest as ing
from roofline.sources.tables import read_table
from roofline.streaming.ingest import CrawlStream, follow_sightings

PIECES = 3


def arrive(source: str, folder: str, name: str, order: str, piece: int, late: int = 0) -> None:
    """Add one piece of a table, cut at any row, to the arrivals; every third row comes ``late`` pieces later."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    table = table.take(pa.compute.sort_indices(table, [(order, "ascending")]))
    due = [min(PIECES - 1, k * PIECES // len(table) + late * (k % 3 == 0)) for k in range(len(table))]
    pq.write_table(table.filter(pa.array([d == piece for d in due])), os.path.join(folder, f"{name}-{piece}.parquet"))


def same(a, b) -> bool:
    b = b.select(a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def plain_changes(spark, folder, kind):
    """The changes by going through all rows in order of arrival."""
    valid, _ = ing.normalize_observations(read_table(spark, folder, f"{kind.name}_observations"), kind)
    clean = ing.ok_run_dates(ing.run_outcomes(read_table(spark, folder, "crawl_markers"), kind)).collect()
    state, seen, found = {}, set(), []
    for r in valid.orderBy("seq").collect():
        day, region, price = state.get(r.house_id, (None, None, None))
        if r.seq in seen or day and r.record_date < day:
            continue
        seen.add(r.seq)
        fresh = day is None or any(c.region == region and day < c.run_date < r.record_date for c in clean)
        if fresh or r[kind.price] != price:
            found.append((r.seq, r.house_id, r.record_date, None if fresh else price, r[kind.price]))
        state[r.house_id] = (r.record_date, r.region, r[kind.price])
    return found


def data_files(stream, name):
    return [f for _, _, files in os.walk(stream.path(name)) for f in files if f.endswith(".parquet")]


@pytest.mark.parametrize("kind", [ing.SALE, ing.RENT], ids=["sale", "rent"])
def test_price_changes_take_no_texts_through_the_state(spark, sf0001, tmp_path, kind):
    stream = CrawlStream(spark, kind, sf0001, str(tmp_path), ()).follow_houses()
    assert set(stream.read("houses").columns).isdisjoint({"title", "community", "layout", "observed_at"})
    assert sorted(map(tuple, stream.changes().collect())) == sorted(plain_changes(spark, sf0001, kind))


def test_observations_are_checked_in_one_pass(spark, sf0001):
    for kind in (ing.SALE, ing.RENT):
        rows = read_table(spark, sf0001, f"{kind.name}_observations")
        valid, invalid = ing.normalize_observations(rows, kind)
        checked = ing.checked_observations(rows, kind)
        assert same(checked, valid.withColumn("reason", F.lit(None).cast("string")).unionByName(invalid))
        assert checked._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_one_step_takes_many_houses_and_goes_on_from_its_state():
    """Made-up sightings of 3,000 houses that share a state, the second half with a replayed row and one of an earlier day."""

    class State:
        exists = False

        def update(self, value):
            self.exists, self.get = True, value

    def rows(*sightings):
        found = [(f"h{h}", seq * 3000 + h, day, "r", price) for h in range(3000) for seq, day, price in sightings]
        return iter([pd.DataFrame(found, columns=["house_id", "seq", "day", "region", "rent_price"])])

    state, step = State(), follow_sightings(("rent_price",))
    shown = ["seq", "prev_day", "prev_price", "first_day", "moved", "latest"]

    def of_house_7(tables):
        found = pd.concat(tables)
        assert found["house_id"].nunique() == 3000
        found = found.loc[found["house_id"] == "h7", shown].astype(object)
        return found.where(found.notna(), None).values.tolist()

    first = of_house_7(step((0,), rows((1, 11, 5.0), (0, 10, 5.0), (2, 12, 6.0)), state))
    assert first == [[7, None, None, 10, True, False], [6007, 11, 5.0, 10, True, True]]
    assert list(step((0,), rows((2, 12, 6.0)), state)) == []
    second = of_house_7(step((0,), rows((2, 12, 6.0), (3, 9, 1.0), (4, 13, 6.0), (5, 15, 6.0)), state))
    assert second == [[15007, 13, 6.0, 9, True, True]]


def plain_watchlist(edits):
    """Active entries and their criteria after applying edits in order."""
    entries = {}
    for e in sorted(edits, key=lambda e: (e.changed_at, e.change_id)):
        name = (e.community or "").strip()
        if e.op == "add" and name:
            try:
                criteria = json.loads(e.criteria_json)
            except (TypeError, ValueError):
                criteria = {}
            entries[name] = [entries.get(name, [True])[0], criteria if isinstance(criteria, dict) else {}]
        elif e.op == "update" and name in entries and e.is_active is not None:
            entries[name][0] = e.is_active
        elif e.op == "delete":
            entries.pop(name, None)
    return {name: criteria for name, (active, criteria) in entries.items() if active}


def plain_alerts(spark, folder):
    valid, _ = ing.normalize_observations(read_table(spark, folder, "rent_observations"), ing.RENT)
    rows = {r.seq: r for r in valid.collect()}
    edits, found = read_table(spark, folder, "watchlist_changes").collect(), []
    for seq, house_id, _, old, new in plain_changes(spark, folder, ing.RENT):
        r = rows[seq]
        wanted = plain_watchlist([e for e in edits if e.changed_at <= r.observed_at]).get(r.community)
        if wanted is None or new <= 0 or old is not None and new >= old:
            continue
        let, layout, most = (str(wanted.get(c) or "") for c in ("rent_type", "layout", "max_price"))
        if (not let or r.rent_type == let) and r.layout.startswith(layout) and (not most or new <= float(most)):
            found.append((seq, house_id, r.community, r.observed_at, "new" if old is None else "cut", old, new))
    return sorted(found)
