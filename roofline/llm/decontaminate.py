"""Find benchmark passages in documents by a prefix-filtered containment join.

A benchmark item occurs in a document where one of its windows of consecutive words
does. All words of a window must match, so the window's rarest word is a sufficient
join prefix: documents are searched for those rare words only, positions fix where
the window would have to start and end, and the whole window is then compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofline.llm.words import document_counts, plain_words, raw_texts
from roofline.session import materialize

Window = tuple[bytes, ...]
# word -> (offset of the word in the window, window length) -> window -> items that hold it
Index = dict[bytes, dict[tuple[int, int], dict[Window, list[str]]]]

HITS = "n_words long, spans array<struct<start: long, stop: long>>, items array<string>"


def item_windows(items: DataFrame, size: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct (words, item): every run of ``size`` words of each item; a shorter item is one window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, owners = [], []
            for raw, item in zip(raw_texts(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                words = plain_words(raw)
                for k in range(max(len(words) - size + 1, min(len(words), 1))):
                    runs.append(b" ".join(words[k : k + size]))
                    owners.append(item)
            yield pa.RecordBatch.from_pydict({"words": pa.array(runs, pa.binary()), "item": pa.array(owners, pa.string())})

    return items.select(F.col(text), F.col(item_id).cast("string")).mapInArrow(cut, "words binary, item string").distinct()


def rare_word_index(windows: list[tuple[bytes, str]], counts: dict[bytes, int]) -> Index:
    """Each window under its rarest word, by the number of documents that hold the word, ties by the word itself."""
    index: Index = {}
    for run, item in windows:
        words = tuple(run.split())
        rare = min(words, key=lambda w: (counts.get(w, 0), w))
        index.setdefault(rare, {}).setdefault((words.index(rare), len(words)), {}).setdefault(words, []).append(item)
    return index


def find(words: list[bytes], index: Index) -> tuple[list[tuple[int, int]], list[str]]:
    """Merged (start, stop) spans of ``words`` that occurrences of windows cover, and the items found."""
    spans: list[tuple[int, int]] = []
    items: set[str] = set()
    for at in [k for k, w in enumerate(words) if w in index]:
        for (offset, size), windows in index[words[at]].items():
            start = at - offset
            if start < 0 or start + size > len(words):
                continue
            if found := windows.get(tuple(words[start : start + size])):
                spans.append((start, start + size))
                items.update(x for x in found if x is not None)
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged, sorted(items)


def hits(text: Column, index: Index) -> Column:
    """A text's word count, the word spans that windows of ``index`` cover, and their items."""

    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct(
            [
                ("n_words", pa.int64()),
                ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                ("items", pa.list_(pa.string())),
            ]
        )
        for column in columns:
            rows = []
            for raw in raw_texts(column):
                words = plain_words(raw)
                spans, items = find(words, index)
                rows.append((len(words), [{"start": a, "stop": b} for a, b in spans], items))
            yield pa.array([dict(zip(("n_words", "spans", "items"), r, strict=True)) for r in rows], kind)

    return F.arrow_udf(search, f"struct<{HITS}>")(text)


def covered(spans: Column) -> Column:
    """How many positions the union of (start, stop) spans covers; the spans may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda s, x: F.struct(
            (s["n"] + F.greatest(x["stop"] - F.greatest(x["start"], s["upto"]), F.lit(0))).alias("n"),
            F.greatest(s["upto"], x["stop"]).alias("upto"),
        ),
        lambda s: s["n"],
    )


def window_blocks(
    docs: DataFrame, items: DataFrame, size: int, item_id: str, text: str, at_once: int
) -> list[Callable[[], Index]]:
    """Loaders of the item windows' index, in blocks of about ``at_once`` windows that a task can hold."""
    windows = materialize(item_windows(items, size, item_id, text), "item-windows")
    blocks = max(1, -(-windows.count() // at_once))

    def load(block: int) -> Index:
        mine = windows.where(F.pmod(F.xxhash64("words", "item"), F.lit(blocks)) == block)
        rows = [(bytes(r.words), r.item) for r in mine.collect()]
        return rare_word_index(rows, document_counts(docs, {w for run, _ in rows for w in run.split()}, text))

    return [partial(load, k) for k in range(blocks)]


def contamination(
    docs: DataFrame,
    items: DataFrame,
    size: int = 10,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    windows_at_once: int = 500_000,
) -> DataFrame:
    """(doc_id, n_words, n_hit, items) per document.

    n_hit counts the document's words inside any occurrence of an item window, and
    items lists the ids (as text) of the items found. Texts are compared by their
    lower-cased words. Missing and empty texts have no words and no hits, in either
    table; windows of an item without an id count as hits without naming it; repeated
    rows and repeated items change nothing else. Extra columns are left out.

    Tasks receive the item windows in blocks of about ``windows_at_once``, which bounds
    their memory for any number of items. One block is searched in a single pass over
    the documents; more blocks take a pass each, and their finds are joined by document.
    """
    blocks = window_blocks(docs, items, size, item_id, text, windows_at_once)
    mine = F.col(doc_id).alias("doc_id")
    if len(blocks) == 1:
        found = docs.select(mine, hits(F.col(text), blocks[0]()).alias("hit"))
        return found.select(
            "doc_id", "hit.n_words", covered(F.col("hit.spans")).alias("n_hit"), F.col("hit.items").alias("items")
        )
    key = F.xxhash64(F.col(doc_id), F.col(text)).alias("key")
    parts = None
    for load in blocks:
        found = docs.select(mine, key, hits(F.col(text), load()).alias("hit")).where(F.size("hit.spans") > 0)
        part = materialize(found.select("doc_id", "key", "hit.spans", "hit.items"), "item-hits")
        parts = part if parts is None else parts.unionByName(part)
    merged = parts.groupBy(F.col("doc_id").alias("of"), F.col("key").alias("hit_key")).agg(
        F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )
    words = docs.select(mine, key, hits(F.col(text), {})["n_words"].alias("n_words"))
    same = words["doc_id"].eqNullSafe(merged["of"]) & (words["key"] == merged["hit_key"])
    return words.join(merged, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce(covered(F.col("spans")), F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = 10, windows_at_once: int = 500_000) -> DataFrame:
    """The documents that hold no window of any benchmark item, with all their columns.

    Documents without a text, or without words, stay. Items beyond ``windows_at_once``
    windows are searched in several passes over what the earlier ones kept.
    """
    *first, last = window_blocks(docs, items, size, "item_id", "text", windows_at_once)
    for load in first:
        docs = materialize(docs.where(F.size(hits(F.col("text"), load())["spans"]) == 0), "clean-docs")
    return docs.where(F.size(hits(F.col("text"), last())["spans"]) == 0)
