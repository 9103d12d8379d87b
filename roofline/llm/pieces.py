"""SentencePiece encoding and decoding of whole texts in a bounded window.

A text is read left to right. For each position the search keeps the one piece with
which the best segmentation of everything before ends: a piece may follow another
only if merging the two characters by characters, best vocabulary score first, gives
back exactly these two pieces. Following the kept pieces backwards from every
position that later pieces can still start from, the paths soon meet; everything
before that boundary is final and is given out. So memory stays within a few piece
lengths however long the text, and the ids are those of the model's own encoder.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANK = "▁"
LATIN = "0-9A-Za-z\u00c0-\u024f"
WORD = re.compile(f"{BLANK}+[^{BLANK}\n{LATIN}]*[{LATIN}]*|[^{BLANK}\n{LATIN}]+[{LATIN}]*|[{LATIN}]+|\n")
CACHED = 400_000  # short texts remembered by a worker process, about 0.1 GB
SHORT = 48
ROWS_AT_ONCE = 128


class PieceModel:
    """Vocabulary of a SentencePiece model with byte fallback, for pieces made by pair merges.

    Blanks become U+2581 and one is put in front of a text, as in the models this reads
    (identity normalisation). A character without a piece of its own is given as the
    ids of its UTF-8 bytes.
    """

    def __init__(self, model: bytes):
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(own.get_piece_size())
        self.byte_ids = {int(own.id_to_piece(k)[3:5], 16): k for k in ids if own.is_byte(k)}
        plain = [k for k in ids if not (own.is_byte(k) or own.is_control(k) or own.is_unknown(k) or own.is_unused(k))]
        self.ids = {own.id_to_piece(k): k for k in plain}
        self.scores = {own.id_to_piece(k): own.get_score(k) for k in plain}
        self.longest = max(map(len, self.ids), default=1)
        # every beginning of a piece, and whether it is a piece itself
        self.beginnings = {p[:k]: False for p in self.ids for k in range(1, len(p))} | dict.fromkeys(self.ids, True)
        inner = {a + b for p in self.ids for a, b in pairwise(p)}
        self.words_apart = all(len(WORD.findall(pair)) == 1 for pair in inner)
        self.bytes_of = {k: bytes([b]) for b, k in self.byte_ids.items()}
        self.bytes_of |= {k: p.replace(BLANK, " ").encode() for p, k in self.ids.items()}
        # piece -> piece -> whether the second may follow the first; at most the vocabulary's pairs
        self.follows: dict[str, dict[str, bool]] = defaultdict(dict)
        self.words: dict[str, tuple[int, ...]] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text: neighbours are merged, best score first and leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max(
                ((self.scores.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(pairwise(parts))), default=(-np.inf, 0)
            )
            if score == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether the two pieces stay apart and whole when their text is merged ('' before: at the start)."""
        return self.merged(before + piece) == ([before, piece] if before else [piece])

    def spell(self, pieces: list[str]) -> list[int]:
        found: list[int] = []
        for piece in pieces:
            if (k := self.ids.get(piece)) is None:
                found += [self.byte_ids[b] for b in piece.encode()]
            else:
                found.append(k)
        return found

    def search(self, text: str) -> Iterator[list[int]]:
        """Ids of ``text`` in order, given out as soon as no later character can change them."""
        ends: dict[int, str] = {0: ""}
        done, size, known = 0, len(text), self.beginnings
        for start in range(size):
            after = self.follows[ends[start]]
            stop = start + 1
            piece = text[start]
            if piece not in self.ids:
                ends[stop] = piece
            while (whole := known.get(piece)) is not None:
                if whole and stop not in ends:
                    if (fits := after.get(piece)) is None:
                        fits = after[piece] = self.may_follow(ends[start], piece)
                    if fits:
                        ends[stop] = piece
                if stop == size:
                    break
                stop += 1
                piece = text[start:stop]
            if start - done >= 4 * self.longest:
                # pieces still to come start after `start`; the paths behind those ends meet at one boundary
                alive = {k for k in ends if k > start}
                while len(alive) > 1:
                    last = max(alive)
                    alive.discard(last)
                    alive.add(last - len(ends[last]))
                if (meet := alive.pop()) > done:
                    yield self.spell(self.path(ends, done, meet))
                    ends = {k: p for k, p in ends.items() if k >= meet}
                    done = meet
        yield self.spell(self.path(ends, done, len(text)))

    @staticmethod
    def path(ends: dict[int, str], start: int, stop: int) -> list[str]:
        pieces: list[str] = []
        while stop > start:
            pieces.append(ends[stop])
            stop -= len(ends[stop])
        return pieces[::-1]

    def encode(self, text: str | None) -> list[int] | None:
        """The ids of a text; [] for an empty one and None for a missing one.

        Where no piece spans the boundary before a blank, around a line break or behind a
        word, all paths meet there, so words are searched one by one and the ids of short ones
        remembered.
        """
        if not text:
            return None if text is None else []
        found: list[int] = []
        known = self.words.get
        text = BLANK + text.replace(" ", BLANK)
        for word in WORD.findall(text) if self.words_apart else [text]:
            if (ids := known(word)) is None:
                ids = tuple(k for part in self.search(word) for k in part)
                if len(word) <= SHORT and len(self.words) < CACHED:
                    self.words[word] = ids
            found += ids
        return found

    def decode(self, ids: list[int] | None) -> str | None:
        """The text of ``ids``, without the blank in front."""
        if ids is None:
            return None
        raw = b"".join(map(self.bytes_of.__getitem__, ids))
        return raw.decode("utf-8", "replace").removeprefix(" ")


def read_model(spark: SparkSession, path: str) -> Broadcast[dict]:
    """A model file's content, read on the driver, for ``encode`` and ``decode``."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast({"file": file.read()})


def built(model: Broadcast[dict]) -> PieceModel:
    """The vocabulary, built once in each worker process, so that remembered words outlast a task."""
    held = model.value
    if "pieces" not in held:
        held["pieces"] = PieceModel(held["file"])
    return held["pieces"]


def encode(text: Column, model: Broadcast[dict]) -> Column:
    """Ids of each text under a SentencePiece model; NULL stays NULL and '' gives no ids."""

    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = slices(column)
            yield pa.concat_arrays([lists([built(model).encode(t) for t in part]) for part in parts])

    return F.arrow_udf(batches, "array<int>")(text)


def slices(column: pa.Array) -> Iterator[list]:
    """A column's values in lists of a few rows, at least one, so that few are Python objects at a time."""
    for start in range(0, max(len(column), 1), ROWS_AT_ONCE):
        yield column.slice(start, ROWS_AT_ONCE).to_pylist()


def lists(rows: list[list[int] | None]) -> pa.Array:
    """An Arrow list column, built from one flat array."""
    ends = np.cumsum([0, *(len(r) if r else 0 for r in rows)])
    flat = np.fromiter((k for r in rows if r for k in r), np.int32, int(ends[-1]))
    missing = pa.array([r is None for r in rows], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat), mask=missing)


def decode(ids: Column, model: Broadcast[dict]) -> Column:
    """The text of each id list; NULL stays NULL."""

    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = slices(column)
            yield pa.concat_arrays([pa.array([built(model).decode(row) for row in part], pa.string()) for part in parts])

    return F.arrow_udf(batches, "string")(ids)


def encoded(docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids, n_ids, round_trip) per document.

    round_trip says whether decoding the ids gives the text back; only a text that
    itself holds U+2581, which the models use for blanks, does not. A missing text has
    NULL ids and round_trip, and 0 in n_ids. Repeated rows are returned as often as they
    occur; extra columns are left out.
    """
    model = read_model(docs.sparkSession, model_path)
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("round_trip", pa.bool_())])

    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = []
            for texts in slices(column):
                pieces = built(model)
                ids = [pieces.encode(t) for t in texts]
                same = [None if t is None else pieces.decode(row) == t for t, row in zip(texts, ids, strict=True)]
                parts.append(pa.StructArray.from_arrays([lists(ids), pa.array(same, pa.bool_())], fields=list(kind)))
            yield pa.concat_arrays(parts)

    found = F.arrow_udf(batches, "struct<ids: array<int>, round_trip: boolean>")(F.col(text))
    return docs.select(F.col(doc_id).alias("doc_id"), found.alias("found")).select(
        "doc_id", "found.ids", F.coalesce(F.size("found.ids"), F.lit(0)).cast("long").alias("n_ids"), "found.round_trip"
    )
