"""Word splitting on raw UTF-8 and corpus counts of a bounded vocabulary."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keeps 0-9, a-z and every non-ASCII byte, lower-cases A-Z, and turns the rest into blanks.
WORD_BYTES = bytes(
    b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of digits, a-z and non-ASCII characters; none for a missing text."""
    return text.translate(WORD_BYTES).split() if text else []


def raw_texts(batch: pa.Array) -> list[bytes | None]:
    """A text column's values as UTF-8 bytes, without building Python strings."""
    return batch.cast(pa.large_binary()).to_pylist()


def document_counts(docs: DataFrame, vocabulary: Iterable[bytes], text: str = "text") -> dict[bytes, int]:
    """In how many documents each word of ``vocabulary`` occurs, counted over every row.

    The result has at most one entry per vocabulary word, so its size follows the
    vocabulary and not the corpus; words that no document holds are missing.
    """
    wanted = frozenset(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for raw in raw_texts(batch.column(0)):
                seen.update(wanted.intersection(plain_words(raw)))
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())}
        )

    partial = docs.select(F.col(text)).mapInArrow(count, "word binary, n long")
    return {bytes(r.word): r.n for r in partial.groupBy("word").agg(F.sum("n").alias("n")).collect()}
