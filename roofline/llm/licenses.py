"""Find licence notices in files with a positional index over rare licence words.

Every notice template is looked up by its highest-IDF words: a file's occurrences of
those words are matched with their postings, occurrences that agree on the notice's
position relative to the file name a candidate, and a candidate counts once the
notice's mandatory key phrases stand where that position puts them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofline.llm.words import document_counts, plain_words, raw_texts

# Plain phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


class Notice(NamedTuple):
    label: str
    text: str
    key_phrases: tuple[str, ...]


# Public licence notices, each with the phrases that must be present for it to count.
NOTICES = (
    Notice("mit", "Released under the MIT License", ("mit license",)),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software",
        ("permission is hereby granted free of charge", "without restriction"),
    ),
    Notice("apache", "Licensed under the Apache License, Version 2.0", ("apache license",)),
    Notice(
        "gpl",
        "This work is licensed under the GNU General Public License, version 3",
        ("gnu general public license",),
    ),
    Notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        ("free software", "general public license"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        ("redistribution and use in source and binary forms",),
    ),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license",)),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Notice(
        "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        ("creative commons attribution noncommercial",),
    ),
    Notice("all-rights-reserved", "All rights reserved", ("all rights reserved",)),
)


def starts(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Where ``phrase`` stands in ``words`` without gaps."""
    return [k for k in range(len(words) - len(phrase) + 1) if words[k : k + len(phrase)] == phrase]


class LicenceIndex:
    """Postings of the rare words of phrases and notices."""

    def __init__(self, notices: tuple[Notice, ...], phrases: dict[str, str], counts: dict[bytes, int], rare_words: int):
        rarity = lambda w: (counts.get(w, 0), w)
        self.phrases: dict[bytes, list[tuple[int, list[bytes], str]]] = {}
        for phrase, label in phrases.items():
            words = plain_words(phrase.encode())
            rare = min(words, key=rarity)
            self.phrases.setdefault(rare, []).append((words.index(rare), words, label))
        self.notices = []
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        for k, notice in enumerate(notices):
            words = plain_words(notice.text.encode())
            keys = [(at, p) for p in (plain_words(x.encode()) for x in notice.key_phrases) for at in starts(words, p)[:1]]
            chosen = sorted(set(words), key=rarity)[:rare_words]
            self.notices.append((notice.label, words, keys, min(2, len(chosen))))
            for at, word in enumerate(words):
                if word in chosen:
                    self.postings.setdefault(word, []).append((k, at))
        self.wanted = frozenset(self.phrases) | frozenset(self.postings)

    def scan(self, words: list[bytes]) -> dict:
        """Phrase places, notices in place and the largest share of a notice's words found in place."""
        places: list[int] = []
        base: set[str] = set()
        aligned: Counter[tuple[int, int]] = Counter()
        for at in [k for k, w in enumerate(words) if w in self.wanted]:
            for offset, phrase, label in self.phrases.get(words[at], ()):
                start = at - offset
                if start >= 0 and words[start : start + len(phrase)] == phrase:
                    places.append(start)
                    base.add(label)
            for notice, offset in self.postings.get(words[at], ()):
                aligned[notice, at - offset] += 1
        labels, score = set(base), 0.0
        for (k, start), agreeing in aligned.items():
            label, notice, keys, least = self.notices[k]
            if agreeing < least or any(start + at < 0 or words[start + at : start + at + len(p)] != p for at, p in keys):
                continue
            there = sum(0 <= start + j < len(words) and words[start + j] == w for j, w in enumerate(notice))
            labels.add(label)
            score = max(score, there / len(notice))
        return {
            "n_words": len(words),
            "n_base": len(places),
            "first_word": min(places, default=None),
            "last_word": max(places, default=None),
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(labels)),
            "score": max(score, 0.5 * bool(base)),
        }


FIELDS = {
    "n_words": pa.int64(),
    "n_base": pa.int64(),
    "first_word": pa.int64(),
    "last_word": pa.int64(),
    "base_labels": pa.string(),
    "labels": pa.string(),
    "score": pa.float64(),
}


def licences(
    files: DataFrame,
    notices: tuple[Notice, ...] = NOTICES,
    phrases: dict[str, str] = PHRASES,
    rare_words: int = 6,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The licences named or stated in each file's whole text.

    Returns (doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score) per row. n_base counts the places where one of ``phrases`` stands word for
    word; first_word and last_word are the smallest and largest word such a place
    starts at, NULL without one. labels adds those of ``notices`` found in place, in
    part or whole. Both label lists are distinct, sorted and comma-joined, '' if none.
    score is the largest share of a notice's words found in place, at least 0.5 with
    a phrase and 0 without anything. Words are compared in lower case, without
    punctuation. Missing and empty texts have 0 words and no licence. Repeated rows are
    returned as often as they occur; extra columns are left out.

    A notice is looked up by the ``rare_words`` of its words that the fewest files hold.
    """
    vocabulary = {w for x in (*phrases, *(n.text for n in notices)) for w in plain_words(x.encode())}
    index = LicenceIndex(notices, phrases, document_counts(files, vocabulary, text), rare_words)

    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([index.scan(plain_words(raw)) for raw in raw_texts(column)], pa.struct(list(FIELDS.items())))

    kind = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    found: Column = F.arrow_udf(scan, f"struct<{kind}>")(F.col(text))
    return files.select(F.col(doc_id).alias("doc_id"), found.alias("found")).select("doc_id", "found.*")
