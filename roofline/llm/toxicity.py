"""Toxic passages by maximum-scoring segment search.

Every word scores its log-odds of standing in a toxic rather than a clean text, with a
Dirichlet prior that keeps rare words near zero. Ordinary words score a little below
zero, so a passage's sum only rises where toxic words are dense enough; one linear scan
finds all passages whose sum cannot be raised by growing or cutting them. How high such
sums rise by chance follows an extreme-value law, fitted to clean texts, which turns
them into a probability that allows for the text's length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofline.llm.words import WORD_BYTES, raw_texts
from roofline.session import materialize

STEM = 4
REMEMBERED = 500_000


class Passage(NamedTuple):
    start: int
    stop: int
    score: float


def text_words(raw: bytes | None) -> list[str]:
    """Lower-cased words of a UTF-8 text."""
    return raw.translate(WORD_BYTES).decode().lower().split() if raw else []


def features(word: str) -> tuple[str, str]:
    """The word itself, and its first letters, which stand in for words never seen."""
    return word, word[:STEM] + "*"


class WordScores(dict):
    """Scores by word; a word without evidence of its own gets its stem's, or that of an ordinary word."""

    def __init__(self, known: dict[str, float], ordinary: float):
        super().__init__(known)
        self.known, self.ordinary = known, ordinary

    def __missing__(self, word: str) -> float:
        score = self.known.get(word[:STEM] + "*", self.ordinary)
        if len(self) < REMEMBERED:
            self[word] = score
        return score


def maximal_passages(scores: np.ndarray) -> list[Passage]:
    """All disjoint stretches whose sum is positive and cannot be raised by growing or cutting them.

    Only positive words can begin or end such a stretch, so just these are visited. A
    new one joins an earlier candidate if the sum is lower before that candidate and
    higher after the new word; links to the nearest candidate with a lower start keep
    the search linear.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, stop, link
    for at in np.flatnonzero(scores > 0).tolist():
        before, after, start = float(sums[at]), float(sums[at + 1]), at
        while True:
            link = len(found) - 1
            while link >= 0 and found[link][0] >= before:
                link = found[link][4]
            if link < 0 or found[link][1] >= after:
                break
            before, start = found[link][0], found[link][2]
            del found[link:]
        found.append((before, after, start, at + 1, link))
    return [Passage(start, stop, after - before) for before, after, start, stop, _ in found]


class ToxicityModel(NamedTuple):
    """Word scores and what they amount to.

    The highest sum in a clean text of n words follows P(sum > s) = 1 - exp(-k n exp(-rate s)).
    Such chances are even among clean texts and near zero among toxic ones, where their
    density is bend * chance ** (bend - 1); ``prior`` is the share of toxic texts.
    """

    known: dict[str, float]
    ordinary: float
    rate: float = 1.0
    k: float = 1.0
    prior: float = 0.1
    bend: float = 0.2

    def chance(self, passages: list[Passage], n: int) -> float:
        """How probably a clean text of n words has passages like the best ones of these.

        For r passages together, the law of the sum of the r highest scores holds; the
        least probable r counts, at the price of having tried several.
        """
        least, total, log_n = 1.0, 0.0, math.log(self.k * max(n, 1))
        for r, p in enumerate(sorted(passages, key=lambda p: -p.score), 1):
            excess = self.rate * p.score - log_n
            if r > 1 and excess <= 0:
                break
            total += excess
            if r == 1:
                chance = -math.expm1(-math.exp(min(50.0, -total)))
            else:
                chance = math.exp(min(0.0, -total + (r - 1) * math.log(max(total, 1e-9)) - math.lgamma(r + 1) - math.lgamma(r)))
            least = min(least, chance * 2 ** (r - 1))
        return max(least, 1e-300)

    def judge(self, words: list[str], scores: WordScores) -> tuple[float, list[Passage]]:
        """The probability that a text is toxic, and its passages that chance makes under 1 in 20 clean texts."""
        passages = maximal_passages(np.fromiter(map(scores.__getitem__, words), float, len(words)))
        chance = self.chance(passages, len(words))
        clear = [p for p in passages if self.chance([p], len(words)) < 0.05]
        odds = self.prior / (1 - self.prior) * self.bend * chance ** (self.bend - 1)
        return odds / (1 + odds), clear


def word_scores(
    counts: DataFrame, lines: tuple[int, int], prior_weight: float = 30.0, least_ratio: float = 20.0, least_odds: float = 1.5
) -> DataFrame:
    """(feature, odds): log-odds of each telling feature from the number of clean and toxic lines that hold it.

    ``counts`` has (feature, clean, foul). The Dirichlet prior adds ``prior_weight`` lines on
    each side, with the feature as frequent as overall. A feature is left out unless its
    log-likelihood ratio against equal frequency reaches ``least_ratio`` and its log-odds
    ``least_odds``: toxic words are rare among the clean, while small shifts follow topic
    and language.
    """
    overall = (F.col("clean") + F.col("foul")) / F.lit(max(sum(lines), 1))
    sides = [(F.col(c), F.lit(float(total))) for c, total in zip(("clean", "foul"), lines, strict=True)]
    ratio = sum((F.when(n > 0, 2 * n * F.log(n / (overall * total))).otherwise(0) for n, total in sides), F.lit(0.0))
    clean, foul = ((n + prior_weight * overall) / (total + prior_weight) for n, total in sides)
    scored = counts.withColumns({"ratio": ratio, "odds": F.log(foul / clean)})
    return scored.where((F.col("ratio") >= least_ratio) & (F.abs("odds") >= least_odds)).select("feature", "odds")


def fit(docs: DataFrame, labels: DataFrame, rows: int = 5000, ordinary: float = -0.05) -> ToxicityModel:
    """A model from at most ``rows`` clean and ``rows`` toxic documents.

    ``labels`` has (doc_id, toxic); the rows are picked by a hash of their id. A line
    that several of them share counts once, so copied texts carry no extra weight. Every
    word and stem that differs clearly between them makes the model; any other word scores
    ``ordinary``, so that toxic words add up where they make a few in a hundred. Rows without
    a label or text are passed over; with only one kind of label every text scores the same.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(rows))
    chosen = known.groupBy("toxic", slot.alias("slot")).agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic")
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    sample = materialize(texts.select("toxic", "text"), "toxicity-sample")
    lines = sample.select("toxic", F.explode(F.split("text", "\n")).alias("line")).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[int, str]] = Counter()
        for batch in batches:
            for toxic, raw in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1)), strict=True):
                seen.update({(toxic, f) for word in text_words(raw) for f in features(word)})
        sides, names = zip(*seen, strict=True) if seen else ((), ())
        yield pa.RecordBatch.from_pydict(
            {"toxic": pa.array(sides, pa.int32()), "feature": pa.array(names, pa.string()), "n": pa.array(list(seen.values()), pa.int64())}
        )

    side = lambda k: F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0))
    table = materialize(
        lines.mapInArrow(count, "toxic int, feature string, n long").groupBy("feature").agg(side(0).alias("clean"), side(1).alias("foul")),
        "toxicity-words",
    )
    held = {r.toxic: r["count"] for r in lines.groupBy("toxic").count().collect()}
    telling = word_scores(table, (held.get(0, 0), held.get(1, 0))).collect()
    model = ToxicityModel({r.feature: r.odds for r in telling}, ordinary)
    n = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    prior = (n.get(1, 0) + 1) / (sum(n.values()) + 2)
    tops = sample.select("toxic", passages_of(F.col("text"), model).alias("found")).select("toxic", "found.*").collect()
    clean = [(r.n, max(r.scores, default=0.0)) for r in tops if r.toxic == 0 and r.n]
    rate, k = extreme_value_law([n for n, _ in clean], [s for _, s in clean])
    model = model._replace(rate=rate, k=k, prior=prior)
    chances = [math.log(model.chance([Passage(0, 0, s) for s in r.scores], r.n)) for r in tops if r.toxic == 1]
    return model._replace(bend=min(1.0, (1 + len(chances)) / (1 / model.bend - sum(chances))))


def passages_of(text: Column, model: ToxicityModel) -> Column:
    """struct(n, scores): a text's words and the sums of its passages."""

    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = WordScores(model.known, model.ordinary)
        for column in columns:
            rows = []
            for words in map(text_words, raw_texts(column)):
                found = maximal_passages(np.fromiter(map(scores.__getitem__, words), float, len(words)))
                rows.append({"n": len(words), "scores": [p.score for p in found]})
            yield pa.array(rows, pa.struct([("n", pa.int64()), ("scores", pa.list_(pa.float64()))]))

    return F.arrow_udf(batches, "struct<n: long, scores: array<double>>")(text)


def extreme_value_law(sizes: list[int], tops: list[float]) -> tuple[float, float]:
    """The most likely (rate, k) for the highest sums of clean texts of these sizes.

    For a given rate, k n exp(-rate s) is exponential with mean 1, which gives k. The
    rate is at most 1, its value for exact log-odds.
    """
    if not sizes:
        return 1.0, 1.0
    n, s = np.array(sizes, float), np.array(tops)

    def fit_k(rate: float) -> tuple[float, float]:
        e = n * np.exp(-rate * s)
        k = len(n) / e.sum()
        return float(len(n) * math.log(rate * k) + np.log(e).sum() - k * e.sum()), k

    rate = max(np.linspace(0.2, 1.0, 41), key=lambda r: fit_k(r)[0])
    return float(rate), float(fit_k(rate)[1])


def toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score, passages) per document, from its whole text.

    score is the probability that the text is toxic; passages lists its significant
    ones as (start, stop, score) in words. Missing and empty texts get the share of
    toxic texts at most, and no passage. Repeated rows are returned as often as they
    occur; extra columns are left out.
    """

    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = WordScores(model.known, model.ordinary)
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())])
        for column in columns:
            rows = []
            for raw in raw_texts(column):
                score, passages = model.judge(text_words(raw), scores)
                rows.append({"score": score, "passages": [p._asdict() for p in passages]})
            yield pa.array(rows, pa.struct([("score", pa.float64()), ("passages", pa.list_(span))]))

    kind = "struct<score: double, passages: array<struct<start: long, stop: long, score: double>>>"
    found = docs.select(F.col(doc_id).alias("doc_id"), F.arrow_udf(batches, kind)(F.col(text)).alias("found"))
    return found.select("doc_id", "found.*")
