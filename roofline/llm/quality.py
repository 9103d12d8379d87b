"""Document quality from weak rules whose reliability is estimated from the corpus itself.

Every rule looks at a trait of a text and votes that the text is bad, that it is good,
or abstains. How often a rule is right is not known beforehand:
expectation-maximisation estimates it from how the rules agree, and a document is kept
if it is probably good given all its votes. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import exp, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofline.session import materialize

BLANKS = r"[\x20\x09-\x0D]+"
BAD, ABSTAIN, GOOD = -1, 0, 1


class Rule(NamedTuple):
    """SQL conditions on a text's counts under which the rule votes bad or good; else it abstains."""

    name: str
    bad: str = "false"
    good: str = "false"


RULES = (
    Rule("repeated phrases", bad="n_repeat_words >= 0.3 * n_words"),
    Rule("repeated lines", bad="n_dup_lines >= 0.3 * n_lines"),
    Rule("symbols", bad="n_symbols >= 0.15 * n_words"),
    Rule("capitals", bad="n_capitals >= 0.3 * word_chars"),
    Rule("word length", bad="word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("plain writing", good="n_symbols <= 0.03 * n_words AND n_capitals <= 0.12 * word_chars"),
)


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of three that occurs twice or more in the same text.

    Runs are sorted by hash, so equal ones become neighbours; their places, in order
    again, tell how many words their union covers.
    """
    run = lambda word, k: F.struct(F.xxhash64(word, F.get(words, k + 1), F.get(words, k + 2)).alias("run"), k.alias("at"))
    runs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), run)
    ordered = F.sort_array(runs)
    same = lambda runs, x, k: F.coalesce(x["run"] == F.get(runs, k)["run"], F.lit(False))
    twice = _let(ordered, lambda o: F.filter(o, lambda x, k: same(o, x, k + 1) | same(o, x, k - 1)))
    places = F.sort_array(F.transform(twice, lambda x: x["at"]))
    gaps = _let(places, lambda p: F.transform(p, lambda at, k: F.least(F.coalesce(F.get(p, k + 1) - at, F.lit(3)), F.lit(3))))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once though it is used several times."""
    return F.transform(F.array(value), body)[0]


def traits(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as a column ``doc`` of whole rows, with the counts that the rules judge.

    n_words and word_chars count words (runs of anything but ASCII white space) and
    their characters, n_symbols the characters #*$%&|<>, n_capitals upper-case letters,
    n_lines the lines with a word, n_dup_lines those equal to an earlier one, and
    n_repeat_words the words in repeated runs of three. All are 0 for a missing text.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    trimmed = F.regexp_replace("text", rf"\A{BLANKS}|{BLANKS}\z", "")
    split = rows.select(
        "doc",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.char_length(F.regexp_replace("text", r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
    )
    return split.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_capitals",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def votes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The rules' votes on a row of ``traits``, in order."""
    return F.array(*[F.expr(f"CASE WHEN {r.bad} THEN {BAD} WHEN {r.good} THEN {GOOD} ELSE {ABSTAIN} END") for r in rules])


def posteriors(patterns: Mapping[tuple[int, ...], int], rounds: int = 50, trust: float = 0.9) -> dict[tuple[int, ...], float]:
    """How probably a document with each pattern of votes is good, by expectation-maximisation.

    ``patterns`` has the number of documents per pattern. A rule's accuracy is the share
    of its votes that are right, ``trust`` to begin with. In turn, the accuracies give
    each pattern's probability, with even odds before any vote, and the probabilities
    give the accuracies: a rule that others often outvote ends up with little weight.
    """
    accuracy = [trust] * max(map(len, patterns), default=0)
    good: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        weight = [log(a / (1 - a)) for a in accuracy]
        good = {p: 1 / (1 + exp(-sum(v * w for v, w in zip(p, weight, strict=True)))) for p in patterns}
        for rule in range(len(accuracy)):
            cast = [(n, good[p] if p[rule] == GOOD else 1 - good[p]) for p, n in patterns.items() if p[rule] != ABSTAIN]
            # ten votes' worth of the first trust keep every accuracy off 1; no rule counts as worse than a guess
            right = (10 * trust + sum(n * share for n, share in cast)) / (10 + sum(n for n, _ in cast))
            accuracy[rule] = max(0.5, right)
    return good


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", whole: bool = False) -> DataFrame:
    """Each document's counts, votes, base_failed, quality (0 to 1) and kept.

    base_failed holds for texts of under 50 words, or with over half of their words in
    repeated runs; these are never kept and take no part in the estimate. The others
    are kept if their quality is at least 0.5. Column ``doc`` holds the row as it was,
    reduced to its doc_id unless ``whole`` is set. Missing and empty texts fail the
    base rules; repeated rows are judged alike; an empty table gives an empty result.

    The votes are written once; only the number of documents per pattern of votes, of
    which there are at most three to the power of the rules, reaches the driver.
    """
    found = traits(docs, text).withColumn("votes", votes(rules))
    if not whole:
        found = found.withColumn("doc", F.struct(F.col("doc.doc_id").alias("doc_id")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stored = materialize(found.withColumn("base_failed", failed), "quality")
    counts = stored.where("NOT base_failed").groupBy("votes").count().collect()
    quality = posteriors({tuple(r["votes"]): r["count"] for r in counts})
    known = [F.when(F.col("votes") == F.array(*map(F.lit, p)), F.lit(q)) for p, q in sorted(quality.items())]
    probability = F.when(~F.col("base_failed"), F.coalesce(*known, F.lit(0.0))).otherwise(0.0)
    return stored.withColumn("quality", probability).withColumn("kept", F.col("quality") >= 0.5)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules together take for good, with all their columns."""
    return judged(docs, whole=True).where("kept").select("doc.*")
