"""Licences, benchmark passages, quality, language and toxicity on small made-up texts."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from roofline.llm import language, toxicity
from roofline.llm.decontaminate import contamination, drop_contaminated
from roofline.llm.licenses import licences
from roofline.llm.quality import BAD, GOOD, judged, keep_good, posteriors
from tests.llm.corpora import ODD, documents, words


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items, size):
    found, hit, ids = plain(text), set(), set()
    for item, passage in items:
        run = plain(passage)
        for k in range(max(len(run) - size + 1, min(len(run), 1))):
            window = run[k : k + size]
            for at in range(len(found) - len(window) + 1):
                if found[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    ids.add(str(item))
    return len(found), len(hit), sorted(ids)


def test_benchmark_windows_match_a_plain_search(spark):
    items = [(k, words(k, 12 + k)) for k in range(5)] + [(7, "Short, item"), (8, None), (9, "..."), (1, words(1, 13))]
    inside = [" ".join(words(k, 12 + k).split()[1:11]) for k in range(5)]
    texts = ODD + [f"{words(50 + k, 9)} {p.upper()}! {words(60 + k, 9)} {p}" for k, p in enumerate(inside)]
    texts += ["a short item", words(2, 14), words(80, 300)]
    docs, table = documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    expected = [plain_hits(t, items, 10) for t in texts]
    for at_once in (500_000, 4):  # one block of windows, and several
        found = contamination(docs, table, windows_at_once=at_once).orderBy("doc_id").collect()
        assert [(r["n_words"], r["n_hit"], sorted(r["items"])) for r in found] == expected
        kept = drop_contaminated(docs, table, windows_at_once=at_once)
        assert sorted(r.doc_id for r in kept.collect()) == [k for k, e in enumerate(expected) if not e[1]]
        assert kept.columns == docs.columns
    assert contamination(docs, table.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    assert contamination(docs.limit(0), table).count() == 0


def test_licence_places_and_notices(spark):
    texts = ODD + [
        "Released under the MIT License. MIT-License!",
        "Licensed under CC BY-NC 4.0.",
        "a mit b license apache mit license general public license",
        "All rights reserved",
        "rights of all are reserved",
    ]
    found = {r.doc_id: r for r in licences(documents(spark, texts)).collect()}
    n = len(ODD)
    assert all(found[k].labels == "" and found[k].first_word is None and found[k].score == 0 for k in range(n))
    assert [found[k].n_words for k in range(n)] == [len(plain(t)) for t in ODD]
    assert (found[n].n_base, found[n].first_word, found[n].last_word, found[n].labels) == (2, 3, 5, "mit")
    assert (found[n + 1].base_labels, found[n + 1].labels, found[n + 1].score) == ("", "cc-by-nc", 1.0)
    assert (found[n + 2].n_base, found[n + 2].first_word, found[n + 2].base_labels) == (2, 5, "gpl,mit")
    assert found[n + 3].labels == "all-rights-reserved" and found[n + 4].labels == ""


def test_quality_counts_match_a_plain_count(spark):
    pick = random.Random(2)
    texts = ODD + [" ".join(pick.choice("a bb ccc | # X \n".split(" ")) for _ in range(pick.randint(1, 120))) for _ in range(80)]
    for r in judged(documents(spark, texts)).collect():
        text = texts[r.doc.doc_id] or ""
        found, runs = re.findall(r"[^\x20\x09-\x0D]+", text), defaultdict(list)
        for k in range(len(found) - 2):
            runs[tuple(found[k : k + 3])].append(k)
        repeated = {k + d for at in runs.values() if len(at) > 1 for k in at for d in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.n_repeat_words, r.word_chars) == (len(found), len(repeated), sum(map(len, found)))
        assert (r.n_dup_lines, r.n_symbols) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))


def test_rules_lose_weight_when_outvoted(spark):
    quality = posteriors({(BAD, GOOD): 30, (0, GOOD): 1000, (0, 0): 5})
    assert quality[BAD, GOOD] > 0.5 and quality[0, GOOD] > 0.8
    good, junk = words(1, 300), " ".join(w + "###" for w in words(2, 300).split())
    docs = documents(spark, [good, junk, None, words(3, 20)])
    assert [tuple(r) for r in keep_good(docs).collect()] == [tuple(r) for r in docs.where("doc_id = 0").collect()]
    assert keep_good(docs.limit(0)).count() == 0


def test_languages_of_unseen_texts(spark):
    alphabets = {"aa": "abcdehilmnorst", "bb": "aeioukpwyzø", "cc": "абвгдеж"}
    rows = [(n, words(n, 60, a), lang) for i, (lang, a) in enumerate(alphabets.items()) for n in range(i * 100, i * 100 + 40)]
    model = language.fit(spark.createDataFrame([r for r in rows if r[0] % 4], "doc_id long, text string, lang string"))
    unseen = spark.createDataFrame([r for r in rows if not r[0] % 4] + [(-1, None, None), (-2, "12 %", None)], "doc_id long, text string, lang string")
    truth = {r[0]: r[2] for r in rows} | {-1: "und", -2: "und"}
    found = language.languages(unseen, model).collect()
    assert len(found) == 32 and all(r.lang_pred == truth[r.doc_id] and 0 <= r.score <= 1 for r in found)
    assert language.languages(documents(spark, ODD), model).count() == len(ODD)
    assert {r.lang_pred for r in language.languages(unseen, language.fit(unseen.limit(0))).collect()} == {"und"}


def test_language_with_a_single_row_gets_its_own_texts_only(spark):
    syllables = {
        "aa": "the ing and tion er of in re ha st",
        "bb": "que la ment le ou de es ai re st",
        "dd": "een van het ij oo ge er de in st",
    }

    def text(lang, seed, n_words=60):
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(syllables[lang].split(), k=pick.randint(1, 4))) for _ in range(n_words))

    known = [(text(lang, k), lang) for lang in ("aa", "bb") for k in range(40)] + [("12 %", "ee")]
    unseen = [(text(lang, k), lang) for lang in syllables for k in range(100, 120)]
    for n_words in (60, 15):
        model = language.fit(spark.createDataFrame([*known, (text("dd", 1, n_words), "dd")], "text string, lang string"))
        assert model.predict([t for t, _ in unseen])[0] == [lang for _, lang in unseen]


def test_phrases_follow_the_longest_matches():
    model = language.LanguageModel({"aa": "abcabd", "bb": "xyz"})
    phrases, n, letters = model.phrases(["abdabc", "xyzx", ""])
    assert phrases.tolist() == [[2, 6], [4, 2], [0, 0]] and n.tolist() == letters.tolist() == [6, 4, 0]


def test_every_letter_of_the_samples_counts():
    pick = random.Random(6)
    letters = [chr(0x4E00 + k) for k in range(300)]
    samples = {lang: "".join(pick.sample(letters * 3, 900)) for lang in ("aa", "bb")}
    texts = [samples[lang][a : a + 20] + samples["aa"][a : a + 9] + "x" for lang in samples for a in range(0, 800, 50)]

    def plain_phrases(text, sample):
        n, start = 0, 0
        while start < len(text):
            stop = start + 1
            while stop < len(text) and text[start : stop + 1] in sample:
                stop += 1
            n, start = n + 1, stop
        return n

    phrases, _, _ = language.LanguageModel(samples).phrases(texts)
    assert phrases.tolist() == [[plain_phrases(t, samples[lang]) for lang in samples] for t in texts]


def test_maximal_passages_match_a_plain_search():
    pick = random.Random(4)
    for _ in range(200):
        scores = [pick.choice([-3, -1, -1, 1, 2]) for _ in range(pick.randint(0, 14))]

        def split(lo, hi):
            spans = [(sum(scores[a:b]), a - b, -a, a, b) for a in range(lo, hi) for b in range(a + 1, hi + 1)]
            if not spans or max(spans)[0] <= 0:
                return []
            # of equal sums the shortest, so that no passage begins or ends with words that add nothing
            _, _, _, a, b = max(spans)
            return [*split(lo, a), (a, b), *split(b, hi)]

        found = toxicity.maximal_passages(toxicity.np.array(scores, float))
        assert sum(p.score for p in found) == sum(sum(scores[a:b]) for a, b in split(0, len(scores)))


def test_toxicity_of_unseen_texts(spark):
    # "grokk" and "blarg" are invented stand-ins for insults
    foul = lambda k: " ".join(w if n % 9 else ("grokk", "blarg")[n % 2] for n, w in enumerate(words(k, 80).split()))
    rows = [(k, foul(k) if k % 4 == 0 else words(k, 80)) for k in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels.where("doc_id < 160"))
    found = toxicity.toxicity(docs.where("doc_id >= 160"), model).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in found)
    assert all(bool(r.passages) == (r.doc_id % 4 == 0) for r in found)
    odd = toxicity.toxicity(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score < 0.3 and not r.passages for r in odd)
    assert toxicity.toxicity(docs, toxicity.fit(docs, labels.limit(0))).count() == 240
