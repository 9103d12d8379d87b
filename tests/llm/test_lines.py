import random

from roofline.llm.lines import without_repeats
from tests.llm.corpora import ODD, documents, words


def plain_cut(texts, least):
    """Every run of enough words, however long, in reading order; a run seen before is cut."""
    seen, kept = set(), []
    for text in texts:
        raw = (text or "").split("\n")
        at = [k for k, line in enumerate(raw) if line.encode().split()]
        cut = set()
        for a in range(len(at)):
            for b in range(a, len(at)):
                run = tuple(raw[k] for k in at[a : b + 1])
                if sum(len(line.encode().split()) for line in run) >= least:
                    if run in seen:
                        cut |= set(range(at[a], at[b] + 1))
                    seen.add(run)
        kept.append(text if text is None else "\n".join(line for k, line in enumerate(raw) if k not in cut))
    return kept


def test_repeated_runs_match_a_plain_scan(spark):
    pick = random.Random(3)
    lines = [words(k, pick.randint(1, 9)) for k in range(12)] + ["", " "]
    texts = ["\n".join(pick.choice(lines) for _ in range(pick.randint(1, 40))) for _ in range(60)] + ODD
    found = without_repeats(documents(spark, texts), min_words=10).orderBy("doc_id").collect()
    assert [r.text for r in found] == plain_cut(texts, 10)
    assert all(r.items == "mine" and r.n_words == -1 for r in found)


def test_short_last_lines_of_a_repeated_run_go_with_it(spark):
    run = [words(1, 60), words(2, 20), words(3, 10)]
    texts = ["\n".join(run), "\n".join([words(4, 5), *run, words(5, 5)]), "\n".join(run)]
    found = without_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.text, r.lines_cut) for r in found] == [(texts[0], 0), (f"{words(4, 5)}\n{words(5, 5)}", 3), ("", 3)]


def test_passage_in_many_documents_stays_once(spark):
    passage = words(99, 55)
    texts = [f"{words(k, 20)}\n{passage}\n{words(100 + k, 20)}" for k in range(30)]
    found = without_repeats(documents(spark, texts)).collect()
    assert [r.doc_id for r in found if passage in r.text] == [0]
    assert all(words(100 + r.doc_id, 20) in r.text for r in found)
    assert without_repeats(documents(spark, texts).limit(0)).count() == 0
