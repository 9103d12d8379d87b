import random

import xxhash

from roofline.llm.components import components
from roofline.llm.simhash import fingerprint, near_duplicates, near_fingerprints, one_per_group
from tests.llm.corpora import ODD, documents, words


def plain_fingerprint(text, size=3):
    """The definition, bit by bit."""
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[k : k + size]) for k in range(max(1, len(found) - size + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def test_fingerprint_follows_its_definition():
    for text in [*ODD[:6], "a b", "a b c", words(1, 200), "A b C a B c a b c"]:
        assert fingerprint(text.encode() if text is not None else None) == plain_fingerprint(text)


def test_links_are_all_pairs_within_the_distance(spark):
    pick = random.Random(5)
    prints = {pick.getrandbits(64) - (1 << 63) for _ in range(30)}
    for p in list(prints):
        for n in (1, 2, 3):
            other = p % (1 << 64)
            for bit in pick.sample(range(64), n):
                other ^= 1 << bit
            prints.add(other - (1 << 64) if other >> 63 else other)
    rows = list(enumerate(sorted(prints)))
    for distance in (0, 1, 2, 3):
        found = near_fingerprints(spark.createDataFrame(rows, "id long, fingerprint long"), distance)
        expected = {(a, b) for a, x in rows for b, y in rows if a > b and ((x ^ y) % (1 << 64)).bit_count() <= distance}
        assert {tuple(r) for r in found.collect()} == expected


def test_components_reach_along_paths(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, 50), (70, 100), (5, 5)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 1 for k in range(1, 41)} | {50: 50, 70: 50, 100: 50}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_with_odd_rows(spark):
    docs = documents(spark, [*ODD, words(1, 80), words(1, 80), words(2, 80)])
    groups = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[4] == 3
    assert groups[9] == groups[10] == 9 and groups[11] == 11
    kept = one_per_group(docs.unionByName(docs.where("doc_id = 9")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values())) and kept.columns == docs.columns
    assert near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_both_stay(spark):
    texts = [(7, words(1, 80)), (7, words(2, 80)), (8, words(1, 80)), (9, words(2, 80)), (7, words(2, 80))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert sorted(map(tuple, one_per_group(docs).collect())) == sorted(texts[:2])
