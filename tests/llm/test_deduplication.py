"""Exact and near duplicates and shared passages against brute-force results."""

import hashlib
import random
from collections import defaultdict
from itertools import combinations

from documents import prose, table
from pyspark.sql import functions as F

from furrow.llm import near_dedup, shingles
from furrow.llm.common import components, keep_documents
from furrow.llm.exact_dedup import exact_groups
from furrow.llm.near_dedup import near_groups
from furrow.llm.passages import bands, shared_passages

TEXTS = {1: "Ab C", 2: "aB c", 3: None, 4: "", 5: "É", 6: "é", 7: "x" * 200_000, 8: "x" * 200_000, 9: "ab c", None: "alone"}


def _expected():
    groups = defaultdict(list)
    for i, text in TEXTS.items():
        groups[(text or "").encode().lower()].append(i)
    return {i: (max(ids, key=lambda x: x or 0), len(ids)) for ids in groups.values() for i in ids}


def test_exact_groups(spark):
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_groups(table(spark, TEXTS)).collect()}
    assert found == _expected()
    row = exact_groups(table(spark, {1: "Ab C"})).first()
    assert row.digest == hashlib.sha256(b"ab c").hexdigest() and row.kept


def test_texts_that_share_a_digest_stay_apart(spark):
    found = exact_groups(table(spark, TEXTS), digest=lambda text: F.length(text).cast("string"))
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found.collect()} == _expected()


def test_repeated_rows_and_empty_tables(spark):
    docs = table(spark, [(1, "same"), (1, "same"), (0, "same")])
    assert sorted((r.doc_id, r.kept) for r in exact_groups(docs).collect()) == [(0, False), (1, True), (1, True)]
    assert [r.doc_id for r in keep_documents(docs, exact_groups(docs).where("kept")).collect()] == [1]
    for operator in (exact_groups, near_groups, shared_passages):
        assert operator(table(spark, {})).count() == 0


def test_components_of_a_random_graph(spark):
    picked = random.Random(5)
    links = [(picked.randrange(60), picked.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 130)]
    reach = {n: n for link in links for n in link}
    for _ in reach:
        for a, b in links:
            reach[a] = reach[b] = min(reach[a], reach[b])
    alone = {a for a, b in links if a == b} - {n for a, b in links if a != b for n in (a, b)}
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {n: c for n, c in reach.items() if n not in alone}


def _shingles(text, size=2):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def test_near_groups_match_brute_force(spark):
    picked = random.Random(3)
    docs = {900: None, 901: " \n", 902: "One", 903: "one", 904: "one two"}
    for group in range(12):
        base = prose(group, 60).split()
        for copy in range(7):  # with 0 to 6 changed words, so similarities lie on both sides of 0.8
            words = list(base)
            for place in picked.sample(range(60), copy):
                words[place] = f"changed{group}x{copy}x{place}"
            docs[group * 10 + copy] = " ".join(words)
    sets = {i: _shingles(text) for i, text in docs.items()}
    reach = {i: i for i in docs}
    links = [(i, j) for i, j in combinations(docs, 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in range(8):
        for a, b in links:
            reach[a] = reach[b] = min(reach[a], reach[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_groups(table(spark, docs), 2).collect()}
    assert found == {i: (len(sets[i]), reach[i], reach[i] == i) for i in docs}


def test_large_groups_of_near_copies_make_few_candidates(spark, monkeypatch):
    picked = random.Random(11)

    def changed(members, many):
        gone = set(picked.sample(sorted(members), many))
        return (members - gone) | {picked.getrandbits(62) for _ in gone}

    base = {picked.getrandbits(62) for _ in range(600)}
    # Sets 1 to 40 are similar to set 0. Sets 41 to 80 are not quite, nor to each other.
    sets = {0: base} | {i: changed(base, 20 if i <= 40 else 90) for i in range(1, 81)}
    # Set 82 is similar to set 81 only, and that one to set 0.
    sets[81] = changed(base, 50)
    sets[82] = changed(sets[81], 60)
    confirmed, compared = shingles._confirmed, []

    def counted(pairs, *more):
        compared.append(pairs.distinct().count())
        return confirmed(pairs, *more)

    monkeypatch.setattr(shingles, "_confirmed", counted)
    keyed = spark.createDataFrame([(i, len(s), 7) for i, s in sets.items()], "id long, n long, key long")
    members = spark.createDataFrame([(i, list(s)) for i, s in sets.items()], "id long, members array<long>")
    found = shingles.similar_components(keyed, lambda ids: members.join(ids, "id", "left_semi"), 80)
    assert {r.node: r.component for r in found.collect()} == dict.fromkeys([*range(41), 81, 82], 0)
    assert compared[0] == len(sets) - 1 and compared[1] < len(sets)


def test_a_least_set_unlike_the_others_makes_few_candidates(spark, monkeypatch):
    picked = random.Random(12)

    def changed(members, many):
        return set(picked.sample(sorted(members), len(members) - many)) | {picked.getrandbits(62) for _ in range(many)}

    base = {picked.getrandbits(62) for _ in range(600)}
    # Sets 1 to 40 are not similar to each other, but all are to set 41. Sets 42 to 80 are similar to none.
    sets = {0: changed(base, 90)} | {i: changed(base, 50 if i <= 40 else 90) for i in range(1, 81)} | {41: changed(base, 10)}
    confirmed, compared = shingles._confirmed, []

    def counted(pairs, *more):
        compared.append(pairs.distinct().count())
        return confirmed(pairs, *more)

    monkeypatch.setattr(shingles, "_confirmed", counted)
    keyed = spark.createDataFrame([(i, len(s), 7) for i, s in sets.items()], "id long, n long, key long")
    members = spark.createDataFrame([(i, list(s)) for i, s in sets.items()], "id long, members array<long>")
    found = shingles.similar_components(keyed, lambda ids: members.join(ids, "id", "left_semi"), 80)
    assert {r.node: r.component for r in found.collect()} == dict.fromkeys(range(1, 42), 1)
    assert compared[0] == len(sets) - 1 and compared[1] < len(sets)


def test_full_sets_are_read_before_documents_are_shuffled(spark, monkeypatch, capsys):
    search = near_dedup.similar_components

    def explained(keyed, members, percent):
        def shown(ids):
            found = members(ids)
            found.explain()
            return found

        return search(keyed, shown, percent)

    monkeypatch.setattr(near_dedup, "similar_components", explained)
    docs = {1: prose(1, 60), 2: prose(1, 60) + " more", 3: prose(2, 60)}
    assert {r.doc_id: r.component_id for r in near_groups(table(spark, docs), 2).collect()} == {1: 1, 2: 1, 3: 3}
    plan = capsys.readouterr().out
    assert 0 < plan.index("LeftSemi") < plan.index("MapInArrow")


def test_shared_passages_leave_other_documents_alone(spark):
    passage = prose(1000, 55)
    docs = {i: f"{prose(i, 40)} {passage} {prose(100 + i, 30)}" if i % 3 == 0 else prose(i, 90) for i in range(12)}
    docs |= {50: None, 51: "", 52: "the " * 300, 53: "the " * 300, 54: prose(7777, 9), 55: prose(7777, 9)}
    rows = shared_passages(table(spark, docs)).collect()
    assert sorted(r.doc_id for r in rows) == [0, 3, 6, 9]
    assert all(r.original == 0 and r.removed == (r.doc_id > 0) for r in rows)
    for r in rows:
        assert set(docs[r.doc_id].split()[r.first_word : r.first_word + r.words]) <= set(passage.split())


def test_short_sentences_do_not_break_a_passage(spark):
    words = prose(2000, 60).replace(".", "").split()
    for end in (12, 16, 28, 32, 44, 48, 60):
        words[end - 1] += "."
    docs = {i: f"{prose(i, 33)}. {' '.join(words)} {prose(10 + i, 33)}" for i in range(3)}
    rows = shared_passages(table(spark, docs)).collect()
    assert sorted((r.doc_id, r.first_word, r.words) for r in rows) == [(i, 33, 60) for i in range(3)]


def test_passages_in_text_without_sentences(spark):
    def line(seed: int, words: int) -> str:
        return prose(seed, words).replace(".", "")

    docs = {}
    for i in range(20):
        for copy in (0, 100):
            docs[i + copy] = f"{line(3000 + i + copy, 200 + copy)} {line(4000 + i, 50)} {line(5000 + i + copy, 220)}"
    rows = shared_passages(table(spark, docs)).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for r in rows:
        start = 200 + (100 if r.doc_id >= 100 else 0)
        assert r.words >= 20 and start <= r.first_word and r.first_word + r.words <= start + 50


def test_bands_reach_the_recall():
    assert bands(0.8, 1, 0.998) == 4 and 1 - (1 - 0.8**3) ** bands(0.8, 3, 0.99) >= 0.99
