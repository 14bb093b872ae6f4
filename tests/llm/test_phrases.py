"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from furrow.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def plain_collocations(rows, least, most):
    """(lang, rank, phrase, a, l, r, n, score) by counting every phrase of up to five words."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                counts[lang].update(tuple(words[i:j]) for j in range(i + 1, min(i + 5, len(words)) + 1))
    out = []
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= count[p[i:j]]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                cuts = [(1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    random.seed(4)
    words = ["New", "york", "city", "the", "of", "Öl", "größe", "a b", "rain", "x", "İ"]
    texts = ["".join(random.choice(words) + random.choice([" ", "  ", "\t", " ", ", ", ".", "\n", " "]) for _ in range(random.choice([1, 5, 300]))) for _ in range(60)]
    made = [(t, random.choice(["en", "de", None])) for t in texts]
    made += [("new york city", "en")] * 25 + [(None, "en"), ("", None), (" \n. ", "fr"), ("rain " * 5000, "de")]
    return made


@pytest.mark.parametrize("bits", [64, 9])
def test_collocations_equal_a_plain_count(spark, rows, bits):
    docs = spark.createDataFrame([(None, text, lang, "clash", 3) for text, lang in rows], SCHEMA).repartition(3)
    found = phrases.collocations(phrases.frequent_phrases(docs, least=8, bits=bits), most=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 8, 40)


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(phrases.frequent_phrases(spark.createDataFrame([], SCHEMA))).count() == 0


def test_scores_whose_products_pass_64_bits_are_exact(spark):
    rows = [("en", "", 9 * 10**12), ("en", "a", 4 * 10**11), ("en", "b", 3 * 10**11), ("en", "a b", 10**11)]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, phrase string, n long")).first()
    assert found.score == 1000 * 10**11 * 9 * 10**12 // (12 * 10**22)
