"""Spelling variants against all pairs of words. All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pointcluster.llm.spelling import count_words, spelling_variants


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts: dict[str, int], rarest: int, times: int) -> dict:
    counts = {word: n for word, n in counts.items() if n >= rarest}
    near = {word: [other for other in counts if _near(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best is not None and counts[best] >= times * counts[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def _found(rows) -> dict:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.mark.parametrize("partitions", [1, 8])
def test_near_words_equal_all_pairs(spark, partitions):
    rng = random.Random(3)
    counts = Counter({"": 3, "a": 9, "aa": 90, "aaa": 900, "aaaa": 9000, "é": 5, "ée": 50, "x" * 3000: 2, "x" * 3001: 20})
    for _ in range(300):
        # Few letters, so that there are many neighbours, runs of equal letters and ties.
        counts["".join(rng.choices("abé", k=rng.randint(3, 7)))] += rng.choice([1, 2, 2, 20, 200])
    rows = [(word, n) for word, n in counts.items()] + [(None, 7)]
    table = spark.createDataFrame(rows, "word string, n long").repartition(partitions)
    found = spelling_variants(table, rarest=2, times=10).collect()
    assert len(found) == len({r.word for r in found})
    assert _found(found) == _expected(counts, 2, 10)


def test_repeated_rows_add_up_and_chains_lead_to_the_last_form(spark):
    rows = [("planet", 4000), ("planet", 4000), ("plannet", 500), ("plannett", 30), ("plannetti", 2), ("planetes", 1)]
    found = _found(spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect())
    assert found["plannetti"] == ("plannett", "planet", 2, 1, 30)
    assert found["planet"] == (None, "planet", 8000, 1, None) and "planetes" not in found


def test_words_of_odd_texts(spark):
    texts = [None, "", "12 34 ...", "Planets planetS PLANETS", "naïveté NAÏVETÉ", "short words", "a" * 50_000, "one\tplanets-planets×planets"]
    rows = [(text, i) for i, text in enumerate(texts)]
    found = {r.word: r.n for r in count_words(spark.createDataFrame(rows, "text string, n int")).collect()}
    expected: Counter = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            expected["".join(c.lower() if c < "\x80" else c for c in run)] += len(run) >= 7
    assert found == {word: n for word, n in expected.items() if n}


def test_no_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling_variants(count_words(empty)).collect() == []
