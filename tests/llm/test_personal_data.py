"""The tagger on planted personal data in spellings that the patterns miss, and on other numbers.

All texts, addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointcluster.llm import tagger
from pointcluster.llm.personal_data import WINDOW, learn_personal_data, pattern_spans, personal_data

WORDS = "the red house stood at a long road and nobody dot asked why it was left there in spring of that year".split()
PLANTED = {
    "email": ["ann.lee (at) post.example.org", "bob7[at]mail[dot]example[dot]com", "carl at web dot example dot net", "dora.k @ example.org"],
    "ip": ["10[.]20[.]30[.]40", "192 . 168 . 7 . 9", "172 dot 16 dot 0 dot 12"],
    "card": ["4111.1111.1111.1111", "4111_1111_1111_1111", "5500/0000/0000/0004"],
    "phone": ["(310) 555-0142", "310.555.0188", "310/555/0123"],
}
HARMLESS = ["2024-05-17 10:22:31", "1,250,000.75", "978-3-16-148410-0", "9f86d081884c7d659a2feaa0c55ad015", "4111111111111112", "version 2.10.4", "x4111.1111.1111.1111", "310.555.0188.77"]


def _prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)

    def luhn(digits: str) -> str:
        return next(full for last in range(10) if pattern_spans(full := digits + str(last)))

    rows = []
    for i in range(700):
        part = ".".join(str(rng.randrange(256)) for _ in range(4))
        card = luhn(f"{rng.choice([4, 5])}{rng.randrange(10**14):014}")
        name = "".join(rng.choices("abcdefghijklmnoprstuvwyz", k=rng.randrange(2, 9)))
        find = [f"{name}.{i % 90}@mail{i % 7}.example.{rng.choice(['org', 'com', 'net'])}", part, card, f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(10**4):04}"][i % 4]
        rows.append((i, f"{_prose(rng, 25)} {find} {_prose(rng, 25)}"))
    return learn_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))


def test_planted_spellings_are_found_and_other_numbers_left_alone(spark, model):
    rng = random.Random(2)
    rows, expected = [], {}
    for kind, forms in PLANTED.items():
        for form in forms:
            assert not pattern_spans(form)
            for words in (0, 3, 60, 90, 130, 400):
                before = _prose(rng, words) + " " * bool(words)
                expected[len(rows)] = (len(before), len(before) + len(form), kind)
                rows.append((len(rows), f"{before}{form} {_prose(rng, words)}", "a column of this name"))
    planted = len(rows)
    rows += [(len(rows) + i, f"{_prose(rng, 40)} {form} {_prose(rng, 200)}", None) for i, form in enumerate(HARMLESS)]
    rows += [(1000, None, None), (1001, "", None), (1002, "\U0001f600" * (WINDOW + 1), None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: [(s.first, s.past, s.kind) for s in r.spans] for r in personal_data(texts, model).collect()}
    assert found.keys() == {row[0] for row in rows}
    right = sum(span in found[i] for i, span in expected.items())
    assert right >= 0.8 * planted
    assert sum(len(found[i]) for i in range(planted)) <= 1.05 * right
    assert all(found[row[0]] == [] for row in rows[planted:])


def test_windows_that_need_no_decoding_hold_no_tags(model, monkeypatch):
    rng = random.Random(3)
    forms = [form for kind in PLANTED.values() for form in kind] + HARMLESS
    texts = [f"{_prose(rng, 9)} {forms[i % len(forms)] if i % 2 else ''} {_prose(rng, 40)}"[:120].ljust(120) for i in range(200)]
    inputs = tagger.characters(np.array([[ord(c) for c in text] for text in texts]))
    quick = tagger.decode(model, inputs)
    monkeypatch.setattr(tagger, "_may_hold_tags", lambda scores, step: np.ones(scores.shape[1], dtype=bool))
    assert (tagger.decode(model, inputs) == quick).all() and quick.any()


def test_nothing_to_learn_from(spark):
    texts = spark.createDataFrame([(1, "no numbers here"), (None, "call +1 (310) 555-0142")], "doc_id long, text string")
    model = learn_personal_data(texts.where(F.col("doc_id") == 1))
    assert [len(r.spans) for r in personal_data(texts, model).orderBy("doc_id").collect()] == [1, 0]
