"""The text operators against plain Python, the tokenizers' own libraries and exact round trips.

All texts are made up for these tests, and so are the addresses and numbers in them.
"""

from __future__ import annotations

import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from corpus_pipeline import without_benchmark
from pointcluster.llm import language_model, token_files, words
from pointcluster.llm.decontamination import contaminated_words
from pointcluster.llm.graph import connected_components
from pointcluster.llm.language import identify_language, learn_languages, suffix_automaton
from pointcluster.llm.language_model import score_documents
from pointcluster.llm.near_duplicates import near_duplicates
from pointcluster.llm.neighbours import near_vectors
from pointcluster.llm.personal_data import learn_personal_data, masked, pattern_spans, personal_data
from pointcluster.llm.pieces import decode_pieces, encode_pieces
from pointcluster.llm.plans import documents_without_repeats
from pointcluster.llm.repeated_passages import without_repeats
from pointcluster.llm.sharding import interleaved_shards
from pointcluster.llm.tables import Scratch

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(1, 7))) for _ in range(400)]


def _text(n: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=n))


BASE = _text(120)
TEXTS = [
    None, "", "   \n\t ", "one", "Two  words", BASE, BASE.upper(), BASE, BASE + " tail", "x " * 3000 + BASE,
    BASE.replace(" ", "  ", 3), "é à b   c▁d <|endoftext|> it's 3.5% \r\n\r\nEnd ", _text(60), _text(5000),
    "a" * 30_000, " lead", "trail ", "ünï" * 200, _text(3), "\x00 nul \x1c ctrl",
]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, a repeated row, and columns whose names the operators use themselves."""
    rows = [(i, text, "en" if i % 2 else None, "src", -1, "old", -1.0) for i, text in enumerate(TEXTS)]
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_words INT, kept STRING, score DOUBLE"
    return spark.createDataFrame([*rows, rows[5]], schema).repartition(3).cache()


def _components(ids, linked) -> dict:
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 180)] + [(7, 7), (200, None), (180, 101)]
    found = connected_components(Scratch(spark, "test"), spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 181)}
    assert not connected_components(Scratch(spark, "test"), spark.createDataFrame([], "a long, b long")).collect()


@pytest.mark.parametrize("block", [512, 4])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    """With the usual blocks, and with bands so large for their blocks that members must visit others."""
    monkeypatch.setattr("pointcluster.llm.near_duplicates.BLOCK", block)
    texts = [*TEXTS, *(_text(80) for _ in range(20))]
    for _ in range(60):
        words = RNG.choice([BASE, texts[-1]]).split()
        for _ in range(RNG.randint(0, 8)):
            words[RNG.randrange(len(words))] = RNG.choice(VOCABULARY)
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    linked = [
        (a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    least = _components(range(len(sets)), linked)
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), least[i], least[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_with_repeated_ids(spark):
    """Several texts under one id count as one document, also when some of them are empty."""
    rows = [(1, BASE), (1, ""), (2, BASE + " tail"), (2, None), (3, _text(50)), (None, BASE)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (1, 1), (1, 1), (2, 1), (2, 1), (3, 3)]


def test_suffix_automaton_reads_exactly_the_substrings():
    text = "abcbcabca"
    follow = suffix_automaton([ord(c) for c in text])

    def reads(word: str) -> bool:
        state = 0
        for c in word:
            if ord(c) not in follow[state]:
                return False
            state = follow[state][ord(c)]
        return True

    words = {text[a:b] for a in range(9) for b in range(a, 10)} | {a + b + c for a in "abc" for b in "abc" for c in "abc"}
    assert all(reads(word) == (word in text) for word in words)


def test_held_out_languages_are_recognised(spark, sf_mid):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet")
    model = learn_languages(documents.where("doc_id % 5 > 0"))
    found = identify_language(documents.where("doc_id % 5 = 0"), model)
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_languages_of_odd_texts(spark, documents):
    found = {r.doc_id: r for r in identify_language(documents, learn_languages(documents)).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 5)] == ["und", "und", "und", "en"]
    assert found[0].score == 0 and found[5].score == 1 and found[5].kept == "old"
    assert {r.lang_pred for r in identify_language(documents, learn_languages(documents.limit(0))).collect()} == {"und"}


def _made_up_language(rng, letters: int, begin: int) -> list[str]:
    """Words of a language that doesn't exist, in ``letters`` letters from code point ``begin``."""
    return ["".join(chr(begin + rng.randrange(letters)) for _ in range(2)) for _ in range(3_000)]


def test_languages_with_thousands_of_letters(spark):
    """A label with little text doesn't win texts of made-up languages that have 2,500 letters each."""
    rng = random.Random(3)
    spoken = {f"l{i}": _made_up_language(rng, 2_500, 0x4E00 + 2_500 * i) for i in range(3)} | {"small": VOCABULARY}
    rows = [(lang, " ".join(rng.choices(words, k=300))) for lang, words in spoken.items() for _ in range(1 if lang == "small" else 40)]
    new = [(lang, " ".join(rng.choices(words, k=12))) for lang, words in spoken.items() for _ in range(60)]
    schema = "doc_id long, lang string, text string"
    model = learn_languages(spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], schema))
    found = identify_language(spark.createDataFrame([(i, *row) for i, row in enumerate(new)], schema), model)
    assert found.where("lang != lang_pred").count() == 0


def test_languages_are_learnt_from_all_parts_of_texts(spark):
    """All made-up texts of both languages open with the same notice, longer than what is learnt from a text."""
    rng = random.Random(4)
    spoken = {"a": _made_up_language(rng, 20, 0x61), "b": _made_up_language(rng, 20, 0x3B1)}
    notice = " ".join(rng.choices(spoken["a"], k=400))
    rows = [(i, lang, f"{notice} {' '.join(rng.choices(spoken[lang], k=3_000))}") for i, lang in enumerate("ab" * 40)]
    new = [(i, lang, " ".join(rng.choices(spoken[lang], k=30))) for i, lang in enumerate("ab" * 20)]
    schema = "doc_id long, lang string, text string"
    found = identify_language(spark.createDataFrame(new, schema), learn_languages(spark.createDataFrame(rows, schema)))
    assert found.where("lang != lang_pred").count() == 0


def test_shards_hold_every_source_in_proportion(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("source"), F.lit(9).alias("slot"))
    found = interleaved_shards(rows, "source", "id", 16).toPandas()
    sizes = found.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(found) == 1000
    assert all(sorted(part) == list(range(len(part))) for _, part in found.groupby("shard").slot)
    hot = found[found.source == "hot"].groupby("shard").size()
    assert hot.max() - hot.min() <= 2
    assert interleaved_shards(rows.limit(0), "source", "id", 16).count() == 0


def test_pieces_equal_the_library(documents):
    from sentencepiece import SentencePieceProcessor

    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    library = SentencePieceProcessor(model_proto=model)
    encoded = encode_pieces(documents.select("doc_id", "text"), model)
    for row in encoded.collect():
        assert row.ids == library.encode(row.text or ""), row.doc_id
    for row in decode_pieces(encoded, model).collect():
        assert row.decoded == library.decode(library.encode(row.text or "")), row.doc_id


def test_token_files_give_back_the_librarys_ids(spark, documents, tmp_out):
    from tokenizers import Tokenizer

    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    library = Tokenizer.from_str(tokenizer)
    token_files.write_token_files(documents, tokenizer, 2, tmp_out)
    segments = token_files.read_token_files(spark, tmp_out)
    at = 0
    for row in sorted(token_files.document_tokens(segments).collect(), key=lambda r: r.start):
        assert row.start == at
        assert row.ids == [*library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 2], row.doc_id
        at += len(row.ids)


def test_any_token_is_read_directly():
    ids = np.random.default_rng(1).choice([0, 255, 256, 50_000, 70_000, 1 << 25], 3000)
    packed = token_files.pack(ids)
    assert token_files.unpack(packed).tolist() == ids.tolist()
    assert [token_files.token_at(packed, i) for i in range(len(ids))] == ids.tolist()


def test_repeated_passages_equal_brute_force(spark):
    passage = _text(90)
    texts = [*TEXTS, passage, _text(30) + passage, passage[:401], passage[50:460] + "Z" + _text(20), "ab" * 900, _text(200)]
    raw = [(text or "").encode() for text in texts]
    seen: dict = {}
    for own in raw:
        for k in range(len(own) - 399):
            seen[own[k : k + 400]] = seen.get(own[k : k + 400], 0) + 1
    rows = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = raw[row.doc_id]
        gone = np.zeros(len(own), dtype=bool)
        for k in range(len(own) - 399):
            if seen[own[k : k + 400]] > 1:
                gone[k : k + 400] = True
        assert bytes(row.kept) == np.frombuffer(own, np.uint8)[~gone].tobytes(), row.doc_id
        assert sum(span.past - span.first for span in row.removed) == gone.sum()


def test_remaining_text_is_returned(spark, tmp_out):
    passage = _text(120)
    # "é" and "è" begin with the same byte, so the repeated passage ends within them.
    texts = ["before " + passage + "é after", "Begin: " + passage + "è end", "alone", passage[:399], None]
    rests = ["before\ufffd after", "Begin:\ufffd end", "alone", passage[:399], ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    rows = {row.doc_id: row for row in documents_without_repeats(spark, tmp_out).collect()}
    assert [rows[i].text for i in range(len(texts))] == rests
    assert [rows[i].n_bytes for i in range(len(texts))] == [len((text or "").encode()) for text in texts]


def test_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("pointcluster.llm.neighbours.PER_PIVOT", 20)
    monkeypatch.setattr("pointcluster.llm.neighbours.BLOCK", 15)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 6))
    vectors = [(centres[i % 12] + 0.25 * rng.normal(size=6)).tolist() for i in range(240)]
    vectors += [vectors[0]] * 5 + [None, [], [0.0] * 6, [1.0, None], [float("nan")] * 6, [1.0, 2.0]]
    rows = [(i, vector, None if i % 50 == 49 else i % 2) for i, vector in enumerate(vectors)]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    linked = [
        (a, b) for a in usable for b in usable if a > b and (a - b) % 2 == 0 and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] >= 0.93
    ]
    least = _components(range(len(rows)), linked)
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        i: (sum(i in link for link in linked), least[i]) for i in range(len(rows))
    }


def test_benchmark_windows_equal_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr("pointcluster.llm.decontamination.BLOCK_WINDOWS", 40)
    words = BASE.split()
    items = [(1, " ".join(words[:30])), (2, "..."), (3, "Two words"), (4, None), (5, "one"), (6, " ".join(words[20:29])), (None, BASE), (7, BASE[:200])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def cut(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {(i, tuple(w[k : k + 10])) for i, text in items if (w := cut(text)) for k in range(max(1, len(w) - 9))}
    for row in contaminated_words(documents, benchmark).collect():
        own, hit, found = cut(row.text), set(), set()
        for item, window in windows:
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found.add(item)
        assert row.n_words == len(own) and row["items"] == sorted(found - {None})
        assert {k for stretch in row.hits for k in range(stretch.first, stretch.past)} == hit


def test_short_benchmark_items_drop_only_whole_documents(spark, tmp_out):
    items = [(1, "yes"), (2, "no way"), (3, " ".join(BASE.split()[:12]))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_out}/benchmark.parquet")
    texts = ["Oh yes it is", "Yes!", "there is no way out", "no way", BASE, "yes no way yes no way yes no way yes no way"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id for r in without_benchmark(spark, docs, tmp_out).collect()} == {0, 2, 5}


def test_patterns_and_masking(spark):
    text = "é Mail jo.doe+x@mail.example.org, 10.0.0.255 or 10.0.0.256; 4111 1111 1111 1111; +1 (555) 010-9999."
    assert [(text[a:b], kind) for a, b, kind in pattern_spans(text)] == [
        ("jo.doe+x@mail.example.org", "email"), ("10.0.0.255", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (555) 010-9999", "phone"),
    ]
    assert not pattern_spans("1" * 50_000 + "a@" * 50_000 + "." * 9)
    rows = [(i, f"{_text(10)} {text} {_text(10)}") for i in range(40)] + [(98, None), (99, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data(documents, learn_personal_data(documents)).select("text", "spans", masked(F.col("text"), F.col("spans")).alias("clean"))
    for row in found.collect():
        base = [(span.first, span.past, span.kind) for span in row.spans if span.base]
        assert base == pattern_spans(row.text or "")
        assert row.text or row.clean == row.text
        assert not row.text or "[email]" in row.clean and "555" not in row.clean and "10.0.0.256" in row.clean


def test_language_model_beats_single_words_and_sums_to_one(spark):
    rng = random.Random(1)
    chain = {word: rng.sample(VOCABULARY[:60], 3) for word in VOCABULARY[:60]}
    texts = []
    for _ in range(150):
        words = [rng.choice(VOCABULARY[:60])]
        while len(words) < 60:
            words.append(rng.choice(chain[words[-1]]))
        texts.append(" ".join(words))
    rows = [*enumerate(texts), (900, None), (901, "neverseen"), *((1000 + i, word) for i, word in enumerate(set(VOCABULARY[:60])))]
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), (F.col("doc_id") % 7 == 2) | (F.col("doc_id") >= 900)).toPandas().set_index("doc_id")
    assert found.loc[900, "n_tokens"] == 1 and found.loc[901, "n_known"] == 1
    held_out = found[found.held_out & (found.index < 900)]
    assert (held_out.score > held_out.base_score).mean() > 0.9
    assert np.isfinite(found.score).all() and (found.score < 0).all()
    # One-word texts are distinct events, so their chances add up to less than one.
    assert (10 ** found[found.index >= 1000].score).sum() < 1


def test_language_model_knows_the_previous_word(spark):
    """Made-up words that all end alike, each followed by one of two others: about one bit a word."""
    rng = random.Random(2)
    words = [f"{a}{b}xx" for a in "abcdefghijkl" for b in "mnopqrstuv"]
    chain = {word: rng.sample(words, 2) for word in words}
    texts = []
    for _ in range(210):
        text = [rng.choice(words)]
        while len(text) < 100:
            text.append(rng.choice(chain[text[-1]]))
        texts.append(" ".join(text))
    found = score_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), F.col("doc_id") % 7 == 2).toPandas()
    held_out = found[found.held_out]
    assert 10 ** (-held_out.score.sum() / held_out.n_tokens.sum()) < 4


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(none).count() == without_repeats(none).count() == 0
    assert score_documents(none, F.lit(False)).count() == 0
    assert personal_data(none, learn_personal_data(none)).count() == 0
    assert contaminated_words(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_functions_are_sent_without_kept_powers():
    known = words.powers(3, 10).tolist()
    sent = cloudpickle.dumps(words.powers)
    assert len(sent) < 100_000
    assert cloudpickle.loads(sent)(3, 10).tolist() == known


def test_language_model_shares_only_its_last_seating(spark, monkeypatch):
    context, live = type(spark.sparkContext), []
    share = context.broadcast

    def watched(self, value):
        shared = share(self, value)
        live.append(shared)
        drop = shared.unpersist
        shared.unpersist = lambda *args: (live.remove(shared), drop(*args))
        return shared

    monkeypatch.setattr(context, "broadcast", watched)
    found = score_documents(spark.createDataFrame([(i, f"a b{i % 5} c a b") for i in range(30)], "doc_id long, text string"), F.lit(False))
    # What is known of the words, how they sit, and the frequent words' values.
    assert len(live) == 3
    assert found.count() == 30


def test_language_model_sends_scores_back_in_one_row_for_many_documents(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PER_BUCKET", 100)
    texts = [" ".join(f"w{i * 20 + j}" for j in range(20)) for i in range(60)]
    documents = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    moved, repartition = [], type(documents).repartition
    monkeypatch.setattr(type(documents), "repartition", lambda self, *args: (moved.append(self), repartition(self, *args))[1])
    found = score_documents(documents, F.lit(False)).toPandas()
    # 1,260 tokens are 13 buckets: a row from each of them, and one for the documents themselves.
    assert moved[-1].count() <= 14
    assert len(found) == 60 and (found.n_tokens == 21).all() and (found.n_known == 21).all()
    assert found.base_score.to_numpy() == pytest.approx(20 * np.log10(2 / 2462) + np.log10(61 / 2462))
