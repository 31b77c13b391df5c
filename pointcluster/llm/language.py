"""Language of a text by cross-parsing entropy.

For each language, a suffix automaton of a bounded sample of labelled text knows
every substring of it. A text is parsed into the fewest phrases that occur in
that sample: each phrase is the longest match from where the last one ended. A
phrase costs one pointer into the sample, so ``phrases * log2(sample length)``
bits describe the text, and the language with the shortest description wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcluster.llm.words import groups

#: Letters learnt for each language, and the most taken from one document.
SAMPLE_LETTERS, PER_DOCUMENT = 30_000, 1_000
#: Parsing starts anew after so many letters, so that all parts of a long text are parsed at once.
STRETCH = 256
#: The most frequent letters have a column each in the table of transitions; those of all others are in a sorted list.
COLUMNS = 96
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points of all texts, and each text's length."""
    lowered = [text.lower() for text in texts]
    lengths = np.fromiter(map(len, lowered), dtype=np.int64, count=len(lowered))
    return np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32), lengths


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``symbols`` from state 0."""
    follow, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in follow[at]:
            follow[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = follow[at][symbol]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(follow)
                follow.append(dict(follow[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at >= 0 and follow[at].get(symbol) == to:
                    follow[at][symbol] = copy
                    at = link[at]
        last = new
    return follow


def learn_languages(labelled: DataFrame, letters: int = SAMPLE_LETTERS, per_document: int = PER_DOCUMENT) -> dict:
    """A model from ``doc_id, text, lang``: one automaton for each label, all in one table.

    Only this sample is bounded: about ``letters`` letters of each label, from
    documents picked by a hash of their id. A second hash says where in the text the
    stretch of ``per_document`` characters begins, so that texts with the same opening
    don't teach only that. Labels are taken to be few.
    """
    labelled = labelled.where("text is not null and lang is not null")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    wanted = 8 * letters / per_document
    chance = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) / (1 << 30)
    places = F.greatest(F.length("text") - per_document + 1, F.lit(1))
    place = F.pmod(F.xxhash64("doc_id", F.lit("language stretch")), places).cast("int") + 1
    rows = (
        labelled.join(F.broadcast(counts), "lang")
        .where(chance < wanted / F.col("n"))
        .select("lang", F.substring("text", place, F.lit(per_document)).alias("text"))
        .distinct()
        .orderBy("lang", F.xxhash64("text"))
        .collect()
    )
    is_letter, taken = _letters(), defaultdict(list)
    for row in rows:
        if sum(map(len, taken[row.lang])) < letters:
            codes, _ = _codes([f" {row.text}"])
            codes = np.where(is_letter[codes], codes, 0)
            taken[row.lang].append(codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))])
    samples = {lang: np.concatenate(parts) for lang, parts in sorted(taken.items()) if any(p.any() for p in parts)}
    found, times = np.unique(np.concatenate([*samples.values(), np.zeros(1, np.uint32)]), return_counts=True)
    found = found[np.lexsort((found, -times, found != 0))]
    never = min(len(found), COLUMNS)  # stands for letters never seen; letters without a column come after it
    width, symbols = never + 1, len(found) + 1
    symbol = np.where(is_letter, never, 0).astype(np.int32)
    symbol[found] = np.arange(len(found)) + (np.arange(len(found)) >= never)

    tables, begin, size, keys, targets = [], [], 0, [], []
    for codes in samples.values():
        states = suffix_automaton(symbol[codes].tolist())
        # A state that no text leads to begins every phrase: whatever is read there opens a new one.
        fresh = size + len(states)
        table = np.empty((len(states) + 1, width), dtype=np.int64)
        table[:] = ~(fresh * width)
        for letter, to in states[0].items():
            if letter < never:
                table[:, letter] = ~((size + to) * width)
            else:
                keys.append(fresh * width * symbols + letter)
                targets.append(~((size + to) * width))
        for state, follow in enumerate(states):
            for letter, to in follow.items():
                if letter < never:
                    table[state, letter] = (size + to) * width
                else:
                    keys.append((size + state) * width * symbols + letter)
                    targets.append((size + to) * width)
        begin.append(fresh * width)
        size = fresh + 1
        tables.append(table)
    order = np.argsort(np.array(keys, dtype=np.int64))
    return {
        "langs": list(samples),
        "symbol": symbol,
        "symbols": symbols,
        "never": never,
        "keys": np.array(keys, dtype=np.int64)[order],
        "targets": np.array(targets, dtype=np.int32)[order],
        "step": np.concatenate(tables).ravel().astype(np.int32) if tables else np.zeros(0, np.int32),
        "begin": np.array(begin, dtype=np.int32),
        "bits": np.log2([max(2, len(codes)) for codes in samples.values()]),
    }


def _listed(model: dict, state: np.ndarray, letters: np.ndarray, to: np.ndarray) -> np.ndarray:
    """``to``, or where the sorted list leads from ``state``, or else from the begin of a phrase, by ``letters``."""
    for source in (np.broadcast_to(model["begin"][:, None], state.shape), state):
        key = source.astype(np.int64) * model["symbols"] + letters
        place = np.minimum(np.searchsorted(model["keys"], key), len(model["keys"]) - 1)
        to = np.where(model["keys"][place] == key, model["targets"][place], to)
    return to


def phrases(model: dict, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """How many phrases each text takes in each language, and its number of letters."""
    codes, lengths = _codes(texts)
    symbols = model["symbol"][codes]
    owner = np.repeat(np.arange(len(texts)), lengths)
    letters = np.bincount(owner[symbols != 0], minlength=len(texts))
    first = np.ones(len(symbols), dtype=bool)
    first[1:] = owner[1:] != owner[:-1]
    keep = symbols != 0
    keep[1:] |= (symbols[:-1] != 0) & ~first[1:]
    symbols, owner = symbols[keep], owner[keep]
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    parts = -(-np.diff(starts) // STRETCH)
    whose = np.repeat(np.arange(len(texts)), parts)
    at = starts[whose] + STRETCH * (np.arange(len(whose)) - np.repeat(np.cumsum(parts) - parts, parts))
    length = np.minimum(STRETCH, starts[whose + 1] - at)
    order = np.argsort(-length, kind="stable")
    whose, at, length = whose[order], at[order], length[order]
    state = np.repeat(model["begin"][:, None], len(at), axis=1)
    count = np.zeros(state.shape, dtype=np.int32)
    live = np.searchsorted(-length, -np.arange(STRETCH), side="left")
    columns, listed = np.minimum(symbols, model["never"]), bool((symbols > model["never"]).any())
    for k in range(int(length[0]) if len(length) else 0):
        n = live[k]
        to = model["step"][state[:, :n] + columns[at[:n] + k]]
        if listed:
            letter = symbols[at[:n] + k]
            seldom = np.flatnonzero(letter > model["never"])
            if len(seldom):
                to[:, seldom] = _listed(model, state[:, seldom], letter[seldom], to[:, seldom])
        new = to >> 31
        count[:, :n] -= new
        state[:, :n] = to ^ new
    return np.stack([np.bincount(whose, weights=row, minlength=len(texts)) for row in count], axis=1), letters


def identify_language(documents: DataFrame, model: dict) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, predicted from the whole ``text`` alone.

    ``score`` is the label's share of ``2 ** -description`` over all languages;
    ties go to the first label in order. A text that is null or has no letters
    is ``und`` with score 0, as is every text if nothing was learnt. Columns of
    the same names are replaced, all others are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model["langs"], UNKNOWN], dtype=object)
        for batch in groups(batches):
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            if model["langs"]:
                counts, letters = phrases(model, [text or "" for text in batch.column("text").to_pylist()])
                bits = counts * model["bits"]
                known = letters > 0
                best[known] = bits.argmin(axis=1)[known]
                score[known] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)[known]
            columns = dict(zip(batch.schema.names, batch.columns))
            columns |= {"lang_pred": pa.array(names[best], pa.string()), "score": pa.array(score)}
            yield pa.RecordBatch.from_pydict(columns)

    rest = documents.drop("lang_pred", "score")
    schema = rest.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    for field in schema.fields:
        field.nullable = True
    return rest.mapInArrow(predict, schema)


def remainder(column: str, of: int) -> Column:
    """``crc32`` of an id written as text, modulo ``of``: splits documents into stable folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % of
