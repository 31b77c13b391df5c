"""Benchmark passages inside documents: an exact containment join with prefix filtering.

An item's windows are its runs of ``length`` words. A window is contained in a
document only if all its shingles are, so one shingle is enough to look for it:
the one that is rarest in the documents. Where that shingle occurs, its place in
the window says where the window would begin; the window must fit into the
document there, and is then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcluster.llm.tables import Scratch
from pointcluster.llm.words import ALPHANUMERIC, Words, groups, runs_of_words, split_words, text_bytes

#: Windows looked for in one pass over the documents; more take further passes.
BLOCK_WINDOWS = 400_000
#: Words in a shingle. Windows of one word are their own shingle.
SHINGLE = 2

_FOUND = "n_words long, hits array<struct<first:long,past:long>>, items array<long>"


def item_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """``item_id, words``: the distinct windows of every item, as hashes of their words.

    An item of fewer words is one window, one without words has none.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            words = split_words(*text_bytes(batch.column("text")), ALPHANUMERIC)
            hashes = words.hashes.view(np.int64)
            ids, found = [], []
            for item, a, b in zip(batch.column("item_id").to_pylist(), words.first, words.first[1:]):
                for k in range(a, max(a + 1, b - length + 1) if b > a else a):
                    ids.append(item)
                    found.append(hashes[k : min(k + length, b)])
            yield pa.RecordBatch.from_pydict({"item_id": pa.array(ids, pa.int64()), "words": pa.array(found, pa.list_(pa.int64()))})

    return (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .mapInArrow(windows, "item_id long, words array<long>")
        .distinct()
    )


def _shingles(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for size in (1, SHINGLE):
        yield (size, *runs_of_words(words, size))


def _among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` are in the sorted ``known``, and where there."""
    seen = np.zeros(1 << 20, dtype=bool)
    seen[known & np.uint64((1 << 20) - 1)] = True
    at = np.flatnonzero(seen[values & np.uint64((1 << 20) - 1)])
    place = np.searchsorted(known, values[at])
    same = known[np.minimum(place, len(known) - 1)] == values[at] if len(known) else np.zeros(len(at), bool)
    return at[same], place[same]


def _counts(documents: DataFrame, wanted: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each wanted shingle occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        total = {size: np.zeros(len(known), dtype=np.int64) for size, known in wanted.items()}
        for batch in groups(batches):
            for size, hashes, _ in _shingles(split_words(*text_bytes(batch.column("text")), ALPHANUMERIC)):
                if size in wanted:
                    total[size] += np.bincount(_among(hashes, wanted[size])[1], minlength=len(wanted[size]))
        for size, n in total.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"size": pa.array([size] * len(at), pa.int32()), "at": at, "n": n[at]})

    found = {size: np.zeros(len(known), dtype=np.int64) for size, known in wanted.items()}
    counted = documents.select("text").mapInArrow(count, "size int, at long, n long").groupBy("size", "at").agg(F.sum("n").alias("n"))
    for row in counted.toLocalIterator():
        found[row["size"]][row["at"]] = row["n"]
    return found


def _index(documents: DataFrame, rows: list, whole: int = 0) -> dict[int, dict[str, np.ndarray]]:
    """Windows under their rarest shingle, for each size of shingle; those of fewer than ``whole`` words must be a whole document."""
    lengths = np.array([len(row.words) for row in rows], dtype=np.int64)
    words = np.zeros((len(rows), lengths.max(initial=1)), dtype=np.uint64)
    for i, row in enumerate(rows):
        words[i, : lengths[i]] = np.array(row.words, dtype=np.int64).view(np.uint64)
    items, parts = np.array([row.item_id for row in rows], dtype=object), {}
    for size in (1, SHINGLE):
        own = np.flatnonzero(np.minimum(lengths, SHINGLE) == size)
        if len(own):
            places = words.shape[1] - size + 1
            flat = Words(words[own].ravel(), None, None, np.arange(len(own) + 1) * words.shape[1])
            tokens = runs_of_words(flat, size)[0].reshape(len(own), places)
            parts[size] = own, tokens, np.arange(places) <= (lengths[own] - size)[:, None]
    known = {size: np.unique(tokens[valid]) for size, (_, tokens, valid) in parts.items()}
    counts, index = _counts(documents, known), {}
    for size, (own, tokens, valid) in parts.items():
        often = np.where(valid, counts[size][np.minimum(np.searchsorted(known[size], tokens), len(known[size]) - 1)], np.iinfo(np.int64).max)
        offset = often.argmin(axis=1)
        rarest = tokens[np.arange(len(own)), offset]
        # What occurs nowhere can't be found.
        order = np.argsort(rarest, kind="stable")
        order = order[often[order, offset[order]] > 0]
        token, first, times = np.unique(rarest[order], return_index=True, return_counts=True)
        index[size] = {
            "token": token, "first": first, "times": times, "offset": offset[order],
            "length": lengths[own][order], "words": words[own][order], "item": items[own][order],
            "whole": lengths[own][order] < whole,
        }
    return index


def _occurrences(index: dict, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and item of every window found in the documents."""
    found = []
    for size, hashes, at in _shingles(words):
        if size in index and len(index[size]["token"]):
            own = index[size]
            where, token = _among(hashes, own["token"])
            times = own["times"][token]
            window = np.repeat(own["first"][token] - (np.cumsum(times) - times), times) + np.arange(times.sum())
            start = np.repeat(at[where], times) - own["offset"][window]
            document = np.repeat(np.searchsorted(words.first, at[where], side="right") - 1, times)
            fits = (start >= words.first[document]) & (start + own["length"][window] <= words.first[document + 1])
            all_of_it = (start == words.first[document]) & (start + own["length"][window] == words.first[document + 1])
            fits &= all_of_it | ~own["whole"][window]
            start, window = start[fits], window[fits]
            for k in range(own["words"].shape[1]):
                beyond = own["length"][window] <= k
                same = beyond | (words.hashes[np.minimum(start + k, len(words.hashes) - 1)] == own["words"][window, k])
                start, window = start[same], window[same]
            found.append((start, own["length"][window], own["item"][window]))
    return tuple(np.concatenate(parts) for parts in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def contaminated_words(documents: DataFrame, benchmark: DataFrame, length: int = 10, short_inside: bool = True) -> DataFrame:
    """``documents`` with ``n_words``, ``hits`` and ``items``.

    ``hits`` are the stretches of words (``first`` to before ``past``, from 0)
    that lie inside an occurrence of any window of ``length`` words of a
    ``benchmark`` item (``item_id``, ``text``); ``items`` are the ids of the items
    that occur, in order; an item without an id has hits, but isn't listed. Words are runs of digits, letters and characters
    outside ASCII; A-Z equal a-z. An item of fewer than ``length`` words is looked
    for as it is, unless ``short_inside`` is false: then it only counts where it is
    the whole document, as common words don't give a benchmark away. A null or wordless text has no words and no
    hits. Columns of these three names are replaced.
    """
    scratch = Scratch(documents.sparkSession, "benchmark-windows")
    windows = scratch.keep(item_windows(benchmark, length))
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    found = documents.drop("n_words", "hits", "items")
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        found = _matched(found, _index(documents, rows, 0 if short_inside else length))
        if block < blocks - 1:
            found = scratch.keep(found)
    return found


def _matched(documents: DataFrame, index: dict) -> DataFrame:
    """Add what ``index`` finds to the documents' hits and items so far."""
    shared = documents.sparkSession.sparkContext.broadcast(index)
    before = "hits" in documents.columns

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            words = split_words(*text_bytes(batch.column("text")), ALPHANUMERIC)
            start, length, item = _occurrences(shared.value, words)
            owner = np.searchsorted(words.first, start, side="right") - 1
            items = {(d, i) for d, i in zip(owner.tolist(), item.tolist()) if i is not None}
            if before:
                for d, (hits, own) in enumerate(zip(batch.column("hits").to_pylist(), batch.column("items").to_pylist())):
                    items |= {(d, i) for i in own}
                    start = np.append(start, [words.first[d] + hit["first"] for hit in hits]).astype(np.int64)
                    length = np.append(length, [hit["past"] - hit["first"] for hit in hits]).astype(np.int64)
            depth = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            np.add.at(depth, start, 1)
            np.add.at(depth, start + length, -1)
            hit = np.zeros(len(depth) + 1, dtype=bool)
            hit[1:] = np.cumsum(depth) > 0
            edge = np.flatnonzero(hit[1:] != hit[:-1])
            cut = words.first[1:-1]
            edge = np.sort(np.concatenate([edge, np.repeat(np.unique(cut[hit[cut] & hit[cut + 1]]), 2)]))
            first, past = edge[::2], edge[1::2]
            owner = np.searchsorted(words.first, first, side="right") - 1
            hits, listed = [[] for _ in range(batch.num_rows)], [[] for _ in range(batch.num_rows)]
            for d, a, b in zip(owner.tolist(), first.tolist(), past.tolist()):
                hits[d].append({"first": a - int(words.first[d]), "past": b - int(words.first[d])})
            for d, i in sorted(items):
                listed[d].append(i)
            columns = {name: batch.column(name) for name in kept_names} | {
                "n_words": np.diff(words.first),
                "hits": pa.array(hits, pa.list_(pa.struct([("first", pa.int64()), ("past", pa.int64())]))),
                "items": pa.array(listed, pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    rest = documents.drop("n_words", "hits", "items")
    kept_names = rest.columns
    kept = ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in rest.dtypes)
    schema = f"{kept}, {_FOUND}"
    return documents.select(*rest.columns, *(["hits", "items"] if before else [])).mapInArrow(match, schema)
