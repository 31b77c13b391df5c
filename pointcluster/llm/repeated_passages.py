"""Bytes inside passages that occur more than once, found by sorting positions by growing ranks.

A suffix array by prefix doubling sorts positions by the text after them, each
round with a longer reach, and drops positions once they are unique. Here only
anchors are sorted: of every ``length`` bytes the place whose next 32 bytes hash
lowest, so that equal passages have equal anchors at equal distances, and a text
has one position to sort for some 190 bytes.

An anchor stands for a range of windows (strings of ``length`` bytes around it).
Each round cuts the ranges into smaller ones and ranks each by a pair: the bytes
that all windows of the range share, then the bytes that any of them holds. After
the sort neighbours decide:

* equal pairs: all those windows occur again, so their bytes are repeated;
* a first rank that is alone: none of the windows occurs again;
* equal first, different second ranks: two positions of each kind go on with
  smaller ranges and a longer shared part, up to single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcluster.llm.tables import Scratch
from pointcluster.llm.words import groups, mix, run_hashes, text_bytes

#: Bytes that an anchor is chosen by, and windows in a range, round by round.
GRAM, RANGES = 32, (128, 16, 1)

_PLACE_BITS = np.uint64(28)
_RANKED = "shared long, whole long, key long, at long, low int, high int, parent long, done boolean"


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows within a text: the text, the place, and the least and greatest distance to a window's begin."""
    reach = length - GRAM + 1
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 4
    starts = np.arange(len(data) - GRAM + 1)
    least = run_hashes(data, starts, starts + GRAM)
    # The hash, then the place: of equal hashes the first counts.
    least = (least >> _PLACE_BITS << _PLACE_BITS) | starts.astype(np.uint64)
    width = 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[reach - width : reach - width + n])
    sizes = np.diff(offsets)
    full = np.flatnonzero(sizes >= length)
    begins, counts = offsets[full], sizes[full] - length + 1
    window = np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    place = (least[window] & np.uint64((1 << 28) - 1)).astype(np.int64)
    owner = np.repeat(full, counts)
    first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (owner[1:] != owner[:-1]))) if len(place) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(place))[: len(first)] - 1
    return owner[first], place[first], place[first] - window[last], place[first] - window[first]


def _ranks(data: np.ndarray, place: np.ndarray, low: np.ndarray, high: np.ndarray, size: int, length: int) -> dict[str, np.ndarray]:
    """Cut every anchor's windows into ranges of ``size`` and rank each by what it shares and what it spans."""
    parts = high // size - low // size + 1
    row = np.repeat(np.arange(len(place)), parts)
    part = (low // size)[row] + np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
    first, last = part * size, np.minimum(part * size + size - 1, length - GRAM)
    low, high, at = np.maximum(low[row], first), np.minimum(high[row], last), place[row]
    shared = mix(run_hashes(data, at - first, at - last + length) + (part * 1024 + size).astype(np.uint64))
    whole = mix(run_hashes(data, at - high, at - low + length) + (low * 1024 + high).astype(np.uint64))
    return {"row": row, "low": low, "high": high, "shared": shared.view(np.int64), "whole": whole.view(np.int64)}


def _neighbours(shared: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sorted pairs: which are repeated, which are the first or last of their kind, and which share their first rank with another kind."""
    if not len(shared):
        return (np.zeros(0, bool),) * 3
    new_part = np.append(True, shared[1:] != shared[:-1])
    new_kind = new_part | np.append(True, whole[1:] != whole[:-1])
    end_kind = np.append(new_kind[1:], True)
    kinds = np.add.reduceat(new_kind, np.flatnonzero(new_part), dtype=np.int64)
    return ~(new_kind & end_kind), new_kind | end_kind, (kinds > 1)[np.cumsum(new_part) - 1]


def _emit(columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Ranked positions of one group of texts; repeats within the group are settled here, two of each kind go on."""
    order = np.lexsort((columns["whole"], columns["shared"]))
    columns = {name: values[order] for name, values in columns.items()}
    repeated, outer, _ = _neighbours(columns["shared"], columns["whole"])
    both = {name: np.concatenate([values[outer], values[repeated]]) for name, values in columns.items()}
    both["done"] = np.arange(len(both["key"])) >= outer.sum()
    # What is settled goes along to wherever its text's key leads.
    both["shared"] = np.where(both["done"], both["key"], both["shared"])
    yield pa.RecordBatch.from_pydict({name.split()[0]: both[name.split()[0]] for name in _RANKED.split(", ")}).cast(_LAYOUT)


_LAYOUT = pa.schema(
    [(name, {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}[kind]) for name, kind in map(str.split, _RANKED.split(", "))]
)


def _settled(ranked: DataFrame) -> DataFrame:
    """Sort ranked positions and compare neighbours: ``done`` ranges are repeated, all others returned are open."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def decide() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            done = rows.column("done").to_numpy(zero_copy_only=False)
            going = rows.filter(pa.array(~done))
            repeated, outer, mixed = _neighbours(going.column("shared").to_numpy(), going.column("whole").to_numpy())
            parts = [rows.filter(pa.array(done)), going.filter(pa.array(repeated)), going.filter(pa.array(outer & mixed))]
            flags = np.repeat([True, True, False], [part.num_rows for part in parts])
            table = pa.Table.from_batches(parts).select(["key", "at", "low", "high", "parent"])
            return table.append_column("done", pa.array(flags)).combine_chunks()

        for batch in batches:
            if batch.num_rows:
                # Rows of the last first rank wait for the next batch.
                shared = batch.column("shared").to_numpy()
                cut = int(np.searchsorted(shared, shared[-1]))
                held.append(batch.slice(0, cut))
                if cut:
                    yield from decide().to_batches()
                    held = []
                held.append(batch.slice(cut))
        if held:
            yield from decide().to_batches()

    return (
        ranked.repartition("shared")
        .sortWithinPartitions("shared", "done", "whole")
        .mapInArrow(compare, "key long, at long, low int, high int, parent long, done boolean")
    )


def _repeats(scratch: Scratch, texts: DataFrame, length: int) -> DataFrame:
    """``key, first, past``: stretches of bytes that are repeated; they may overlap."""

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            data, offsets = text_bytes(batch.column("text"))
            owner, place, low, high = _anchors(data, offsets, length)
            ranks = _ranks(data, place, low, high, RANGES[0], length)
            row = ranks.pop("row")
            key = batch.column("key").to_numpy()[owner[row]]
            yield from _emit(ranks | {"key": key, "at": (place - offsets[owner])[row], "parent": row * 0})

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            rows = []
            for key, text, places in zip(*(batch.column(name).to_pylist() for name in ("key", "text", "places"))):
                raw = text.encode()
                for p in places:
                    own = raw[p["at"] - p["high"] : p["at"] - p["low"] + length]
                    rows.append({"key": key, "parent": hash((key, p["at"], p["low"])), **p, "bytes": own})
            yield pa.RecordBatch.from_pylist(rows, schema=cuts)

    def ranked_again(size: int):
        def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(0, batch.num_rows, 4096):
                    part = batch.slice(k, 4096)
                    own = part.column("bytes").to_pylist()
                    key, at, low, high, top, parent = (part.column(n).to_numpy() for n in ("key", "at", "low", "high", "top", "parent"))
                    sizes = np.fromiter(map(len, own), np.int64, len(own))
                    place = np.cumsum(sizes) - sizes + top
                    ranks = _ranks(np.frombuffer(b"".join(own), np.uint8), place, low.astype(np.int64), high.astype(np.int64), size, length)
                    row = ranks.pop("row")
                    yield from _emit(ranks | {"key": key[row], "at": at[row], "parent": parent[row]})

        return again

    cuts = pa.schema(
        [("key", pa.int64()), ("parent", pa.int64()), ("at", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("bytes", pa.binary())]
    )
    found = [scratch.keep(_settled(texts.mapInArrow(anchored, _RANKED)))]
    places = (
        found[0].where("not done").groupBy("key").agg(F.collect_set(F.struct("at", "low", "high")).alias("places"))
    )
    strings = scratch.keep(
        texts.join(places, "key").mapInArrow(cut_out, "key long, parent long, at long, low int, high int, bytes binary").distinct()
    ).withColumn("top", F.col("high").cast("long"))
    going = strings
    for size in RANGES[1:]:
        columns = going.select("key", "at", "low", "high", "top", "parent", "bytes")
        found.append(scratch.keep(_settled(columns.mapInArrow(ranked_again(size), _RANKED))))
        going = found[-1].where("not done").join(strings.select("parent", "top", "bytes"), "parent")
    done = found[0]
    for more in found[1:]:
        done = done.union(more)
    return done.where("done").select("key", (F.col("at") - F.col("high")).alias("first"), (F.col("at") - F.col("low") + length).alias("past"))


def without_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """``documents`` with ``n_bytes``, ``removed`` and ``kept``.

    Every byte of ``text`` (as UTF-8) that lies in a string of ``length`` bytes
    which also starts anywhere else, in any document or the same one, is removed.
    ``removed`` lists the maximal stretches taken out (``first`` to before
    ``past``, in bytes), ``kept`` is the rest, as bytes, since a cut may split a
    character. All copies of a passage go. Matches never cross documents; a null
    text is empty. Equal rows are treated alike, and columns of these three names
    are replaced.
    """
    scratch = Scratch(documents.sparkSession, "repeated-passages")
    documents = documents.drop("n_bytes", "removed", "kept")
    key = F.xxhash64(*(name for name in ("doc_id", "text") if name in documents.columns))
    texts = documents.where(F.octet_length("text") >= length).select(key.alias("key"), "text")
    repeats = _repeats(scratch, texts, length).groupBy("key").agg(F.collect_set(F.struct("first", "past")).alias("_repeats"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            data, offsets = text_bytes(batch.column("text"))
            removed, kept = [], []
            for at, to, repeats in zip(offsets.tolist(), offsets[1:].tolist(), batch.column("_repeats").to_pylist()):
                own, spans = data[at:to], []
                for repeat in sorted(repeats or (), key=lambda span: span["first"]):
                    if spans and repeat["first"] <= spans[-1]["past"]:
                        spans[-1]["past"] = max(spans[-1]["past"], repeat["past"])
                    else:
                        spans.append(repeat)
                stay = np.ones(len(own), dtype=bool)
                for span in spans:
                    stay[span["first"] : span["past"]] = False
                removed.append(spans)
                kept.append(own[stay].tobytes())
            columns = {name: batch.column(name) for name in batch.schema.names if name != "_repeats"}
            yield pa.RecordBatch.from_pydict(
                columns | {"n_bytes": np.diff(offsets), "removed": pa.array(removed, spans_type), "kept": pa.array(kept, pa.binary())}
            )

    spans_type = pa.list_(pa.struct([("first", pa.int64()), ("past", pa.int64())]))
    columns = ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in documents.dtypes)
    return (
        documents.withColumn("_key", key)
        .join(repeats.withColumnRenamed("key", "_key"), "_key", "left")
        .select(*documents.columns, "_repeats")
        .mapInArrow(remove, f"{columns}, n_bytes long, removed array<struct<first:long,past:long>>, kept binary")
    )
