"""A hierarchical Pitman-Yor language model of words, trained and applied where the words are.

Every word has a restaurant of its own for the words that follow it. Restaurants of
words with the same last two bytes share one of 256 parents, those with the same
last byte one of 16 above them, whose parent is the single root. A customer is an
occurrence of a word after another; every table it opens sends one customer to the
parent. How many tables a word holds is sampled (Gibbs): in each sweep the word
leaves every restaurant and is seated again by the Chinese-restaurant rule, given
the totals of all other words.

Words are dealt to tasks by hash, so all seats of a word are in one place. Only the
most frequent words, a bounded number, are dealt by the word before them, and seated
above that in one place; pairs of two of them are counted where they occur and never
moved. Tasks share the totals of the restaurants: some bytes for each word that
occurs more than once. Probabilities are averaged over the sampled seatings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcluster.llm.tables import Scratch
from pointcluster.llm.words import groups, mix, split_words, text_bytes

CONTEXTS, PARENTS = 256, 16
#: Words whose pairs are counted where they occur, and the other pairs' occurrences in one task.
FREQUENT, PER_BUCKET = 512, 500_000
#: Sweeps before the seatings count, and seatings averaged.
BURN_IN, SAMPLES = 2, 3
_STRENGTH = 1.0
#: Scores travel as whole multiples of this.
_UNIT = 2.0**-28
#: Groups of texts whose words are dealt together; a document's number among them fits into 15 bits.
BUNDLE = 8
#: A bucket's pairs of words and their occurrences in documents, and what its seating adds to them.
_GATHERED = "bucket int, part long, pairs binary, tokens binary"
_SEATED = "bucket int, pairs binary, tokens binary, seats binary, mean binary, shares binary"
_END = np.uint64(0x5EED)


#: The part of a word's class that its last byte gives, and the part that the byte before gives (0: none).
_BYTES = np.arange(256, dtype=np.uint64)
_LAST = (mix(_BYTES + np.uint64(1)) % np.uint64(PARENTS) * np.uint64(CONTEXTS // PARENTS)).astype(np.uint8)
_SECOND = (mix(_BYTES + np.uint64(999)) % np.uint64(CONTEXTS // PARENTS)).astype(np.uint8)


class Totals:
    """What the restaurants above single words share: customers and tables, by level up to the root."""

    def __init__(self, values: np.ndarray | None = None) -> None:
        sizes = [CONTEXTS, CONTEXTS, PARENTS, PARENTS, 1, 1, 4, 4, 2]
        self.values = np.zeros(sum(sizes)) if values is None else values
        parts = np.split(self.values, np.cumsum(sizes)[:-1])
        self.customers, self.tables = parts[0:6:2], parts[1:6:2]
        # Words seen once and twice at each level, last after single words; training tokens and distinct words.
        self.ones, self.twos, self.size = parts[6:]

    def discounts(self) -> np.ndarray:
        return np.clip(self.ones / np.maximum(1, self.ones + 2 * self.twos), 0.05, 0.95)


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and classes of all tokens, each document closed by an end, and each document's first token."""
    data, offsets = text_bytes(batch.column("text"))
    words = split_words(data, offsets)
    second = np.where(words.ends - words.starts > 1, data[np.maximum(words.ends - 2, 0)], 0)
    kind = _LAST[data[words.ends - 1]] + _SECOND[second]
    first = words.first + np.arange(len(words.first))
    return np.insert(words.hashes, words.first[1:], _END), np.insert(kind, words.first[1:], 0), first


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays in few bytes: the first bytes of all values, then the second ones, and so on, compressed."""
    planes = b"".join(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes() for values in arrays)
    return np.array([len(values) for values in arrays], np.uint32).tobytes() + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes, kinds: str) -> list[np.ndarray]:
    """The arrays that ``_pack`` was given, with their types."""
    types = [np.dtype(kind) for kind in kinds.split()]
    sizes = np.frombuffer(packed, np.uint32, len(types)).tolist()
    total = sum(size * kind.itemsize for size, kind in zip(sizes, types))
    planes, at, found = np.frombuffer(pa.decompress(memoryview(packed)[4 * len(types) :], total, "zstd"), np.uint8), 0, []
    for size, kind in zip(sizes, types):
        own = planes[at : at + size * kind.itemsize].reshape(kind.itemsize, size)
        found.append(np.ascontiguousarray(own.T).view(kind).reshape(size))
        at += own.size
    return found


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one: each is large, so only one is unpacked at a time."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that words hold after all their ``customers`` sat down one after another.

    ``opening`` is the weight of a new table. Once many sit, they come in parties of
    an eighth of those seated, for whom the chances stay the same.
    """
    tables = np.minimum(customers, 1)
    at = np.flatnonzero(customers > 1)
    seated, total, held, weight = np.ones(len(at), np.int64), customers[at], np.ones(len(at), np.int64), opening[at]
    while len(at):
        party = np.minimum(total - seated, np.maximum(1, seated // 8))
        held = held + rng.binomial(party, np.clip(weight / (seated - discount * held + weight), 0, 1))
        seated = seated + party
        tables[at] = held
        go = seated < total
        at, seated, total, held, weight = at[go], seated[go], total[go], held[go], weight[go]
    return tables


class Seating:
    """Seats of some words above single previous words: ``customers`` of each pair of ``word`` (0, 1, ...) and class, in order."""

    def __init__(self, word: np.ndarray, context: np.ndarray, customers: np.ndarray) -> None:
        parent = word.astype(np.int64) * PARENTS + context // (CONTEXTS // PARENTS)
        new = np.append(True, parent[1:] != parent[:-1]) if len(parent) else np.zeros(0, bool)
        self.up = np.cumsum(new) - 1
        self.where = [context.astype(np.int64), parent[new] % PARENTS, np.zeros(int(word.max(initial=-1)) + 1, np.int64)]
        self.top = parent[new] // PARENTS
        self.customers = [customers.astype(np.int64)]
        self._fill([np.minimum(customers, 1)], None, None)

    def _fill(self, tables: list, chance: list | None, draw) -> None:
        """Seat each level's customers, which are the tables of the level below."""
        leaf = tables[0] if draw is None else draw(0, self.customers[0], chance)
        middle = np.bincount(self.up, weights=leaf, minlength=len(self.top)).astype(np.int64)
        held = np.minimum(middle, 1) if draw is None else draw(1, middle, chance)
        root = np.bincount(self.top, weights=held, minlength=len(self.where[2])).astype(np.int64)
        self.customers = [self.customers[0], middle, root]
        self.tables = [leaf, held, np.minimum(root, 1) if draw is None else draw(2, root, chance)]

    def restore(self, customers: np.ndarray, tables: np.ndarray) -> None:
        """Take up the seating that had these ``tables``, all levels in a row."""
        leaf, held, top = np.split(tables.astype(np.int64), np.cumsum([len(self.up), len(self.top)]))
        middle = np.bincount(self.up, weights=leaf, minlength=len(self.top)).astype(np.int64)
        root = np.bincount(self.top, weights=held, minlength=len(self.where[2])).astype(np.int64)
        self.customers, self.tables = [customers.astype(np.int64), middle, root], [leaf, held, top]

    def chances(self, totals: Totals) -> list[np.ndarray]:
        """Predictive probability of each word: in its contexts, in their parents and at the root."""
        below, found = np.full(len(self.where[2]), 1 / (totals.size[1] + 1)), [np.zeros(0)] * 3
        for level in (2, 1, 0):
            at, d = self.where[level], totals.discounts()[level]
            below = below if level == 2 else below[self.top] if level == 1 else below[self.up]
            own = np.maximum(0, self.customers[level] - d * self.tables[level])
            open_ = _STRENGTH + d * totals.tables[level][at]
            below = found[level] = (own + open_ * below) / (_STRENGTH + totals.customers[level][at])
        return found

    def sweep(self, customers: np.ndarray, chances: list, totals: Totals, rng: np.random.Generator) -> None:
        """Seat every word anew, with new ``customers`` from below."""
        self.customers[0] = customers.astype(np.int64)
        discounts = totals.discounts()

        def draw(level: int, customers: np.ndarray, chance: list) -> np.ndarray:
            above = chance[1][self.up] if level == 0 else chance[2][self.top] if level == 1 else 1 / (totals.size[1] + 1)
            opening = (_STRENGTH + discounts[level] * totals.tables[level][self.where[level]]) * above
            return _seat(customers, opening, discounts[level], rng)

        self._fill([], chances, draw)

    def totals(self) -> np.ndarray:
        own = Totals()
        for level in range(3):
            n = len(own.customers[level])
            own.customers[level][:] = np.bincount(self.where[level], weights=self.customers[level], minlength=n)
            own.tables[level][:] = np.bincount(self.where[level], weights=self.tables[level], minlength=n)
            own.ones[level], own.twos[level] = (self.customers[level] == 1).sum(), (self.customers[level] == 2).sum()
        return own.values


class Vocabulary(NamedTuple):
    """Words that occur more than once, by hash, with their classes and occurrences in the training texts.

    A word that isn't listed occurs once in all, or never in the training texts.
    ``frequent`` are the places of the most frequent words.
    """

    hashes: np.ndarray
    kinds: np.ndarray
    learnt: np.ndarray
    frequent: np.ndarray

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where each word is listed, or -1."""
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, place, -1)

    def ranks(self, places: np.ndarray) -> np.ndarray:
        """Each listed word's number among the frequent ones, or -1."""
        rank = np.minimum(np.searchsorted(self.frequent, places), len(self.frequent) - 1)
        return np.where(self.frequent[rank] == places, rank, -1)


class State(NamedTuple):
    """What all tasks know of one seating: totals, each listed word's tables, and the frequent words' chances by class."""

    totals: np.ndarray
    tables: np.ndarray
    chances: np.ndarray


class Leaves:
    """Seats of pairs of a ``word`` and the word ``before`` it, and above them those of all but frequent words.

    Pairs come in the order of their words. ``before`` is a place in the vocabulary.
    Beyond it are, by class, the words that aren't listed: first those never learnt
    from, then those learnt from once, each of which has a restaurant with one customer.
    """

    def __init__(self, vocabulary: Vocabulary, word: np.ndarray, before: np.ndarray, customers: np.ndarray) -> None:
        n = len(vocabulary.kinds)
        self.listed, self.before = before < n, np.minimum(before, n - 1)
        kind = np.where(self.listed, vocabulary.kinds[self.before], (before - n) % CONTEXTS).astype(np.int64)
        once = before >= n + CONTEXTS
        self.customers, self.single = customers.astype(np.int64), once
        self.visits = np.where(self.listed, vocabulary.learnt[self.before], once).astype(np.int64)
        rank = vocabulary.ranks(word)
        rare = rank < 0
        number = np.cumsum(np.diff(word[rare], prepend=word[rare][:1]) != 0)
        cells, up = np.unique(number * CONTEXTS + kind[rare], return_inverse=True)
        self.own = len(cells)
        self.up = self.own + rank * CONTEXTS + kind
        self.up[rare] = up
        self.first = np.where(self.listed, np.minimum(self.customers, 1), self.customers)
        self.tables, self.moving = self.first.copy(), np.flatnonzero(self.listed & (self.customers > 1))
        self.above = Seating(cells // CONTEXTS, cells % CONTEXTS, self._sent(self.tables)[: self.own])

    def _sent(self, tables: np.ndarray) -> np.ndarray:
        """Customers sent to each class of each word: own words first, then the frequent ones."""
        return np.bincount(self.up, weights=tables, minlength=self.own)

    def seats(self) -> np.ndarray:
        return np.concatenate([self.tables, *self.above.tables]).astype(np.int32)

    def restore(self, seats: np.ndarray) -> None:
        """Take up an earlier seating of the same pairs, as ``seats`` gave it."""
        self.tables = seats[: len(self.tables)].astype(np.int64)
        self.above.restore(self._sent(self.tables)[: self.own], seats[len(self.tables) :])

    def sweep(self, state: State, rng: np.random.Generator) -> None:
        totals, at = Totals(state.totals), self.moving
        chances, discount = self.above.chances(totals), totals.discounts()[3]
        above = np.concatenate([chances[0], state.chances])[self.up[at]]
        opening = (_STRENGTH + discount * state.tables[self.before[at]]) * above
        self.tables[at] = _seat(self.customers[at], opening, discount, rng)
        self.above.sweep(self._sent(self.tables)[: self.own], chances, totals, rng)

    def chances(self, state: State) -> np.ndarray:
        """Predictive probability of each pair's word after the word before it."""
        totals = Totals(state.totals)
        discount = totals.discounts()[3]
        above = np.concatenate([self.above.chances(totals)[0], state.chances])[self.up]
        seated = np.where(self.listed, self.customers - discount * self.tables, self.single * (1 - discount))
        held = np.where(self.listed, state.tables[self.before], self.single)
        return (seated + (_STRENGTH + discount * held) * above) / (_STRENGTH + self.visits)

    def shares(self, places: int, begun: bool) -> tuple[np.ndarray, np.ndarray]:
        """Places and numbers to add up over all tasks.

        First come the tables at each of ``places`` listed words, then the frequent
        words' customers by class, both as what was added since all pairs had their
        ``first`` tables if ``begun``; last the totals.
        """
        more = self.tables - self.first if begun else self.tables
        at = np.flatnonzero(more)
        listed, often = at[self.listed[at]], at[self.up[at] >= self.own]
        totals = Totals(self.above.totals())
        totals.ones[3] = (self.customers[self.listed] == 1).sum() + self.customers[self.single].sum()
        totals.twos[3] = (self.customers[self.listed] == 2).sum()
        place = np.concatenate([self.before[listed], places + self.up[often] - self.own])
        place, back = np.unique(place, return_inverse=True)
        n = np.bincount(back, weights=np.concatenate([more[listed], more[often]]), minlength=len(place))
        return np.append(place, np.arange(len(totals.values)) - len(totals.values)), np.append(n, totals.values).astype(np.int64)


def _vocabulary(scratch: Scratch, documents: DataFrame) -> tuple[Vocabulary, int, int, int]:
    """The vocabulary, the number of all tokens, and those of tokens and distinct words learnt from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            hashes, kinds, first = _tokens(batch)
            train = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False), np.diff(first))
            word, at, back = np.unique(hashes, return_index=True, return_inverse=True)
            n, learnt = np.bincount(back), np.bincount(back, weights=train).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "kind": kinds[at].astype(np.int32), "n": n, "learnt": learnt})

    counted = documents.select("text", "held_out").mapInArrow(count, "word long, kind int, n long, learnt long")
    words = scratch.keep(counted.groupBy("word").agg(F.max("kind").alias("kind"), F.sum("n").alias("n"), F.sum("learnt").alias("learnt")))
    sums = words.agg(F.sum("n"), F.sum("learnt"), F.count_if(F.col("learnt") > 0)).first()
    end = int(_END.view(np.int64))
    found = words.where((F.col("n") > 1) & (F.col("learnt") > 0) & (F.col("word") != end)).select("word", "kind", "learnt").toArrow()
    ends = words.where(F.col("word") == end).select("learnt").first()
    hashes = np.append(found["word"].to_numpy().view(np.uint64), _END)
    kinds = np.append(found["kind"].to_numpy(), 0).astype(np.uint8)
    learnt = np.append(found["learnt"].to_numpy(), ends.learnt if ends else 0)
    order = np.argsort(hashes)
    hashes, kinds, learnt = hashes[order], kinds[order], learnt[order]
    often = np.lexsort((hashes, -learnt, hashes != _END))[:FREQUENT]
    return Vocabulary(hashes, kinds, learnt, np.sort(often)), *(int(n or 0) for n in sums)


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each ``doc_id``.

    The model learns from the whole ``text`` of all documents but those where
    ``held_out`` is true, and scores all. Tokens are the words between ASCII white
    space, with A-Z as a-z, and one end for each document. ``score`` is the log10
    probability of all tokens of the text; ``10 ** (-score / n_tokens)`` is its
    perplexity. ``base_score`` is the same for single words with add-one
    smoothing, and ``n_known`` counts tokens that occur in the training texts. A
    null text is empty. Rows that share an id, or have none, are summed up in one
    row. Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "language-model")
    documents = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    context = documents.sparkSession.sparkContext
    vocabulary, tokens, *size = _vocabulary(scratch, documents)
    buckets, listed, often = max(1, -(-tokens // PER_BUCKET)), len(vocabulary.hashes), len(vocabulary.frequent)
    # Tasks build these classes themselves, so executors can do without the package. Only dealing
    # looks words up by hash; what stays with every task after that is a few bytes a word.
    all_words = context.broadcast(tuple(vocabulary))
    learnt = vocabulary.learnt.astype(np.min_scalar_type(vocabulary.learnt.max()))
    known_words = context.broadcast((vocabulary.hashes[:0], vocabulary.kinds, learnt, vocabulary.frequent))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Occurrences of pairs by bucket; counts of pairs of frequent words and all that is known of the documents under negative buckets."""
        vocabulary, counts = Vocabulary(*all_words.value), np.zeros(often * often, dtype=np.int64)
        part, held, waiting = TaskContext.get().partitionId() << 32, [], 0

        def bundle() -> pa.RecordBatch:
            owners = np.cumsum([0] + [len(own[4]) for own in held])
            # A mark is a document's number and, as its last bit, whether it is learnt from.
            mark = np.concatenate([own[3] + np.uint16(2 * first) for own, first in zip(held, owners)])
            bucket, word, before = (np.concatenate([own[i] for own in held]) for i in range(3))
            order = np.argsort(bucket, kind="stable")
            bucket, word, before, mark = bucket[order], word[order], before[order], mark[order]
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            new = np.append(True, (mark[1:] != mark[:-1]) | (bucket[1:] != bucket[:-1]))[: len(mark)]
            at = np.flatnonzero(new)
            runs, run_cuts = np.diff(np.append(at, len(mark))).astype(np.int32), np.searchsorted(at, cuts)
            steps = np.diff(mark[at], prepend=np.uint16(0))
            used = np.flatnonzero(np.diff(cuts))
            steps[run_cuts[used]] = mark[cuts[used]]
            rows = [(-17 - (part + (part >> 32)) % buckets, part, _pack(*(np.concatenate([own[i] for own in held]) for i in range(4, 11))))]
            for b in used.tolist():
                own, run = slice(cuts[b], cuts[b + 1]), slice(run_cuts[b], run_cuts[b + 1])
                rows.append((b, part, _pack(word[own], before[own], steps[run], runs[run])))
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), dealt.types)], schema=dealt)

        for batch in groups(batches):
            hashes, kinds, first = _tokens(batch)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
            train = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            distinct, back = np.unique(hashes, return_inverse=True)
            places = vocabulary.places(distinct)
            word, rank = places[back], vocabulary.ranks(places)[back]
            # A word that isn't listed was learnt from once if its text is one to learn from, else never.
            occurs = np.where(word < 0, train[owner], vocabulary.learnt[places][back])
            known = np.add.reduceat(occurs > 0, first[:-1], dtype=np.int64)
            base = np.add.reduceat(np.log10((occurs + 1) / (size[0] + size[1] + 1)), first[:-1])
            # The last token is an end, which is also what comes before the first.
            before, rank_before = np.roll(word, 1), np.roll(rank, 1)
            before = np.where(before < 0, listed + np.roll(kinds, 1).astype(np.int64) + CONTEXTS * train[owner], before)
            both = (rank >= 0) & (rank_before >= 0)
            pair = (rank * often + rank_before)[both].astype(np.int32)
            counts += np.bincount(pair[train[owner[both]]], minlength=len(counts))
            rest = np.flatnonzero(~both)
            dealt_by = np.where(rank[rest] >= 0, np.roll(hashes, 1)[rest], hashes[rest])
            ids = batch.column("doc_id")
            held.append(
                (
                    (dealt_by % np.uint64(buckets)).astype(np.min_scalar_type(buckets)), word[rest].astype(np.int32), before[rest].astype(np.int32),
                    (2 * owner + train[owner])[rest].astype(np.uint16), np.diff(first), known, base,
                    ids.fill_null(0).to_numpy(), (ids.is_null().to_numpy(zero_copy_only=False) + 2 * ~train).astype(np.uint8),
                    np.bincount(owner[both], minlength=batch.num_rows), pair,
                )
            )
            waiting += len(hashes)
            if len(held) == BUNDLE or waiting > BUNDLE * PER_BUCKET:
                yield bundle()
                part, held, waiting = part + 1, [], 0
        if held:
            yield bundle()
        rows = [{"bucket": -1 - i, "part": 0, "tokens": _pack(own)} for i, own in enumerate(np.array_split(counts, 16))]
        yield pa.RecordBatch.from_pylist(rows, schema=dealt)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each bucket: its pairs of words with their counts, and each occurrence's pair."""
        now, held = None, []

        def row() -> pa.RecordBatch:
            if now < 0:
                return pa.RecordBatch.from_pylist([{"bucket": now, "tokens": _pack(held[0])}], schema=gathered)
            parts, words, before, steps, runs = (list(column) for column in zip(*held))
            train = np.concatenate([np.cumsum(own, dtype=np.uint16) & 1 for own in steps])
            sizes, runs, words = np.array([len(own) for own in runs]), np.concatenate(runs), np.concatenate(words).astype(np.int64)
            # Words that aren't listed are all different, or never learnt from.
            words = np.where(words < 0, listed + np.arange(len(words)), words)
            width = listed + 2 * CONTEXTS
            pairs, pair = np.unique(words * width + np.concatenate(before), return_inverse=True)
            counts = np.bincount(pair, weights=np.repeat(train, runs), minlength=len(pairs))
            packed = {
                "bucket": now,
                "pairs": _pack(*(column.astype(np.int32) for column in (pairs // width, pairs % width, counts))),
                "tokens": _pack(pair.astype(np.int32), np.concatenate(steps), runs, np.array(parts, np.int64), sizes),
            }
            return pa.RecordBatch.from_pylist([packed], schema=gathered)

        for part in _rows(batches):
            if part["bucket"] < -16:
                yield pa.RecordBatch.from_pylist([part], schema=gathered)
                continue
            if now is not None and part["bucket"] != now:
                yield row()
                held = []
            now = part["bucket"]
            if now < 0:
                counts = _unpack(part["tokens"], "i8")[0]
                held = [held[0] + counts if held else counts]
            else:
                held.append((part["part"], *_unpack(part["tokens"], "i4 i4 u2 i4")))
        if now is not None:
            yield row()

    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    dealt, gathered, seated = (
        pa.schema([(name, types[kind]) for name, kind in map(str.split, columns.split(", "))])
        for columns in ("bucket int, part long, tokens binary", _GATHERED, _SEATED)
    )
    table = scratch.keep(
        documents.mapInArrow(deal, "bucket int, part long, tokens binary")
        .repartition(buckets + 16, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(gather, _GATHERED)
    )
    all_words.unpersist()
    parts = {-1 - row.bucket: _unpack(row.tokens, "i8")[0] for row in table.where("bucket between -16 and -1").select("bucket", "tokens").collect()}
    counts = np.concatenate([parts[i] for i in sorted(parts)]) if parts else np.zeros(often * often, np.int64)

    def leaves_of(row: dict) -> Leaves:
        words, before, counts = _unpack(row["pairs"], "i4 i4 i4")
        return Leaves(Vocabulary(*known_words.value), words.astype(np.int64), before.astype(np.int64), counts)

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield pa.RecordBatch.from_pydict(dict(zip(("place", "n"), _unpack(row["shares"], "i8 i8"))))

    # The documents stay to the end, the rest of the table is read once.
    known = scratch.keep(table.where("bucket < -16").select("part", F.col("tokens").alias("docs"), F.lit(None).cast("binary").alias("scores")))
    seats = table.where("bucket >= 0").drop("part").withColumns({"seats": F.lit(b""), "mean": F.lit(b"")})
    state, shared = None, None
    own = Leaves(vocabulary, np.repeat(vocabulary.frequent, often), np.tile(vocabulary.frequent, often), counts)
    own_mean, top, chances, first = np.zeros(len(counts)), None, None, 0

    def seated_before(row: dict, state: State, sweep: int) -> tuple[Leaves, np.ndarray]:
        """A bucket's words as the last ``sweep`` seated them, and the mean chances of its pairs up to that one."""
        leaves = leaves_of(row)
        leaves.restore(_unpack(row["seats"], "i4")[0])
        mean = np.frombuffer(row["mean"]) if row["mean"] else np.zeros(len(leaves.up))
        return leaves, mean + leaves.chances(state) / SAMPLES if sweep > BURN_IN else mean

    for sweep in range(BURN_IN + SAMPLES + 1):

        def seat(batches: Iterator[pa.RecordBatch], sweep: int = sweep, shared: Broadcast | None = shared) -> Iterator[pa.RecordBatch]:
            """Seat each bucket's words once more; ``shares`` are what all tasks have to know of it."""
            for row in _rows(batches):
                if shared is None:
                    leaves = leaves_of(row)
                else:
                    state = State(*shared.value)
                    leaves, mean = seated_before(row, state, sweep - 1)
                    leaves.sweep(state, np.random.default_rng([row["bucket"], sweep - 1]))
                    # Nothing is averaged yet while the seatings don't count.
                    row["mean"] = mean.tobytes() if sweep - 1 > BURN_IN else b""
                row |= {"seats": _pack(leaves.seats()), "shares": _pack(*leaves.shares(listed, sweep > 0))}
                yield pa.RecordBatch.from_pylist([row], schema=seated)

        if sweep:
            own.sweep(state, np.random.default_rng([buckets, sweep - 1]))
        last, seats = seats if sweep else table, scratch.keep(seats.drop("shares").mapInArrow(seat, _SEATED))
        scratch.drop(last)
        shares = seats.select("shares").mapInArrow(unfold, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        added = np.zeros(listed + often * CONTEXTS + len(Totals().values))
        for place, n in (own.shares(listed, sweep > 0), (shares["place"].to_numpy(), shares["n"].to_numpy())):
            added[place] += n
        tables, totals = added[: -len(Totals().values)], Totals(added[-len(Totals().values) :])
        first = tables if not sweep else first
        tables = first + tables if sweep else tables
        if top is None:
            top = Seating(np.repeat(np.arange(often), CONTEXTS), np.tile(np.arange(CONTEXTS), often), tables[listed:])
        else:
            top.sweep(tables[listed:], chances, Totals(state.totals), np.random.default_rng([buckets + 1, sweep]))
        totals.values += top.totals()
        totals.size[:] = size
        chances = top.chances(totals)
        state = State(totals.values, tables[:listed].astype(np.int32), chances[0])
        if shared is not None:
            shared.unpersist()
        shared = context.broadcast(tuple(state))

        if sweep > BURN_IN:
            own_mean += own.chances(state) / SAMPLES

    frequent_scores = context.broadcast(np.log10(own_mean))

    def score_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What each bucket adds to the scores of its documents, by the part that they were dealt in."""
        state = State(*shared.value)
        for row in _rows(batches):
            pair, steps, runs, parts, sizes = _unpack(row["tokens"], "i4 u2 i4 i8 i8")
            mean = seated_before(row, state, BURN_IN + SAMPLES)[1]
            scores = np.rint(np.add.reduceat(np.log10(mean)[pair], np.cumsum(runs, dtype=np.int64) - runs) / _UNIT).astype(np.int64)
            cuts = np.cumsum(sizes)[:-1]
            packed = [_pack(*own) for own in zip(np.split(steps, cuts), np.split(scores, cuts))]
            yield pa.RecordBatch.from_pydict({"part": parts, "docs": pa.nulls(len(parts), pa.binary()), "scores": pa.array(packed, pa.binary())})

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each document of a part."""
        now, docs, held = None, b"", []

        def summed() -> pa.RecordBatch:
            n_tokens, n_known, base, ids, flags, often, pair = _unpack(docs, "i8 i8 f8 i8 u1 i8 i4")
            whose = np.concatenate([np.repeat(np.arange(len(ids)), often), *(np.cumsum(steps, dtype=np.uint16) >> 1 for steps, _ in held)])
            scores = np.concatenate([frequent_scores.value[pair], *(own * _UNIT for _, own in held)])
            return pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(ids, mask=flags % 2 > 0), "held_out": flags > 1, "n_tokens": n_tokens, "n_known": n_known,
                    "base": base, "score": np.bincount(whose, scores, len(ids)),
                }
            )

        for row in _rows(batches):
            if now is not None and row["part"] != now:
                yield summed()
                held = []
            now = row["part"]
            if row["docs"] is None:
                held.append(_unpack(row["scores"], "u2 i8"))
            else:
                docs = row["docs"]
        if now is not None:
            yield summed()

    return (
        seats.drop("shares")
        .mapInArrow(score_rest, "part long, docs binary, scores binary")
        .union(known)
        .repartition(buckets // 4 + 1, "part")
        .sortWithinPartitions("part")
        .mapInArrow(sum_up, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double")
        .groupBy("doc_id")
        .agg(
            F.max("held_out").alias("held_out"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            F.lit(size[0]).cast("long").alias("train_tokens"),
            F.sum("base").alias("base_score"),
            F.sum("score").alias("score"),
        )
    )
