"""Near-duplicate documents: MinHash signatures, banding, and links confirmed on the full shingle sets.

1. Every text becomes its set of distinct word shingles; equal sets are one node from here on.
2. Universal hash functions give each set a signature of minima; runs of minima are its bands.
3. Sets that share a band are compared with the band's pivot (its least id), never all with all.
4. Candidates whose signatures agree often enough are checked on the full sets.
5. Alternating large-star and small-star steps turn the links into components.
6. Large bands whose members are still in different components get further pivots, so that a group
   whose first pivot is an outlier is joined.
7. In every band that is still open, members of different components are compared in blocks of
   bounded size: first their signatures, then the full sets of those that agree. Each pair is compared
   in the first band it shares, and only links leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcluster.llm.graph import connected_components
from pointcluster.llm.tables import Scratch, likely_rows
from pointcluster.llm.words import groups, mix, shingle_sets, split_words, text_bytes

#: Minima in a band, and bands: two sets with a Jaccard similarity of 0.75 share no band once in 440,000 times.
ROWS, BANDS = 5, 48
#: Signatures that agree in a smaller share of their minima are not compared further: a pair with a
#: similarity of 0.75 agrees so little once in 280,000 times.
LEAST_AGREEMENT = 0.62
#: Further pivots of every large band that is still open after the first.
PIVOTS = 4
#: Members of an open band, and shingles of theirs, that are held at a time to be compared with the others.
BLOCK, BLOCK_SHINGLES = 512, 10_000_000
#: Members of one pivot that are checked in one go.
MEMBERS = 500

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"


def sketches(documents: DataFrame, words: int = 5) -> DataFrame:
    """Each document's set size, two hashes of its whole set, its bands and the last byte of each minimum."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 31, ROWS * BANDS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, ROWS * BANDS, dtype=np.uint32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            sets, first = shingle_sets(split_words(*text_bytes(batch.column("text"))), words)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            minima = np.zeros((batch.num_rows, ROWS * BANDS), dtype=np.uint32)
            whole = np.zeros((batch.num_rows, 2), dtype=np.uint64)
            if len(full):
                starts = first[:-1][full]
                short = (sets >> np.uint64(20)).astype(np.uint32)
                room = np.empty_like(short)
                for k, (factor, shift) in enumerate(zip(factors, shifts)):
                    np.multiply(short, factor, out=room)
                    np.add(room, shift, out=room)
                    minima[full, k] = np.minimum.reduceat(room, starts)
                whole[full, 0] = np.add.reduceat(mix(sets), starts)
                whole[full, 1] = np.add.reduceat(mix(sets + np.uint64(1 << 60)), starts)
            bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (batch.num_rows, BANDS))
            for row in range(ROWS):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + minima[:, row::ROWS])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(whole[:, 0].view(np.int64)),
                    pa.array(whole[:, 1].view(np.int64)),
                    pa.ListArray.from_arrays(
                        np.arange(0, batch.num_rows * BANDS + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64)
                    ),
                    pa.array([row.tobytes() for row in minima.astype(np.uint8)], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"],
            )

    return documents.select("doc_id", "text").mapInArrow(sketch, _SKETCH)


def _agreeing(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` whose signatures agree in at least ``LEAST_AGREEMENT`` of their bytes."""
    signed = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("signature").alias("x")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("signature").alias("y")), "b"
    )

    def agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (
                np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=np.uint8).reshape(batch.num_rows, -1)
                for name in ("x", "y")
            )
            yield batch.select(["a", "b"]).filter(pa.array((x == y).mean(axis=1) >= LEAST_AGREEMENT))

    return signed.select("a", "b", "x", "y").mapInArrow(agreeing, "a long, b long")


def _alike_across(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Who is to be compared with whom in the bands that span several components (``own``).

    A band's members are dealt into blocks of bounded size. Members outside the band's
    largest component visit every block, so each pair of different components meets.
    Returns for each block the members to hold, and the others with the ids of their ``partners``.
    """
    sized = placed.join(sets.withColumnRenamed("doc_id", "id"), "id")
    shares = sized.groupBy("band", "own").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    bands = shares.groupBy("band").agg(
        F.max_by("own", F.struct("n", "own")).alias("most"),
        F.ceil(F.greatest(F.sum("n") / BLOCK, F.sum("size") / BLOCK_SHINGLES)).alias("blocks"),
    )
    home = F.pmod(F.xxhash64("id"), "blocks")
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    rows = (
        sized.join(bands, "band")
        .withColumn("home", home)
        .withColumn("block", F.explode(F.when(F.col("own") == F.col("most"), F.array("home")).otherwise(everywhere)))
        .select("band", "block", (F.col("home") != F.col("block")).alias("visitor"), "id", "own", "bands", "signature")
    )

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def named(key: tuple, ids: np.ndarray, partners: list) -> pa.RecordBatch:
            columns = [pa.array(np.full(len(ids), part, np.int64)) for part in key] + [pa.array(ids, pa.int64())]
            return pa.RecordBatch.from_arrays(
                [*columns, pa.array(partners, pa.list_(pa.int64()))], names=["band", "block", "id", "partners"]
            )

        key, wanted = None, np.zeros(0, bool)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column("band").to_numpy(), batch.column("block").to_numpy()], axis=1)
            ids, own = batch.column("id").to_numpy(), batch.column("own").to_numpy()
            stays = ~batch.column("visitor").to_numpy(zero_copy_only=False)
            shared = batch.column("bands").flatten().to_numpy().reshape(len(ids), -1)
            signed = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(ids)]):
                if key != tuple(keys[start]):
                    if wanted.any():
                        yield named(key, held[0][wanted], [None] * int(wanted.sum()))
                    key, held, wanted = tuple(keys[start]), (ids[:0], own[:0], shared[:0], signed[:0]), wanted[:0]
                before, here = len(held[0]), np.arange(start, end)[stays[start:end]]
                held = tuple(np.concatenate([old, new[here]]) for old, new in zip(held, (ids, own, shared, signed)))
                wanted = np.concatenate([wanted, np.zeros(len(here), bool)])
                asking, partners = [], []
                for row in range(start, end):
                    # A member that stays is compared with those before it, a visitor with all.
                    upto = before if stays[row] else len(held[0])
                    before += int(stays[row])
                    others = np.flatnonzero(held[1][:upto] != own[row])
                    equal = np.count_nonzero(held[3][others] == signed[row], axis=1)
                    others = others[equal >= LEAST_AGREEMENT * signed.shape[1]]
                    first = (held[2][others] == shared[row]).argmax(axis=1)
                    others = others[shared[row][first] == key[0]]
                    if len(others):
                        wanted[others] = True
                        asking.append(ids[row])
                        partners.append(held[0][others])
                if asking:
                    yield named(key, np.array(asking), partners)
        if wanted.any():
            yield named(key, held[0][wanted], [None] * int(wanted.sum()))

    dealt = rows.repartition("band", "block").sortWithinPartitions("band", "block", "visitor")
    return dealt.mapInArrow(alike, "band long, block long, id long, partners array<long>")


def _confirmed_across(alike: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The links ``a, b`` between the members and ``partners`` of ``_alike_across``, on their full shingle sets."""
    texts = likely_rows(texts, "doc_id", alike.select("id")).withColumnRenamed("doc_id", "id")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, {}
        for batch in groups(batches):
            sets, first = shingle_sets(split_words(*text_bytes(batch.column("text"))), words)
            found_a, found_b = [], []
            names = (batch.column(name).to_pylist() for name in ("band", "block", "id"))
            for i, (band, block, name) in enumerate(zip(*names)):
                if key != (band, block):
                    key, held = (band, block), {}
                own, partners = sets[first[i] : first[i + 1]], batch.column("partners")[i]
                if not len(own):
                    continue  # an empty text under an id that another text has too
                if not partners.is_valid:
                    held[name] = own.copy()
                    continue
                partners = partners.as_py()
                sizes = np.array([len(held[partner]) for partner in partners])
                theirs = np.concatenate([held[partner] for partner in partners])
                same = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
                both = np.add.reduceat(same.astype(np.int64), np.cumsum(sizes) - sizes)
                linked = np.flatnonzero(100 * both >= percent * (len(own) + sizes - both))
                found_a += [name] * len(linked)
                found_b += [partners[k] for k in linked]
            yield pa.RecordBatch.from_pydict({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})

    return (
        alike.join(texts, "id")
        .repartition("band", "block")
        .sortWithinPartitions("band", "block", F.col("partners").isNotNull())
        .mapInArrow(confirm, "a long, b long")
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` with ``100 * |both| >= percent * |either|`` on their full shingle sets.

    Every ``a`` is sent once for each ``MEMBERS`` of its partners, each partner once; a task
    holds one ``a`` at a time, however many partners it has.
    """
    texts = likely_rows(texts, "doc_id", pairs.select(F.explode(F.array("a", "b")).alias("id")))
    share = F.pmod(F.xxhash64("b"), F.ceil(F.col("n") / MEMBERS)).cast("int")
    dealt = pairs.join(pairs.groupBy("a").agg(F.count("*").alias("n")), "a").select("a", "b", share.alias("part"))
    members = dealt.join(texts.select(F.col("doc_id").alias("b"), "text"), "b").select("a", "part", "b", "text")
    heads = (
        dealt.select("a", "part")
        .distinct()
        .join(texts.select(F.col("doc_id").alias("a"), "text"), "a")
        .select("a", "part", F.lit(None).cast("long").alias("b"), "text")
    )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, against = None, None
        for batch in groups(batches):
            sets, first = shingle_sets(split_words(*text_bytes(batch.column("text"))), words)
            found_a, found_b = [], []
            for i, (a, b) in enumerate(zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())):
                own = sets[first[i] : first[i + 1]]
                if not len(own):
                    continue  # an empty text under an id that another text has too
                if b is None:
                    head, against = a, own.copy()
                    continue
                assert head == a
                at = np.searchsorted(against, own)
                both = int((against[np.minimum(at, len(against) - 1)] == own).sum())
                if 100 * both >= percent * (len(own) + len(against) - both):
                    found_a.append(a)
                    found_b.append(b)
            yield pa.RecordBatch.from_pydict({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})

    return (
        heads.union(members)
        .repartition("a", "part")
        .sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
        .mapInArrow(confirm, "a long, b long")
    )


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents`` (``doc_id``, ``text``).

    Documents are linked when at least ``percent`` in 100 of their distinct
    shingles of ``words`` words are shared; ``component_id`` is the least id
    reachable over links, and ``kept`` marks the one document of each component
    that has it. A text with fewer words is one shingle; null and wordless texts
    have none and stay alone. Rows that share an id count as one document; a row
    without an id gets no component and is kept. Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    sketched = scratch.keep(sketches(documents, words))
    whole = ["set_a", "set_b", "n_shingles"]
    full = sketched.where("doc_id is not null and n_shingles > 0")
    nodes = full.groupBy(*whole).agg(F.min("doc_id").alias("node"))
    same = full.select("doc_id", *whole).join(nodes, whole).select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    sets = scratch.keep(
        full.join(nodes, whole)
        .where("doc_id = node")
        .dropDuplicates(["doc_id"])
        .select("doc_id", "n_shingles", "bands", "signature")
    )
    texts = documents.where("doc_id is not null").select("doc_id", "text")

    def confirmed(agreeing: DataFrame) -> DataFrame:
        return scratch.keep(_confirmed(scratch.keep(agreeing), texts, words, percent))

    def placed(members: DataFrame, links: DataFrame) -> DataFrame:
        """The members (``band, id``) of bands that span several components, each with its own."""
        parts = connected_components(scratch, links)
        found = members.join(parts, "id", "left").select("band", "id", F.coalesce("component", "id").alias("own"))
        found = scratch.keep(found)
        return found.join(found.groupBy("band").agg(F.min("own").alias("x"), F.max("own").alias("y")).where("x < y"), "band").drop("x", "y")

    banded = sets.select("doc_id", F.explode("bands").alias("band"))
    pivots = banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = scratch.keep(banded.join(pivots, "band").select("band", "a", F.col("doc_id").alias("b")))
    links = confirmed(_agreeing(shared.where("a != b").select("a", "b").distinct(), sets))
    unsettled = scratch.keep(placed(shared.select("band", F.col("b").alias("id")), links))

    dice = [F.xxhash64("id", F.lit(k)).alias("dice") for k in range(PIVOTS)]
    pivot = F.array(*(F.min(F.struct(d, F.col("id").alias("a"), F.col("own").alias("other"))) for d in dice))
    sized = unsettled.groupBy("band").agg(F.count("*").alias("n"), pivot.alias("pivots"))
    # Written first, so that the join below knows its size and need not gather a large band's members.
    large = scratch.keep(sized.where(F.col("n") > BLOCK))
    tried = unsettled.join(large, "band").select("id", "own", F.inline("pivots")).where("own != other")
    links = links.union(confirmed(_agreeing(tried.select("a", F.col("id").alias("b")).distinct(), sets)))
    unsettled = placed(unsettled.select("band", "id"), links)

    alike = scratch.keep(_alike_across(unsettled, sets))
    links = links.union(scratch.keep(_confirmed_across(alike, texts, words, percent)))
    parts = connected_components(scratch, same.union(links))
    return (
        sketched.select("doc_id", "n_shingles")
        .join(parts.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            (F.coalesce("component", "doc_id").eqNullSafe(F.col("doc_id"))).alias("kept"),
        )
    )
