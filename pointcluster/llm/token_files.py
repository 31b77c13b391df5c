"""Token ids on disk as directly addressable codes.

An id is cut into chunks of eight bits. Level 0 holds every id's lowest chunk;
a bitmap marks the ids that go on, and only those have a chunk on the next
level. Counts of marked ids before every 512th bit (the rank directory) lead
from a position on one level to the position on the next, so any token is read
without decoding those around it.

Files are Parquet with one row for each segment of whole documents, written in
ascending order of id: ``levels``, ``bitmaps`` and ``ranks`` hold the codes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Mapping
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.llm.chunks import ChunkTable
from pointcluster.llm.words import groups, text_bytes

#: A segment ends with the document that brings it to this many tokens.
SEGMENT_TOKENS = 1_000_000
#: Texts read at once, in bytes, and new chunks given to the library at once: it holds far more for each token than its id.
READ_BYTES, ENCODED_CHUNKS = 500_000, 4_000
_BLOCK = 512

_SEGMENT = (
    "part int, first long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "levels array<binary>, bitmaps array<binary>, ranks array<binary>"
)
#: A word of Latin letters after a space.
_WORD = re.compile(" [A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Kinds of bytes: the first two are white space, and nothing is known about the last.
_BLANK, _BREAK, _SPACES, _LETTER, _DIGIT, _POINT, _OTHER = range(7)
_KIND = np.full(256, _OTHER, dtype=np.int8)
_KIND[:0x80] = _POINT
_KIND[0x20], _KIND[0x0A], _KIND[0x27] = _BLANK, _BREAK, _OTHER
_KIND[[0x09, 0x0B, 0x0C, 0x0D, *range(0x1C, 0x20)]] = _SPACES
_KIND[0x30:0x3A] = _DIGIT
_KIND[0x41:0x5B] = _KIND[0x61:0x7B] = _LETTER


def pack(ids: np.ndarray) -> dict[str, list[bytes]]:
    """Levels, continuation bitmaps and rank directories of ``ids`` (not negative)."""
    packed = {"levels": [], "bitmaps": [], "ranks": []}
    rest = ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), _BLOCK), dtype=np.int64) if len(more) else np.zeros(0, np.int64)
        packed["levels"].append(rest.astype(np.uint8).tobytes())
        packed["bitmaps"].append(bits.tobytes())
        packed["ranks"].append((np.cumsum(blocks) - blocks).astype("<u4").tobytes())
        rest = rest[more] >> np.uint32(8)
        if not len(rest):
            return packed


def unpack(segment: Mapping[str, list[bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level, bitmap in zip(reversed(segment["levels"]), reversed(segment["bitmaps"])):
        low = np.frombuffer(level, dtype=np.uint8).astype(np.uint32)
        if len(ids):
            low[np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(low), bitorder="little").view(bool)] |= ids << np.uint32(8)
        ids = low
    return ids


def token_at(segment: Mapping[str, list[bytes]], position: int) -> int:
    """The id at ``position`` of a segment, reading one byte and part of a block on each level."""
    token = 0
    for k, (level, bitmap, ranks) in enumerate(zip(segment["levels"], segment["bitmaps"], segment["ranks"])):
        token |= level[position] << (8 * k)
        if not bitmap[position >> 3] >> (position & 7) & 1:
            break
        block = position // _BLOCK
        bits = int.from_bytes(bitmap[block * _BLOCK // 8 : (position >> 3) + 1], "little")
        before = bits & ((1 << (position - block * _BLOCK)) - 1)
        position = int.from_bytes(ranks[4 * block : 4 * block + 4], "little") + before.bit_count()
    return token


def certain_cuts(data: np.ndarray, unbroken: list[bytes]) -> np.ndarray:
    """Places in UTF-8 bytes where the byte-level tokenizer always begins a new token.

    Those are a single space or line break between other characters, and changes
    between letters, digits and marks, all in ASCII; apostrophes are left alone,
    since they may belong to the letters after them, and so is all inside ``unbroken`` strings.
    """
    kind = _KIND[data]
    if len(data) < 3:
        return np.zeros(0, np.int64)
    before, here, after = kind[:-2], kind[1:-1], kind[2:]
    solid = (before >= _LETTER) & (after >= _LETTER)
    blank = solid & (here <= _BREAK)
    changed = (before >= _LETTER) & (here >= _LETTER) & (before != here) & (before != _OTHER) & (here != _OTHER)
    changed[1:] |= blank[:-1] & (before[1:] == _BREAK)
    cut = blank | changed
    raw = data.tobytes()
    for name in unbroken:
        at = raw.find(name)
        while at >= 0:
            cut[at : at + len(name) - 1] = False
            at = raw.find(name, at + 1)
    return np.flatnonzero(cut) + 1


class _Library:
    """Ids of chunks from the tokenizers library; runs of letters skip its slow search for word ends."""

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.library = Tokenizer.from_str(tokenizer)
        self.any_text = self.library.pre_tokenizer
        self.only_words = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(" ", "merged_with_next"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.special = [token.content.encode() for token in self.library.get_added_tokens_decoder().values()]
        # Each character of a token's name stands for one byte.
        self.width = np.zeros(self.library.get_vocab_size(), dtype=np.int64)
        for token, i in self.library.get_vocab().items():
            self.width[i] = len(token)

    def encode(self, chunks: list[str], leads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunks in a row, and how many each has."""
        parts = [self._encode_some(chunks[at : at + ENCODED_CHUNKS]) for at in range(0, len(chunks), ENCODED_CHUNKS)]
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([sizes for _, sizes in parts])

    def _encode_some(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = np.fromiter((_WORD.fullmatch(chunk) is not None for chunk in chunks), dtype=bool, count=len(chunks))
        words = [chunk for chunk, is_word in zip(chunks, plain.tolist()) if is_word]
        rest = [chunk for chunk, is_word in zip(chunks, plain.tolist()) if not is_word]
        self.library.pre_tokenizer = self.any_text
        parts = [found.ids for found in self.library.encode_batch_fast(rest, add_special_tokens=False)]
        self.library.pre_tokenizer = self.only_words
        ids = [np.array(self.library.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, dtype=np.int32)]
        ends = np.searchsorted(np.cumsum(self.width[ids[0]]), np.cumsum([len(word.encode()) for word in words])) + 1
        sizes = np.concatenate([np.diff(ends, prepend=0), np.fromiter(map(len, parts), np.int64, len(parts))]).astype(np.int64)
        flat = np.concatenate([*ids, np.fromiter(chain.from_iterable(parts), np.int32)])
        # Back into the order of the chunks.
        order = np.argsort(np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)]), kind="stable")
        starts = (np.cumsum(sizes) - sizes)[order]
        sizes = sizes[order]
        where = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        return flat[where + np.arange(len(where))], sizes


def write_token_files(documents: DataFrame, tokenizer: str, end: int, path: str) -> None:
    """Tokenize ``text`` of all documents and write the ids under ``path``.

    ``tokenizer`` is the content of a byte-level tokenizer file of the tokenizers
    library, and ``end`` is the id put after each document. Documents are written
    in ascending order of ``doc_id``, one without an id first; a null text is
    empty. Sorting is spread over range partitions.
    """
    # A worker's later tasks find the library that its first one has loaded.
    shared = documents.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        library = shared.value.get("library") or shared.value.setdefault("library", _Library(shared.value["tokenizer"]))
        table, part, first = ChunkTable(library.encode), TaskContext.get().partitionId(), 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def segment() -> pa.RecordBatch:
            nonlocal first
            ids = np.concatenate([ids for _, _, ids in held])
            row = {
                "part": part, "first": first, "n_tokens": len(ids), "doc_ids": [i for own, _, _ in held for i in own],
                "doc_tokens": np.concatenate([sizes for _, sizes, _ in held]),
            } | pack(ids)
            first += len(ids)
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema=to_arrow)

        for batch in groups(batches, size=READ_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            ids, starts = table.join(data, offsets, certain_cuts(data, library.special))
            held.append((batch.column("doc_id").to_pylist(), np.diff(starts) + 1, np.insert(ids, starts[1:], end)))
            if sum(len(ids) for _, _, ids in held) >= SEGMENT_TOKENS:
                yield segment()
        if held:
            yield segment()

    wide = pa.list_(pa.int64())
    codes = pa.list_(pa.binary())
    to_arrow = pa.schema(
        [("part", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", wide), ("doc_tokens", wide)]
        + [(name, codes) for name in ("levels", "bitmaps", "ranks")]
    )
    (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(segments, _SEGMENT)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The segments under ``path`` with ``start``, the number of tokens in all files before each."""
    stored = spark.read.schema(_SEGMENT).parquet(path)
    counts = sorted((r.part, r.n) for r in stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    starts = [0, *accumulate(n for _, n in counts)]
    begin = spark.createDataFrame([(part, at) for (part, _), at in zip(counts, starts)], "part int, begin long")
    return stored.join(F.broadcast(begin), "part").withColumn("start", F.col("begin") + F.col("first")).drop("begin")


def document_tokens(segments: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` for every document of ``segments``, as ``read_token_files`` returns them."""

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum([0, *row["doc_tokens"]])
                ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(unpack(row).view(np.int32)))
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": pa.array(row["doc_ids"], pa.int64()), "start": row["start"] + ends[:-1], "ids": ids}
                )

    return segments.select("start", "doc_ids", "doc_tokens", "levels", "bitmaps").mapInArrow(
        unpacked, "doc_id long, start long, ids array<int>"
    )
