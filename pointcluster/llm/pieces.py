"""SentencePiece ids of whole texts, and texts from ids.

A piece may only begin with white space markers, never contain one after another
character. So a text falls apart into marked words, and each distinct marked
word is segmented once; ids are joined back by position.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcluster.llm.chunks import ChunkTable
from pointcluster.llm.words import groups, text_bytes

_MARK = "▁"


def _separable(processor) -> bool:
    """Whether no piece has a marker after another character and texts are taken as they are."""
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    return processor.encode("a  b ") == processor.encode("a") + processor.encode(" b") + [processor.piece_to_id(_MARK)] and all(
        _MARK not in piece.lstrip(_MARK) for piece in pieces
    )


def marked_words(data: np.ndarray) -> np.ndarray:
    """Where marked words begin inside texts: at spaces after anything but a space or a marker."""
    at = np.flatnonzero(data == 0x20)
    at = at[at > 0]
    at = at[data[at - 1] != 0x20]
    return at[data[at - 1] != _MARK.encode()[-1]]


def encode_pieces(documents: DataFrame, model: bytes) -> DataFrame:
    """``documents`` with ``ids`` (array of int): ``text`` as the SentencePiece model segments it.

    ``model`` is the content of a model file. No begin or end ids are added. A
    null or empty text has no ids. A column named ``ids`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=shared.value)
        separable = _separable(processor)

        def segment(words: list[str], leads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            # The processor puts a marker before each text, so one space goes from a word that has its own.
            own = [word if first else word[1:] for word, first in zip(words, leads.tolist())]
            found = [ids if word else [processor.piece_to_id(_MARK)] for word, ids in zip(own, processor.encode(own, num_threads=1))]
            sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            return np.fromiter(chain.from_iterable(found), dtype=np.int32, count=int(sizes.sum())), sizes

        table = ChunkTable(segment)
        for batch in groups(batches):
            data, offsets = text_bytes(batch.column("text"))
            ids, starts = table.join(data, offsets, marked_words(data) if separable else offsets[:0])
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["ids"] = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_pydict(columns)

    rest = documents.drop("ids")
    return rest.mapInArrow(encode, _nullable(rest.withColumn("ids", F.lit(None).cast("array<int>"))))


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Replace ``ids``, as made by ``encode_pieces``, by ``decoded``, the text they stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=shared.value)
        pieces = [
            bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace(_MARK, " ").encode()
            for i, piece in enumerate(map(processor.id_to_piece, range(processor.get_piece_size())))
        ]
        letters = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        sizes = np.fromiter(map(len, pieces), dtype=np.int64)
        begins = np.cumsum(sizes) - sizes
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                column = part.column("ids")
                offsets = column.offsets.to_numpy().astype(np.int64)
                ids = column.flatten().to_numpy()
                ends = np.concatenate([[0], np.cumsum(sizes[ids])])
                where = np.repeat(begins[ids] - ends[:-1], sizes[ids])
                where += np.arange(len(where))
                text = letters[where]
                cuts = ends[offsets - offsets[0]]
                # The first marker of a text stands for no character of it.
                led = cuts[:-1][np.diff(cuts) > 0]
                keep = np.ones(len(text), dtype=bool)
                keep[led[text[led] == 0x20]] = False
                cuts = np.concatenate([[0], np.cumsum(keep)])[cuts]
                text = pa.LargeStringArray.from_buffers(part.num_rows, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(text[keep]))
                columns = {name: part.column(name) for name in part.schema.names if name not in ("ids", "decoded")}
                yield pa.RecordBatch.from_pydict(columns | {"decoded": text.cast(pa.string())})

    rest = encoded.drop("decoded")
    return rest.mapInArrow(decode, _nullable(rest.drop("ids").withColumn("decoded", F.lit(None).cast("string"))))


def _nullable(df: DataFrame):
    schema = df.schema
    for field in schema.fields:
        field.nullable = True
    return schema
