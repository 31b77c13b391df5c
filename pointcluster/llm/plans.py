"""Ready-made jobs over the tables of a folder: ``documents``, ``embeddings`` and ``benchmark``.

Each takes ``(spark, data_dir)``, works on every row and every whole text, and
returns one row for each document (or vector).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.llm.centroids import centroid_clusters
from pointcluster.llm.decontamination import contaminated_words
from pointcluster.llm.language import identify_language, learn_languages, remainder
from pointcluster.llm.language_model import score_documents
from pointcluster.llm.near_duplicates import near_duplicates
from pointcluster.llm.neighbours import near_vectors
from pointcluster.llm.personal_data import KINDS, learn_personal_data, personal_data
from pointcluster.llm.pieces import decode_pieces, encode_pieces
from pointcluster.llm.quality import learn_quality, score_quality
from pointcluster.llm.repeated_passages import without_repeats
from pointcluster.llm.sharding import interleaved_shards
from pointcluster.llm.token_files import document_tokens, read_token_files, write_token_files
from pointcluster.session import work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), words=5, percent=75)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learnt from the labelled documents outside the held-out fifth."""
    documents = table(spark, data_dir, "documents")
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    model = learn_languages(documents.where(remainder("doc_id", 5) != 0))
    return identify_language(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, each with every source's share."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return interleaved_shards(rows, "source", "doc_id", 16, seed=1).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    encoded = encode_pieces(table(spark, data_dir, "documents").select("doc_id", "text"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), "ids"
    )
    return decode_pieces(encoded, model).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded"), 256).alias("decoded_sha256")
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files and read every document back from them."""
    path = work_dir(spark, "token-files")
    tokenizer = tokenizer_file("byte_bpe_50k.json").read_text()
    write_token_files(table(spark, data_dir, "documents"), tokenizer, end=2, path=path)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            at = ids.offsets.to_pylist()
            raw = memoryview(ids.values.to_numpy().tobytes())
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "start": batch.column("start"),
                    "n_tokens": pa.array([b - a for a, b in zip(at, at[1:])], pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
            )

    return document_tokens(read_token_files(spark, path)).mapInArrow(
        summed, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equally labelled embeddings with a cosine of at least 0.93."""
    return near_vectors(table(spark, data_dir, "embeddings"), cosine=0.93)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents' words that lie in ten-word windows of benchmark items."""
    found = contaminated_words(
        table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"), length=10
    )
    items = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["past"] - hit["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans as ``kind:start:end``."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data(documents, learn_personal_data(documents))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["past"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["base"])
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a language model of all documents outside the held-out seventh."""
    return score_documents(table(spark, data_dir, "documents"), remainder("doc_id", 7) == 2)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages of 400 bytes that occur more than once.

    ``text`` is the rest to read on; a character that a cut has split shows as U+FFFD there, not in the digest.
    """
    kept = without_repeats(table(spark, data_dir, "documents").select("doc_id", "text"), length=400)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["past"] - span["first"])
    return kept.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings in eight clusters, after ten rounds."""
    return centroid_clusters(table(spark, data_dir, "embeddings"), dims=64, k=8, rounds=10, seed=3)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chance of good quality, learnt from the labels outside the held-out fifth."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = learn_quality(documents, labels.where(remainder("doc_id", 5) != 0))
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    return score_quality(documents.select("doc_id", held_out.alias("held_out"), "text"), weights).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
