"""From raw documents to token ids: the text-cleaning steps in their order.

Every stage takes ``(spark, docs, data_dir)``, with the columns of the ``documents``
table, and its result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.llm.decontamination import contaminated_words
from pointcluster.llm.language import UNKNOWN, identify_language, learn_languages
from pointcluster.llm.near_duplicates import near_duplicates
from pointcluster.llm.personal_data import learn_personal_data, masked, personal_data
from pointcluster.llm.pieces import encode_pieces
from pointcluster.llm.plans import table, tokenizer_file
from pointcluster.llm.tables import Scratch


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letters; missing language labels are filled in."""
    found = identify_language(docs, learn_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").union(docs.where("doc_id is null")).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word window of any benchmark item, or are a shorter item as a whole."""
    found = contaminated_words(docs, table(spark, data_dir, "benchmark"), short_inside=False)
    return found.where(F.size("hits") == 0).select(*docs.columns)


def masked_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    found = personal_data(docs, learn_personal_data(docs))
    return found.withColumn("text", masked(F.col("text"), F.col("spans"))).select(*docs.columns)


def piece_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each remaining document's SentencePiece ids."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    encoded = encode_pieces(docs.select("doc_id", "lang", "source", "text"), model)
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("personal data", masked_personal_data),
    ("pieces", piece_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    scratch = Scratch(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, data_dir))
    return docs
