"""From raw documents to token ids: filter, clean, de-duplicate, decontaminate, encode.

Each stage takes the documents that the one before it kept; ``run`` writes every
result to the shared folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm import decontaminate, line_dedup, near_dedup, quality_classifier, queries, sentencepiece_codec
from churnlab.llm.docs import stored
from churnlab.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = quality_classifier.score_quality(docs, queries.quality_model(spark, data_dir))
    return scored.where(F.col("score") >= queries.GOOD).select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that ten or more of them share; n_chars follows the text."""
    return line_dedup.clean_lines(docs, documents=10).withColumn("n_chars", F.length("text").cast("long"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return near_dedup.drop_near_copies(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, which decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # Decoding in the same tasks would take a second Python process for each core, and every
    # process that encodes remembers the words it has seen.
    encoded = stored(sentencepiece_codec.encode_documents(docs, model), "piece-ids")
    decoded = sentencepiece_codec.decode_documents(encoded, model)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "lang", "source", "piece_ids", F.size("piece_ids").alias("n_pieces"), same.alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near dedup", drop_copies),
    ("benchmark decontamination", drop_benchmark),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
