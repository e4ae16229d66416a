"""Corpus jobs over a folder of stored tables, one function each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm import (
    decontaminate,
    line_dedup,
    near_dedup,
    quality_classifier,
    quality_rules,
    ranked_search,
    resampling,
    sentencepiece_codec,
    span_dedup,
    suffix_dedup,
    url_filter,
    warc,
)
from churnlab.llm import toxicity as toxicity_models
from churnlab.sources.tables import new_work_path, read_table


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings of 100 and more that occurred before."""
    done = suffix_dedup.remove_repeated_bytes(read_table(spark, data_dir, "documents"), length=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run.b - run.a)
    return done.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and how much of them."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontaminate.contaminated(docs, items).drop("row_key")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to, and the one to keep."""
    return near_dedup.near_copies(read_table(spark, data_dir, "documents")).drop("row_key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 13-word passages of earlier documents."""
    done = span_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"), words=13)
    return done.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def rule_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return quality_rules.apply_quality_rules(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as SentencePiece ids, and whether they decode to the same text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentencepiece_codec.encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    decoded = sentencepiece_codec.decode_documents(encoded, model)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", same.alias("round_trip"))


#: The longest rule that fits a page's host and path decides.
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
#: Hosts named after these are on the list of blocked ones.
BLOCKED_TERMS = ["adult", "casino", "pills"]


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the list of blocked hosts."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.judge_pages(pages, URL_RULES, url_filter.hosts_naming(pages, BLOCKED_TERMS))


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold whose labels are held back."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def _scored(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, from labels of four folds in five."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = toxicity_models.train(docs, labels.where(~in_fold(5, 0)))
    return _scored(toxicity_models.score_toxicity(docs, model), in_fold(5, 0), 0.5)


#: Documents that score below this are rejected.
GOOD = 0.7


def quality_model(spark: SparkSession, data_dir: str) -> quality_classifier.Model | None:
    """Trained on the stored documents and the labels of three folds in four."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return quality_classifier.train(docs, labels.where(~in_fold(4, 2)))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = read_table(spark, data_dir, "documents")
    return _scored(quality_classifier.score_quality(docs, quality_model(spark, data_dir)), in_fold(4, 2), GOOD)


def without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without lines that ten documents or more hold."""
    done = line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents"), documents=10)
    return done.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each document fits the benchmark's language, and the tenth of all that is drawn."""
    docs, target = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return resampling.drawn(docs, target, percent=10).select("doc_id", "n_features", "weight", "score", "rank")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents closest to each benchmark item."""
    index = ranked_search.build_index(read_table(spark, data_dir, "documents"))
    return ranked_search.search(index, read_table(spark, data_dir, "benchmark"), k=20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's record, read back from archives that store equal pages once."""
    path = new_work_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path, least=1000)
    # A response's digest is taken from what the archive holds, a revisit's from its header.
    digest = F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest")
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", digest, "record_type", "refers_to")
