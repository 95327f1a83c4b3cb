"""The corpus jobs over a folder of Parquet tables: documents, labels, benchmark,
conversations and embeddings.  Each function takes a session and the folder's path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .chat_format import rotate_perspectives
from .cluster import prepare
from .decontaminate import benchmark_leaks
from .line_dedup import remove_repeated_lines
from .near_dedup import near_duplicates
from .packing import pack_documents
from .personal_data import KINDS, find_personal_data
from .quality import score_quality
from .substring_dedup import remove_repeated_strings
from .token_alignment import align_tokens
from .token_output import token_matrices
from .toxicity import score_toxicity
from .vector_search import top_k


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def packed_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as rows of token ids, 4096 wide, with segment lengths and position resets."""
    return token_matrices(_table(spark, data_dir, "documents"))


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered from each speaker's point of view, turn by turn."""
    return rotate_perspectives(_table(spark, data_dir, "conversations"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth vector."""
    return top_k(_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learnt from labels.toxic."""
    return score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, learnt from labels.quality."""
    return score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with later copies of repeated line runs taken out."""
    return remove_repeated_lines(_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to and whether it stays."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that stand earlier too."""
    return remove_repeated_strings(_table(spark, data_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a word-piece vocabulary cut every document, and how their ids match."""
    return align_tokens(_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data: sure cases counted and hashed, and all spans."""
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(_table(spark, data_dir, "documents")).select(
        "doc_id", *[number(kind.name) for kind in KINDS], F.sha2(listed("sure"), 256).alias("base_sha256"),
        listed("spans").alias("spans"))
