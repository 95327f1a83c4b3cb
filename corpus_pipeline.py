"""From raw documents to training sequences, in five stages.

Every stage takes (spark, docs, data_dir) and works on all that the one before kept.  The first
four return the columns of the documents table; the last says where each token lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.cluster import prepare
from ledgerflow.llm.decontaminate import without_leaks
from ledgerflow.llm.line_dedup import without_repeated_lines
from ledgerflow.llm.near_dedup import without_near_duplicates
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.quality import keep_good
from ledgerflow.storage import run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, prepare(spark).read.parquet(f"{data_dir}/labels.parquet"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of repeated lines; those of which nothing is left go."""
    prepare(spark)
    return without_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies; rows that repeat id and text count once."""
    prepare(spark)
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, prepare(spark).read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every token of the remaining documents lies in training sequences."""
    prepare(spark)
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents.  Each stage's result is stored in the shared
    folder, so a lost executor costs no more than the stage at hand."""
    docs, target = prepare(spark).read.parquet(f"{data_dir}/documents.parquet"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{target}/{k}")
        docs = spark.read.parquet(f"{target}/{k}")
    return docs
