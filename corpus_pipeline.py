"""From raw documents to token ids: clean, remove repeats and benchmark text, encode.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame,
which is written as Parquet and read again as the next stage's documents.
All stages but the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.llm import decontaminate, line_chunks, pieces, quality, simhash
from linkrank.session import fresh_path
from linkrank.sources.tables import load_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.keep_good(docs)


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that an earlier document has; documents of copies alone go."""
    return line_chunks.drop_repeated_chunks(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontaminate.drop_leaks(docs, load_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and the token ids of each text."""
    return pieces.encode_texts(docs, pieces.model_bytes()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good),
    ("repeated passages", drop_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is kept in the shared folder."""
    docs, folder = load_table(spark, sf_dir, "documents"), fresh_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        made = stage(spark, docs, sf_dir)
        made.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(made.schema).parquet(f"{folder}/{number}")
    return docs
