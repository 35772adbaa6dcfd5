"""Runnable jobs of this subpackage: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import decontaminate, language, line_chunks, packing, personal, pieces, quality, sharding, simhash, warc, whitening
from linkrank.session import fresh_path
from linkrank.sources.tables import load_table


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the base spans, and all spans."""
    return personal.span_report(load_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of eight shards whose row counts differ by one at most."""
    return sharding.shard_documents(load_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = load_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.encode(docs["doc_id"].cast("string"), "UTF-8")), F.lit(4)) == 2
    model = language.train(docs.where(~held_out).select("text", "lang"))
    found = language.predict_languages(docs, model).withColumnRenamed("id", "doc_id")
    held_out = F.pmod(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")), F.lit(4)) == 2
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that a document with a smaller id has too."""
    cut = line_chunks.remove_repeated_chunks(load_table(spark, folder, "documents"))
    return cut.select(F.col("row.doc_id").alias("doc_id"), "text", "n_removed")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the smallest document that it is linked to."""
    found = simhash.near_duplicates(load_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of both."""
    found = pieces.encoding_digests(load_table(spark, folder, "documents"), pieces.model_bytes())
    return found.withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a web archive and read back."""
    return warc.archive_round_trip(load_table(spark, folder, "pages"), fresh_path(spark, "archives"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the share of the item that is there."""
    found = decontaminate.find_leaks(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
    return found.toDF("doc_id", "item_id", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Length, symbol, repetition and line measures of every document, and whether the rules keep it."""
    judged = quality.judge_quality(load_table(spark, folder, "documents"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(F.col("row.doc_id").alias("doc_id"), *names)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids in training sequences: one row for each piece, with a checksum of its ids."""
    packed = packing.pack_texts(load_table(spark, folder, "documents"), packing.tokenizer_json())
    return packed.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight directions of greatest variance, scaled to unit variance."""
    return whitening.whiten(load_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")
