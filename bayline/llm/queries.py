"""Jobs over a folder of corpus tables: ``(spark, folder) -> DataFrame``.

Tokenizer files are looked up in the folder that the environment variable ``TOKENIZER_DIR``
names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bayline.llm import (collocations, line_dedup, mixing, ngram_join, packing, quality_model, quality_rules, sharding,
                         simhash, source_divergence, token_counts, topk, url_rules)
from bayline.llm.text import whole_text
from bayline.session import write_and_read

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def most_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return topk.top_products(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near-equal bytes, equal texts together."""
    sharded = sharding.shard_documents(read(spark, folder, "documents"), n_shards=16)
    return sharded.select(
        "doc_id", "size", F.crc32(whole_text("text").cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one has."""
    return line_dedup.drop_repeated_lines(read(spark, folder, "documents")).select("doc_id", "text", "removed")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents whose labels are kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labels that are not held out."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    measured = write_and_read(quality_model.with_statistics(documents), "statistics")
    labels = read(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    scored = quality_model.score(measured, quality_model.train(measured.join(labels, "doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.75 of their 5-word shingles."""
    return ngram_join.near_duplicates(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every piece in packed sequences of at most 4096 tokens."""
    sequences = packing.pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 4096)
    return packing.packed_pieces(sequences)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3 takes of every document."""
    mixed = mixing.mix_sources(read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    return quality_rules.judge_documents(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, tokenizer_file("byte_bpe_50k.json")).withColumn(
        "over_limit", F.col("n_tokens") > 512)


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 firmest phrases of two to four words in every language."""
    return collocations.collocations(read(spark, folder, "documents"))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group linked by four differing bits or fewer."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def vocabulary_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's vocabulary lies from the others' of its language, and by which terms."""
    return source_divergence.source_divergence(read(spark, folder, "documents"))
