"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, folder)`` and works on all that the one before it kept.
All but the last return the columns of ``documents``.  ``run`` writes each stage's result
as Parquet to the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayline.llm import line_dedup, mixing, ngram_join, packing, quality_model
from bayline.llm.queries import read, tokenizer_file
from bayline.llm.text import count_words
from bayline.session import write_and_read


def like_documents(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` measured again."""
    fresh = {"n_chars": F.length("text").cast("long")} if "n_chars" in columns else {}
    return docs.withColumns(fresh).select(*columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on the labels accepts."""
    return quality_model.keep_good(docs, read(spark, folder, "labels"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages that an earlier document has; documents made of nothing else go."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    emptied = (F.size("removed") > 0) & (count_words(F.col("text")) == 0)
    return like_documents(cleaned.where(~emptied), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every group of near duplicates: that with the smallest id, rows without one last.

    Ids may repeat or be missing, so rows are told apart by their place in the files that
    ``docs`` is read from.  Texts without words are in no group and stay.
    """
    place = F.concat_ws(":", F.hex(F.xxhash64("_metadata.file_path")), F.col("_metadata.row_index"))
    docs = docs.select("*", place.alias("__row"))
    groups = ngram_join.near_duplicates(docs, id_col="__row").where("n_shingles > 0")
    groups = write_and_read(groups.join(docs.select("__row", "doc_id"), "__row"), "near-duplicate-groups")
    kept = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"].alias("__row"))
    others = groups.select("__row").join(kept, "__row", "left_anti")
    return docs.join(others, "__row", "left_anti").drop("__row")


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return like_documents(mixing.apply_mix(mixing.mix_sources(docs)), docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of at most 4096 tokens, and whose tokens they hold."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 4096)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
