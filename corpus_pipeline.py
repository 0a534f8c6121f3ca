"""Prepare a text corpus for language-model training, stage by stage.

Each stage is a function of a session, the documents that the stage before kept,
and the folder of tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.llm.decontamination import decontaminate
from comarca.llm.language import fit_languages, identify_language
from comarca.llm.lines import drop_repeated_lines
from comarca.llm.near_duplicates import near_duplicates
from comarca.llm.packing import pack_documents
from comarca.llm.staging import Staging
from comarca.operators.joins import broadcast_if_small
from comarca.sources.tables import table_path

# A document that repeats benchmark passages for more than this share of its words goes.
CONTAMINATED_SHARE = 0.0


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row whole, beside a key; rows of equal id and text are one document."""
    return docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no known language; the others carry the language found."""
    model = fit_languages(docs.select("lang", "text"))
    found = identify_language(_keyed(docs).select("row_key", "doc.text"), model, id_col="row_key")
    found = found.filter("not rejected").selectExpr("doc_id as row_key", "lang_pred").distinct()
    return (_keyed(docs).join(found, "row_key")
            .select(F.col("doc").withField("lang", F.col("lang_pred")).alias("doc")).select("doc.*"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near-equal lines; a document left without text goes."""
    cleaned = (drop_repeated_lines(docs).filter("n_dropped > 0")
               .selectExpr("row_key", "text as cleaned", "n_dropped").dropDuplicates(["row_key"]))
    text = F.coalesce("cleaned", "doc.text")
    return (_keyed(docs).join(cleaned, "row_key", "left").filter("n_dropped is null or trim(cleaned) != ''")
            .select(F.col("doc").withField("text", text)
                    .withField("n_chars", F.char_length(text).cast("long")).alias("doc")).select("doc.*"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; null ids come last."""
    groups = (near_duplicates(_keyed(docs).select("row_key", "doc.text"), id_col="row_key")
              .selectExpr("doc_id as row_key", "component_id").distinct())
    ids = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key")).distinct()
    kept = (groups.join(ids, "row_key").groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"))
            .select("first.row_key"))
    return _keyed(docs).join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("doc.*")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = decontaminate(_keyed(docs).select("row_key", "doc.text"), spark.read.parquet(table_path(sf_dir, "benchmark")),
                          id_col="row_key")
    leaked = Staging(spark, "leaked").save(
        found.filter(f"n_hit > {CONTAMINATED_SHARE} * n_words").selectExpr("doc_id as row_key").distinct())
    return _keyed(docs).join(broadcast_if_small(leaked), "row_key", "left_anti").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", identify_languages),
    ("repeated_lines", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    staging = Staging(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staging.save(stage(spark, docs, sf_dir), name)
    return docs
