"""The operators applied to a folder of tables, with production settings."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.llm import near_duplicates as nd
from comarca.llm import warc
from comarca.llm.decontamination import decontaminate
from comarca.llm.language import fit_languages, identify_language
from comarca.llm.packing import pack_documents
from comarca.llm.pseudonyms import pseudonymise
from comarca.llm.quality import fit_quality, score_quality
from comarca.llm.routing import nearest_vectors
from comarca.llm.staging import Staging
from comarca.llm.url_filter import filter_urls
from comarca.llm.vectors import near_vectors
from comarca.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _held_out():
    """A quarter of the documents, by the checksum of their id, is never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's near-duplicate group, on sets of four-word shingles."""
    return nd.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into training sequences of at most 1024 tokens.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names, unless a file is given.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(_table(spark, tables_dir, "documents"), path)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_languages(docs.filter(~_held_out()).select("lang", "text"))
    return identify_language(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score", "rejected")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats ten-word passages of the benchmark."""
    return decontaminate(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all pages as web archives, read them back and tell what each record holds."""
    staging = Staging(spark, "archives")
    path = f"{staging.folder}/warc"
    warc.write_archives(_table(spark, tables_dir, "pages"), path, staging)
    return warc.archived_pages(warc.read_archives(spark, path, staging))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from three quarters of the labels."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").selectExpr("doc_id", "quality as label")
    model = fit_quality(docs, labels.filter(~_held_out()))
    return score_quality(docs, model).select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return filter_urls(_table(spark, tables_dir, "pages"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's group of near-equal vectors, whatever their labels."""
    return near_vectors(_table(spark, tables_dir, "embeddings"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """All documents with personal data replaced.

    Pseudonyms stay linked across runs with the same secret. Without one, a
    random secret is drawn and forgotten.
    """
    return pseudonymise(_table(spark, tables_dir, "documents"), secret or secrets.token_hex(32))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, out of all vectors."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
