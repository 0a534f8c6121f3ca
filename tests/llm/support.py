"""Small inputs for the operators; all texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns that clash with names the operators use themselves.
CLASHING = "row_key long, text_class long, lines string, found string, term string, pos int, secret string"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``rows`` of (doc_id, text), with a language, a source and clashing columns."""
    full = [(i, t, "en", "s", None if t is None else len(t), 1, 2, "a", "b", "c", 3, "d") for i, t in rows]
    return spark.createDataFrame(
        full, "doc_id long, text string, lang string, source string, n_chars long, " + CLASHING)


def by_id(df: DataFrame, *columns: str) -> dict:
    rows = df.collect()
    return {r[0]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in rows}


def words(n: int, start: int = 0) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n))
