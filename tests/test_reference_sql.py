"""Every query with reference SQL returns exactly the rows the SQL states.

The SQL files beside the operators describe, over views named after the
source tables, what each query returns with its default parameters.  DuckDB
evaluates them on the same Parquet tables the Spark jobs read.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from comarca.operators import read_sql
from conftest import assert_same_rows, duck_views
from registry import QUERY_FUNCTIONS

SQL_NAMES = sorted(p.stem for p in Path(read_sql.__code__.co_filename).parent.glob("*.sql"))

# Merges that keep the latest row per key may keep any one of several different
# rows tied on key and time; their SQL states the untied case only.
TIE_FREE_ONLY = {"episodes_upsert", "contacts_upsert", "episodes_snapshot_as_of"}


@pytest.mark.parametrize("name", SQL_NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder) if os.environ.get("TEST_DATA_DIR") else None
    if tables is None or not os.path.isdir(tables):
        pytest.skip("no test tables")
    if name in TIE_FREE_ONLY and folder == "odd":
        pytest.skip("tied rows: checked by test_keyed_merges")
    expected = duck_views(tables).sql(read_sql(name)).df()
    got = QUERY_FUNCTIONS[name](spark, tables)
    assert_same_rows(got, expected)
