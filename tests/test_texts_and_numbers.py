"""Number texts, letter folding and template tags."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from comarca.functions.regions import fold_text
from comarca.operators.briefs import TemplateError, parse_paragraph
from comarca.sources.workbooks import number_text


def test_numbers_have_no_exponent():
    numbers = [12345678.5, 0.0001, -0.00012, -98765432.125, 1e16, 1.5e300, 5e-324, 3.25, 0.1, 1e7 + 0.1, math.pi * 1e9]
    for number in numbers:
        text = number_text(number)
        assert "e" not in text.lower() and float(text) == number
        assert len(text) <= len(format(Decimal(repr(number)), "f")) + 1
    assert [number_text(n) for n in (3.0, -3.7, 1e20)] == ["3", "-3.7", "1" + 20 * "0"]


def test_folding_ignores_how_accents_are_written(spark):
    rows = spark.createDataFrame([("M\u00e5ule",), ("Ma\u030aule",), (" MAULE ",)], "name string")
    assert {r[0] for r in rows.select(fold_text(rows.name)).collect()} == {"maule"}


@pytest.mark.parametrize("text", ["{{ casos ccp }}", "{{ total-general }}", "{% if a %}", "a {{ b"])
def test_unknown_tags_are_refused(text):
    with pytest.raises(TemplateError):
        parse_paragraph(text)
