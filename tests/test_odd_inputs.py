"""Inputs that are rare but must not lose or invent rows.  All values are made up for the test."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from playmart.functions.keys import key_sequence
from playmart.functions.text import loose_key


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_sequence_numbers_rows_without_a_bucket(spark):
    rows = spark.createDataFrame([(None,), (3,), (1,)], "minute int")
    assert sorted(r.songplay_id for r in key_sequence(rows, [F.col("minute")], F.col("minute")).collect()) == [1, 2, 3]


def test_case_folding_of_special_letters(spark):
    row = spark.createDataFrame([("ΟΔΟΣ ", "οδος", "ſong", "SONG")], "a string, b string, c string, d string")
    assert row.where((loose_key("a") == loose_key("b")) & (loose_key("c") == loose_key("d"))).count() == 1
