"""Sounding harmonies on small note lists made up for these tests."""

import random

import pytest
from tonal.operators.profiles import tempo_map

SCHEMA = "id long, start_time long, end_time long, note_id int"


def test_tempo_of_measures(spark):
    rows = [(1, 0, 100, 1.0), (1, 0, 160, 2.0), (1, 0, 220, 3.0), (1, 0, 220, 3.0), (1, 1, 300, 2.0), (1, 1, 301, 2.0),
            (1, 2, 0, 1.5), (1, 2, 50, 2.0), (1, 2, None, 4.0), (1, None, 5, 1.0), (1, 2, 7, None)]
    found = tempo_map(spark.createDataFrame(rows, "id long, measure int, start_time long, beat double")).collect()
    assert sorted(map(tuple, found)) == [(1, 0, pytest.approx(100), pytest.approx(60), 4), (1, 2, pytest.approx(-50), pytest.approx(100), 2)]
