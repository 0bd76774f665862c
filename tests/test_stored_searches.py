"""Searches over the tables that a corpus analysis wrote."""

import tempfile

import pytest

from tonal.plans import search

from .conftest import tables


def test_a_chord_search_numbers_no_chords(spark):
    hits = search.search_by_chord(spark, tables("sf0.001"), "C")
    # Numbering sorts and checkpoints all ids while the plan is made.
    assert "LogicalRDD" not in hits._jdf.queryExecution().optimizedPlan().toString()
