"""Serving merges, searches and reports equal their reference SQL in DuckDB."""

import pytest

from tonal.plans import reports, reports_sql, search, search_sql

from .compare import assert_matches_sql
from .conftest import tables

SEARCH_CASES = [n[:-4].lower() for n in dir(search_sql) if n.endswith("_SQL")]
REPORT_CASES = [n[:-4].lower() for n in dir(reports_sql) if n.endswith("_SQL")]


@pytest.mark.parametrize("name", SEARCH_CASES)
def test_search_matches_reference_sql(spark, name):
    folder = tables("odd")
    reference = getattr(search_sql, name.upper() + "_SQL")
    assert_matches_sql(getattr(search, name)(spark, folder), folder, reference)


@pytest.mark.parametrize("name", REPORT_CASES)
def test_report_matches_reference_sql(spark, name):
    folder = tables("odd")
    reference = getattr(reports_sql, name.upper() + "_SQL")
    assert_matches_sql(getattr(reports, name)(spark, folder), folder, reference)


@pytest.mark.parametrize("name,text", [
    ("search_by_key", "F# Major"), ("search_by_key", "*"), ("search_by_key", "c major"),
    ("search_by_chord", "C*"), ("search_by_chord", "*"),
    ("key_hits_with_metadata", "C Major"), ("chord_hits_with_metadata", "C"),
])
def test_search_texts(spark, name, text):
    folder = tables("sf0.001")
    reference = getattr(search_sql, name.upper() + "_SQL")
    column = "song_key" if "key" in name else "chord_value"
    prefix = "k." if name == "key_hits_with_metadata" else "h." if name == "chord_hits_with_metadata" else ""
    old = f"WHERE {prefix}{column} = ''"
    new = "WHERE true" if text == "*" else f"WHERE {prefix}{column} = '{text}'"
    assert old in reference
    assert_matches_sql(getattr(search, name)(spark, folder, text), folder, reference.replace(old, new))


def test_composer_and_title_searches_find_rows(spark):
    folder = tables("sf0.01")
    composer = reports.load_catalog(spark, folder).where("composer IS NOT NULL").first()["composer"]
    hits = search.search_by_composer(spark, folder, composer)
    reference = search_sql.SEARCH_BY_COMPOSER_SQL.replace(
        "c.composer = ''", "c.composer = '" + composer.replace("'", "''") + "'")
    assert_matches_sql(hits, folder, reference)
    assert search.search_by_composer(spark, folder, "*").count() >= hits.count() > 0


def test_title_searches_find_rows(spark):
    folder = tables("sf0.01")
    row = search.search_by_title(spark, folder, "*").dropna(subset=["composition", "movement", "composer"]).first()
    title = "c.composition || ' ' || c.movement", f"{row['composition']} {row['movement']}"
    for name, (column, text) in [("search_by_title", title), ("recording_details", title),
                                 ("composer_titles", ("composer", row["composer"]))]:
        reference = getattr(search_sql, name.upper() + "_SQL")
        assert f"{column} = ''" in reference
        hits = getattr(search, name)(spark, folder, text)
        quoted = text.replace("'", "''")
        assert_matches_sql(hits, folder, reference.replace(f"{column} = ''", f"{column} = '{quoted}'"))
        assert hits.count() > 0


@pytest.mark.parametrize("text", ["C G", "Am", "C  G C", "C*7 C*7"])
def test_progression_texts(spark, text):
    folder = tables("sf0.01")
    reference = search_sql.SEARCH_BY_PROGRESSION_SQL.replace(
        "string_split('', ' ')", f"string_split('{text}', ' ')")
    assert_matches_sql(search.search_by_progression(spark, folder, text), folder, reference)
