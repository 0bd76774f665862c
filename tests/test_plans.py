"""Physical plans: analyses stay in the JVM and search filters reach the scan."""

from tonal.plans import analysis, search

from .conftest import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_and_chord_plans_run_no_python(spark):
    folder = tables("sf0.001")
    for df in (analysis.detect_keys(spark, folder), analysis.detect_chords(spark, folder),
               analysis.analyze_recordings(spark, folder)):
        text = plan_text(df)
        assert "EvalPython" not in text and "MapInPandas" not in text


def test_note_scan_reads_only_needed_columns(spark):
    text = plan_text(analysis.detect_keys(spark, tables("sf0.001")))
    assert "instrument_id" not in text and "song_id" not in text and "note_value" not in text


def test_key_search_filter_is_pushed_into_saved_keys_scan(spark):
    text = plan_text(search.search_by_key(spark, tables("sf0.001"), "C Major"))
    assert "PushedFilters: [IsNotNull(song_key), EqualTo(song_key,C Major)]" in text


def test_chord_search_filter_is_pushed_into_saved_chords_scan(spark):
    text = plan_text(search.search_by_chord(spark, tables("sf0.001"), "C*"))
    assert "EqualTo(chord_value,C*)" in text
