"""Each note analysis equals its long-form reference SQL run in DuckDB."""

import pytest

from tonal.plans import analysis
from tonal.plans import analysis_sql as sql

from .compare import assert_matches_sql
from .conftest import tables

CASES = [
    ("read_note_files", sql.READ_NOTE_FILES_SQL),
    ("detect_keys", sql.DETECT_KEYS_SQL),
    ("detect_chords", sql.DETECT_CHORDS_SQL),
    ("detect_chords_with_last", sql.DETECT_CHORDS_WITH_LAST_SQL),
    ("analyze_recordings", sql.ANALYZE_RECORDINGS_SQL),
    ("recording_profiles", sql.RECORDING_PROFILES_SQL),
    ("measure_profiles", sql.MEASURE_PROFILES_SQL),
    ("max_measure", sql.MAX_MEASURE_SQL),
    ("rank_pitch_classes", sql.RANK_PITCH_CLASSES_SQL),
    ("match_scales", sql.MATCH_SCALES_SQL),
    ("score_chords", sql.SCORE_CHORDS_SQL),
    ("chord_sequence", sql.CHORD_SEQUENCE_SQL),
    ("count_notes", sql.COUNT_NOTES_SQL),
    ("recording_ordinal", sql.RECORDING_ORDINAL_SQL),
    ("detect_keys_leading_quarter", sql.DETECT_KEYS_LEADING_QUARTER_SQL),
    ("chords_without_last", sql.CHORDS_WITHOUT_LAST_SQL),
    ("corpus_subset_keys", sql.CORPUS_SUBSET_KEYS_SQL),
    ("notes_by_note_value", sql.NOTES_BY_NOTE_VALUE_SQL),
    ("chord_quality_summary", sql.CHORD_QUALITY_SUMMARY_SQL),
    ("chord_transitions", sql.CHORD_TRANSITIONS_SQL),
    ("top_progressions", sql.TOP_PROGRESSIONS_SQL),
    ("instrument_usage", sql.INSTRUMENT_USAGE_SQL),
    ("key_confidence", sql.KEY_CONFIDENCE_SQL),
    ("measure_density", sql.MEASURE_DENSITY_SQL),
    ("sounding_harmonies", sql.SOUNDING_HARMONIES_SQL),
    ("note_file_inventory", sql.NOTE_FILE_INVENTORY_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, reference):
    folder = tables(scale)
    assert_matches_sql(getattr(analysis, name)(spark, folder), folder, reference)


@pytest.mark.parametrize("blocks", [1, 2, 3, 7])
def test_corpus_subset_blocks(spark, blocks):
    folder = tables("sf0.001")
    limit = "" if blocks not in (1, 2, 3) else (
        f"WHERE id IN (SELECT id FROM (SELECT id, row_number() OVER (ORDER BY id) - 1 AS o, "
        f"count(*) OVER () AS n FROM (SELECT DISTINCT id FROM notes)) WHERE o < ({blocks} * n) // 4)")
    reference = sql.CORPUS_SUBSET_KEYS_SQL.replace("SELECT id, song_key FROM keys",
                                                   f"SELECT id, song_key FROM keys {limit}")
    assert_matches_sql(analysis.corpus_subset_keys(spark, folder, blocks), folder, reference)
