"""Reference SQL (DuckDB dialect) for the serving tables and the searches.

Searches use their default argument, the empty text, unless a constant says
otherwise; tests substitute other texts into the final ``WHERE``.
"""

from tonal.plans.analysis_sql import (KEY_CTE, MEASURE_CTE, PROFILE_CTE,
                                      TYPED_NOTES_CTE, VOCABULARY_CTE)

CATALOG_CTE = r"""
catalog AS (
  SELECT id, composer, composition, movement, ensemble, source, transcriber, catalog_name, seconds
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC, delivery DESC, line_no DESC) AS pick
        FROM catalog_rows WHERE id IS NOT NULL)
  WHERE pick = 1
)"""

SERVING_CTE = r"""
keys_table AS (
  SELECT id, song_key, 'fresh' AS origin FROM keys
  UNION ALL
  SELECT id, song_key, 'saved' AS origin FROM saved_keys WHERE id NOT IN (SELECT id FROM keys)
),
merged_chords AS (
  SELECT id, measure, chord_value, 'fresh' AS origin FROM chords
  UNION ALL
  SELECT id, TRY_CAST(measure AS INTEGER) AS measure, chord_value, 'saved' AS origin
  FROM saved_chords
  WHERE id IS NOT NULL AND regexp_full_match(measure, '[0-9]+')
    AND TRY_CAST(measure AS INTEGER) IS NOT NULL AND id NOT IN (SELECT id FROM keys)
),
chord_ordinals AS (
  SELECT id, row_number() OVER (ORDER BY id) - 1 AS ordinal FROM (SELECT DISTINCT id FROM merged_chords)
),
chords_table AS (
  SELECT m.id, m.measure, m.chord_value, CAST(o.ordinal * 1024 + m.measure AS VARCHAR) AS chord_id, m.origin
  FROM merged_chords m JOIN chord_ordinals o USING (id)
)"""

_ALL = f"""WITH RECURSIVE {TYPED_NOTES_CTE}, {PROFILE_CTE}, {KEY_CTE}, {VOCABULARY_CTE},
{MEASURE_CTE}, {CATALOG_CTE}, {SERVING_CTE}"""

UPSERT_KEYS_SQL = f"""{_ALL}
SELECT id, song_key, origin FROM keys_table
"""

REPLACE_CHORDS_SQL = f"""{_ALL}
SELECT id, measure, chord_value, chord_id, origin FROM chords_table
"""

KEY_CHANGES_SINCE_SAVED_SQL = f"""{_ALL}
SELECT COALESCE(s.id, k.id) AS id, s.song_key AS saved_key, k.song_key AS fresh_key,
       CASE WHEN s.id IS NULL THEN 'new' WHEN k.id IS NULL THEN 'gone' ELSE 'changed' END AS change
FROM saved_keys s FULL OUTER JOIN keys k ON s.id = k.id
WHERE s.id IS NULL OR k.id IS NULL OR s.song_key IS DISTINCT FROM k.song_key
"""

CHORD_ROWS_WITH_IDS_SQL = f"""{_ALL},
note_ordinals AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS ordinal FROM (SELECT DISTINCT id FROM notes))
SELECT c.id, c.measure, c.chord_value, CAST(o.ordinal * 1024 + c.measure AS VARCHAR) AS chord_id
FROM chords c JOIN note_ordinals o USING (id)
"""

CHORD_ID_COLLISIONS_SQL = f"""{_ALL},
note_ordinals AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS ordinal FROM (SELECT DISTINCT id FROM notes)),
rows_with_ids AS (
  SELECT c.id, CAST(o.ordinal * 1024 + c.measure AS VARCHAR) AS chord_id
  FROM chords c JOIN note_ordinals o USING (id)
)
SELECT chord_id, count(*) AS n_rows, list(DISTINCT id ORDER BY id) AS ids
FROM rows_with_ids GROUP BY chord_id HAVING count(*) >= 2
"""

SEARCH_BY_KEY_SQL = f"""{_ALL}
SELECT id, song_key FROM keys_table WHERE song_key = ''
"""

SEARCH_BY_CHORD_SQL = f"""{_ALL}
SELECT id, chord_value FROM chords_table WHERE chord_value = ''
"""

SEARCH_BY_COMPOSER_SQL = f"""{_ALL}
SELECT c.id, c.composition, c.movement, c.composer, c.ensemble, c.seconds, k.song_key
FROM catalog c JOIN keys_table k USING (id) WHERE c.composer = ''
"""

SEARCH_BY_TITLE_SQL = f"""{_ALL}
SELECT c.id, c.composition, c.movement, c.composer, c.ensemble, c.seconds, k.song_key
FROM catalog c JOIN keys_table k USING (id) WHERE c.composition || ' ' || c.movement = ''
"""

COMPOSER_TITLES_SQL = f"""{_ALL}
SELECT id, composition || ' ' || movement AS title FROM catalog WHERE composer = ''
"""

RECORDING_DETAILS_SQL = f"""{_ALL},
chord_texts AS (
  SELECT id, string_agg(COALESCE(chord_value, ''), ' ' ORDER BY measure) AS chords
  FROM chords_table GROUP BY id
)
SELECT c.id, c.composition, c.movement, c.composer, c.ensemble, c.seconds, k.song_key, t.chords
FROM catalog c JOIN keys_table k USING (id) LEFT JOIN chord_texts t ON t.id = c.id
WHERE c.composition || ' ' || c.movement = ''
"""

KEY_HITS_WITH_METADATA_SQL = f"""{_ALL}
SELECT k.id, k.song_key, c.composer, c.composition, c.movement
FROM keys_table k LEFT JOIN catalog c USING (id) WHERE k.song_key = ''
"""

CHORD_HITS_WITH_METADATA_SQL = f"""{_ALL}
SELECT h.id, h.chord_value, c.composer, c.composition, c.movement
FROM chords_table h LEFT JOIN catalog c USING (id) WHERE h.chord_value = ''
"""

LOOKUP_KEY_SQL = f"""{_ALL}
SELECT id, song_key FROM keys_table WHERE id = 2001
"""

SEARCH_RESULT_LINES_SQL = f"""{_ALL}
SELECT id, CAST(id AS VARCHAR) || ' ' || COALESCE(song_key, '') AS line FROM keys_table
"""

# Progression search: the chord names of the text, matched against runs of
# consecutive chord rows numbered with row_number() per recording.
SEARCH_BY_PROGRESSION_SQL = f"""{_ALL},
params AS (SELECT list_filter(string_split('', ' '), lambda x: x <> '') AS names),
chord_seq AS (
  SELECT id, measure, chord_value, row_number() OVER (PARTITION BY id ORDER BY measure) AS pos
  FROM chords_table
)
SELECT s.id, s.measure AS start_measure, e.measure AS end_measure
FROM chord_seq s, params
JOIN chord_seq e ON e.id = s.id AND e.pos = s.pos + len(params.names) - 1
WHERE len(params.names) > 0
  AND len(params.names) = (SELECT count(*) FROM chord_seq s2
                           WHERE s2.id = s.id AND s2.pos >= s.pos AND s2.pos < s.pos + len(params.names)
                             AND s2.chord_value = params.names[s2.pos - s.pos + 1])
"""

_REPLAY_CTE = r"""
requests AS (
  SELECT request_id, search_kind, COALESCE(query_text, '') AS text, requested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS copy_no FROM search_requests)
  WHERE copy_no = 1
),
titled AS (SELECT c.composition || ' ' || c.movement AS title, c.composer FROM catalog c JOIN keys_table k USING (id)),
chord_seq AS (
  SELECT id, chord_value, row_number() OVER (PARTITION BY id ORDER BY measure) AS pos FROM chords_table
),
progression_elements AS (
  SELECT text, list_filter(string_split(text, ' '), lambda x: x <> '') AS names
  FROM (SELECT DISTINCT text FROM requests WHERE search_kind = 'chord' AND contains(text, ' '))
),
progression_hits AS (
  SELECT e.text, count(s.id) AS n
  FROM progression_elements e
  LEFT JOIN chord_seq s ON len(e.names) > 0 AND s.chord_value = e.names[1]
    AND len(e.names) = (SELECT count(*) FROM chord_seq s2
                        WHERE s2.id = s.id AND s2.pos >= s.pos AND s2.pos < s.pos + len(e.names)
                          AND s2.chord_value = e.names[s2.pos - s.pos + 1])
  GROUP BY e.text
),
replay AS (
  SELECT r.request_id, r.search_kind, r.requested_at, CAST(CASE
    WHEN r.search_kind = 'key' THEN (SELECT count(*) FROM keys_table WHERE r.text = '*' OR song_key = r.text)
    WHEN r.search_kind = 'chord' AND contains(r.text, ' ') THEN (SELECT n FROM progression_hits p WHERE p.text = r.text)
    WHEN r.search_kind = 'chord' THEN (SELECT count(*) FROM chords_table WHERE r.text = '*' OR chord_value = r.text)
    WHEN r.search_kind = 'composer' THEN (SELECT count(*) FROM titled WHERE r.text = '*' OR composer = r.text)
    WHEN r.search_kind = 'title' THEN (SELECT count(*) FROM titled WHERE r.text = '*' OR title = r.text)
    END AS BIGINT) AS n_hits
  FROM requests r
)"""

REPLAY_SEARCH_LOG_SQL = f"""{_ALL}, {_REPLAY_CTE}
SELECT request_id, search_kind, n_hits FROM replay
"""

SEARCH_HIT_RATE_SQL = f"""{_ALL}, {_REPLAY_CTE}
SELECT search_kind, CAST(timezone('UTC', requested_at) AS DATE) AS day,
       count(*) AS n_requests, count(*) FILTER (WHERE n_hits > 0) AS n_with_hits,
       count(*) FILTER (WHERE n_hits > 0) / count(*) AS hit_rate
FROM replay GROUP BY 1, 2
"""
