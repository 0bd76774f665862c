"""Reference SQL (DuckDB dialect) for the note analyses.

Each constant states in plain long-form SQL what one analysis returns, over
views named after the delivered tables. The tests run them in DuckDB and
compare with the Spark plans. The key rule is written here as the literal
elimination loop (a recursive query), not the closed form Spark uses.
"""

# Typed notes of kept files: one row per (source_file, line_no).
TYPED_NOTES_CTE = r"""
kept AS (
  SELECT *, TRY_CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^[0-9]+') AS BIGINT) AS id
  FROM note_rows
  WHERE regexp_full_match(regexp_extract(source_file, '[^/]*$'), '[0-9]+[.]csv')
),
lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS copy_no
    FROM kept WHERE id <= 72677) WHERE copy_no = 1
),
notes AS (
  SELECT id, source_file, line_no,
    CASE WHEN regexp_full_match(trim(start_time, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_time, ' ') AS BIGINT) END AS start_time,
    CASE WHEN regexp_full_match(trim(end_time, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(end_time, ' ') AS BIGINT) END AS end_time,
    CASE WHEN regexp_full_match(trim(instrument_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(instrument_id, ' ') AS INTEGER) END AS instrument_id,
    CASE WHEN regexp_full_match(note_id, '[0-9]+') THEN TRY_CAST(note_id AS INTEGER) END AS note_id,
    CASE WHEN regexp_full_match(measure, '[0-9]+') THEN TRY_CAST(measure AS INTEGER) END AS measure,
    CASE WHEN regexp_full_match(trim(beat, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(beat, ' ') AS DOUBLE) END AS beat,
    note_value, song_id, file_time
  FROM lines
)"""

READ_NOTE_FILES_SQL = f"""
WITH {TYPED_NOTES_CTE}
SELECT id, source_file, line_no, start_time, end_time, instrument_id, note_id,
       measure, beat, note_value, song_id
FROM notes
"""

# Weight of every (recording, pitch class), zeros included.
PROFILE_CTE = r"""
classes AS (SELECT range::INTEGER AS p FROM range(12)),
class_weights AS (
  SELECT id, note_id % 12 AS p, SUM(end_time - start_time) AS w
  FROM notes
  WHERE note_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
  GROUP BY 1, 2
),
profile AS (
  SELECT r.id, c.p, CAST(COALESCE(cw.w, 0) AS BIGINT) AS w
  FROM (SELECT DISTINCT id FROM notes) r CROSS JOIN classes c
  LEFT JOIN class_weights cw ON cw.id = r.id AND cw.p = c.p
)"""

# Literal scale elimination: a bit set of surviving scales, narrowed class by class.
KEY_CTE = r"""
ranked AS (
  SELECT id, p, w, row_number() OVER (PARTITION BY id ORDER BY w DESC, p DESC) - 1 AS rk
  FROM profile
),
scale_masks AS (
  SELECT a.p, CAST(SUM(1 << b.t) AS BIGINT) AS mask
  FROM classes a, (SELECT range::INTEGER AS t FROM range(12)) b
  WHERE ((a.p - b.t + 12) % 12) IN (0, 2, 4, 5, 7, 9, 11)
  GROUP BY a.p
),
elimination(id, k, alive) AS (
  SELECT DISTINCT id, 0, CAST(4095 AS BIGINT) FROM profile
  UNION ALL
  SELECT e.id, e.k + 1,
         CASE WHEN (e.alive & m.mask) <> 0 THEN e.alive & m.mask ELSE e.alive END
  FROM elimination e
  JOIN ranked r ON r.id = e.id AND r.rk = e.k
  JOIN scale_masks m ON m.p = r.p
  WHERE e.k < 12
),
tonics AS (
  SELECT e.id, t.t
  FROM elimination e, (SELECT range::INTEGER AS t FROM range(12)) t
  WHERE e.k = 12 AND e.alive = (1 << t.t)
),
names AS (
  SELECT * FROM (VALUES (0,'C'),(1,'C#'),(2,'D'),(3,'D#'),(4,'E'),(5,'F'),(6,'F#'),
                        (7,'G'),(8,'G#'),(9,'A'),(10,'A#'),(11,'B')) v(p, name)
),
keys AS (
  SELECT t.id,
         CASE WHEN wr.w > wt.w THEN nr.name || ' Minor' ELSE nt.name || ' Major' END AS song_key,
         t.t AS tonic_class, nt.name AS tonic
  FROM tonics t
  JOIN profile wt ON wt.id = t.id AND wt.p = t.t
  JOIN profile wr ON wr.id = t.id AND wr.p = (t.t + 9) % 12
  JOIN names nt ON nt.p = t.t
  JOIN names nr ON nr.p = (t.t + 9) % 12
)"""

DETECT_KEYS_SQL = f"""
WITH RECURSIVE {TYPED_NOTES_CTE}, {PROFILE_CTE}, {KEY_CTE}
SELECT id, song_key FROM keys
"""

MATCH_SCALES_SQL = f"""
WITH RECURSIVE {TYPED_NOTES_CTE}, {PROFILE_CTE}, {KEY_CTE}
SELECT id, tonic_class, tonic FROM keys
"""

RECORDING_PROFILES_SQL = f"""
WITH {TYPED_NOTES_CTE}, {PROFILE_CTE}
SELECT id, list(w ORDER BY p) AS weights FROM profile GROUP BY id
"""

RANK_PITCH_CLASSES_SQL = f"""
WITH {TYPED_NOTES_CTE}, {PROFILE_CTE},
names AS (
  SELECT * FROM (VALUES (0,'C'),(1,'C#'),(2,'D'),(3,'D#'),(4,'E'),(5,'F'),(6,'F#'),
                        (7,'G'),(8,'G#'),(9,'A'),(10,'A#'),(11,'B')) v(p, name)
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY w DESC, p DESC) - 1 AS INTEGER) AS rank,
       profile.p AS pitch_class, name AS pitch_name, w AS weight
FROM profile JOIN names USING (p)
"""

# Chord vocabulary built from the quality table: ord, name, pitch, size.
VOCABULARY_CTE = r"""
qualities AS (
  SELECT * FROM (VALUES
    (0, '', [0, 4, 7], 12), (1, 'm', [0, 3, 7], 12), (2, '*', [0, 3, 6], 12),
    (3, '+', [0, 4, 8], 4), (4, 'sus4', [0, 5, 7], 12), (5, 'M7', [0, 4, 7, 11], 12),
    (6, '7', [0, 4, 7, 10], 12), (7, 'm7', [0, 3, 7, 10], 12), (8, 'h*7', [0, 3, 6, 10], 12),
    (9, '*7', [0, 3, 6, 9], 3), (10, 'mM7', [0, 3, 7, 11], 12)) v(q, suffix, steps, n_roots)
),
root_names AS (
  SELECT * FROM (VALUES (0,'C'),(1,'C#'),(2,'D'),(3,'D#'),(4,'E'),(5,'F'),(6,'F#'),
                        (7,'G'),(8,'G#'),(9,'A'),(10,'A#'),(11,'B')) v(root, rname)
),
chord_list AS (
  SELECT CAST(row_number() OVER (ORDER BY q, root) - 1 AS INTEGER) AS chord_ord,
         rname || suffix AS chord_name, root, steps
  FROM qualities JOIN root_names ON root < n_roots
),
chord_pitches AS (
  SELECT chord_ord, chord_name, (root + unnest(steps)) % 12 AS p, len(steps) AS n
  FROM chord_list
)"""

MEASURE_CTE = r"""
measure_weights AS (
  SELECT id, measure, note_id % 12 AS p,
         SUM(CASE WHEN start_time IS NOT NULL AND end_time IS NOT NULL THEN end_time - start_time END) AS w
  FROM notes WHERE measure IS NOT NULL
  GROUP BY 1, 2, 3
),
measures AS (SELECT DISTINCT id, measure FROM notes WHERE measure IS NOT NULL),
measure_profile AS (
  SELECT m.id, m.measure, c.p, CAST(COALESCE(mw.w, 0) AS BIGINT) AS w
  FROM measures m CROSS JOIN classes c
  LEFT JOIN measure_weights mw ON mw.id = m.id AND mw.measure = m.measure AND mw.p = c.p
),
analysable AS (
  SELECT id, measure FROM (
    SELECT id, measure, max(measure) OVER (PARTITION BY id) AS last_measure FROM measures)
  WHERE measure < last_measure
),
analysable_last AS (SELECT id, measure FROM measures),
scores AS (
  SELECT mp.id, mp.measure, cp.chord_ord, cp.chord_name,
         CAST(SUM((mp.w - (((mp.w % cp.n) + cp.n) % cp.n)) // cp.n) AS BIGINT) AS score
  FROM measure_profile mp JOIN chord_pitches cp ON cp.p = mp.p
  GROUP BY 1, 2, 3, 4
),
best AS (
  SELECT id, measure, chord_ord, chord_name, score FROM (
    SELECT *, row_number() OVER (PARTITION BY id, measure ORDER BY score DESC, chord_ord) AS pick
    FROM scores) WHERE pick = 1
),
chords AS (
  SELECT b.id, b.measure, CASE WHEN b.score < 0 THEN '' ELSE b.chord_name END AS chord_value, b.score
  FROM best b JOIN analysable a ON a.id = b.id AND a.measure = b.measure
),
chords_with_last AS (
  SELECT id, measure, CASE WHEN score < 0 THEN '' ELSE chord_name END AS chord_value, score
  FROM best
)"""

DETECT_CHORDS_SQL = f"""
WITH {TYPED_NOTES_CTE}, classes AS (SELECT range::INTEGER AS p FROM range(12)),
{VOCABULARY_CTE}, {MEASURE_CTE}
SELECT id, measure, chord_value, score FROM chords
"""

DETECT_CHORDS_WITH_LAST_SQL = f"""
WITH {TYPED_NOTES_CTE}, classes AS (SELECT range::INTEGER AS p FROM range(12)),
{VOCABULARY_CTE}, {MEASURE_CTE}
SELECT id, measure, chord_value, score FROM chords_with_last
"""

SCORE_CHORDS_SQL = f"""
WITH {TYPED_NOTES_CTE}, classes AS (SELECT range::INTEGER AS p FROM range(12)),
{VOCABULARY_CTE}, {MEASURE_CTE}
SELECT s.id, s.measure, s.chord_ord, s.chord_name AS chord_value, s.score
FROM scores s JOIN analysable a ON a.id = s.id AND a.measure = s.measure
"""

MEASURE_PROFILES_SQL = f"""
WITH {TYPED_NOTES_CTE}, classes AS (SELECT range::INTEGER AS p FROM range(12)),
{VOCABULARY_CTE}, {MEASURE_CTE}
SELECT id, measure, list(w ORDER BY p) AS weights FROM measure_profile GROUP BY id, measure
"""

MAX_MEASURE_SQL = f"""
WITH {TYPED_NOTES_CTE}
SELECT id, COALESCE(max(measure), 0) AS max_measure FROM notes GROUP BY id
"""

COUNT_NOTES_SQL = f"""
WITH {TYPED_NOTES_CTE}
SELECT id, count(*) AS n_rows, count(note_id) AS n_valid_pitch,
       count(*) FILTER (WHERE note_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL) AS n_weighted,
       count(DISTINCT measure) AS n_measures
FROM notes GROUP BY id
"""

INSTRUMENT_USAGE_SQL = f"""
WITH {TYPED_NOTES_CTE}
SELECT id, instrument_id, count(*) AS n_notes, count(note_id) AS n_valid_pitch,
       CAST(SUM(end_time - start_time) AS BIGINT) AS total_duration
FROM notes GROUP BY id, instrument_id
"""

RECORDING_ORDINAL_SQL = f"""
WITH {TYPED_NOTES_CTE}
SELECT id, CAST(row_number() OVER (ORDER BY id) - 1 AS BIGINT) AS ordinal
FROM (SELECT DISTINCT id FROM notes)
"""

NOTES_BY_NOTE_VALUE_SQL = f"""
WITH {TYPED_NOTES_CTE}
SELECT id, source_file, line_no, start_time, end_time, instrument_id, note_id,
       measure, beat, note_value, song_id
FROM notes WHERE note_value = 'Sixteenth'
"""

DETECT_KEYS_LEADING_QUARTER_SQL = f"""
WITH RECURSIVE {TYPED_NOTES_CTE.replace('notes AS (', 'all_notes AS (')},
notes AS (
  SELECT * EXCLUDE (pos, n) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_time, source_file, line_no) - 1 AS pos,
           count(*) OVER (PARTITION BY id) AS n
    FROM all_notes) WHERE pos < n // 4
),
{PROFILE_CTE.replace('FROM (SELECT DISTINCT id FROM notes) r', 'FROM (SELECT DISTINCT id FROM all_notes) r')},
{KEY_CTE}
SELECT id, song_key FROM keys
"""

CHORDS_WITHOUT_LAST_SQL = f"""
WITH {TYPED_NOTES_CTE}, classes AS (SELECT range::INTEGER AS p FROM range(12)),
{VOCABULARY_CTE}, {MEASURE_CTE}
SELECT id, measure, chord_value, score FROM (
  SELECT *, max(measure) OVER (PARTITION BY id) AS last_chord FROM chords)
WHERE measure < last_chord
"""

CHORD_SEQUENCE_SQL = f"""
WITH {TYPED_NOTES_CTE}, classes AS (SELECT range::INTEGER AS p FROM range(12)),
{VOCABULARY_CTE}, {MEASURE_CTE}
SELECT id, string_agg(chord_value, ' ' ORDER BY measure) AS sequence FROM chords GROUP BY id
"""

CHORD_TRANSITIONS_SQL = f"""
WITH {TYPED_NOTES_CTE}, classes AS (SELECT range::INTEGER AS p FROM range(12)),
{VOCABULARY_CTE}, {MEASURE_CTE}
SELECT from_chord, to_chord, count(*) AS n FROM (
  SELECT chord_value AS from_chord,
         lead(chord_value) OVER (PARTITION BY id ORDER BY measure) AS to_chord,
         lead(measure) OVER (PARTITION BY id ORDER BY measure) AS next_measure
  FROM chords) WHERE next_measure IS NOT NULL
GROUP BY 1, 2
"""

TOP_PROGRESSIONS_SQL = f"""
WITH {TYPED_NOTES_CTE}, classes AS (SELECT range::INTEGER AS p FROM range(12)),
{VOCABULARY_CTE}, {MEASURE_CTE},
runs AS (
  SELECT chord_value || ' ' || lead(chord_value, 1) OVER w || ' ' || lead(chord_value, 2) OVER w
         || ' ' || lead(chord_value, 3) OVER w AS progression,
         lead(measure, 3) OVER w AS fourth
  FROM chords WINDOW w AS (PARTITION BY id ORDER BY measure)
),
counted AS (SELECT progression, count(*) AS n FROM runs WHERE fourth IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, progression) AS INTEGER) AS rank, progression, n
FROM counted ORDER BY n DESC, progression LIMIT 20
"""

CHORD_QUALITY_SUMMARY_SQL = f"""
WITH {TYPED_NOTES_CTE}, classes AS (SELECT range::INTEGER AS p FROM range(12)),
{VOCABULARY_CTE}, {MEASURE_CTE},
quality_names AS (
  SELECT * FROM (VALUES ('', 'Major'), ('m', 'Minor'), ('*', 'Diminished'), ('+', 'Augmented'),
    ('sus4', 'Suspended 4'), ('M7', 'Major 7th'), ('7', 'Dominant 7th'), ('m7', 'Minor 7th'),
    ('h*7', 'Half-Diminished 7th'), ('*7', 'Diminished 7th'), ('mM7', 'Minor-Major 7th')) v(suffix, quality)
)
SELECT quality, count(*) AS n_measures, count(DISTINCT id) AS n_recordings
FROM chords JOIN quality_names
  ON regexp_extract(chord_value, '^[A-G]#?(.*)$', 1) = suffix
WHERE chord_value <> ''
GROUP BY quality
"""

ANALYZE_RECORDINGS_SQL = f"""
WITH RECURSIVE {TYPED_NOTES_CTE}, {PROFILE_CTE}, {KEY_CTE}, {VOCABULARY_CTE}, {MEASURE_CTE}
SELECT k.id, k.song_key,
       COALESCE((SELECT list({{'measure': c.measure, 'chord_value': c.chord_value, 'score': c.score}} ORDER BY c.measure)
                 FROM chords c WHERE c.id = k.id), []) AS chords
FROM keys k
"""

CORPUS_SUBSET_KEYS_SQL = f"""
WITH RECURSIVE {TYPED_NOTES_CTE}, {PROFILE_CTE}, {KEY_CTE}
SELECT id, song_key FROM keys
"""

NOTE_FILE_INVENTORY_SQL = r"""
WITH files AS (
  SELECT source_file, regexp_extract(source_file, '[^/]*$') AS file_name,
         count(*) AS n_rows, count(DISTINCT line_no) AS n_lines, min(file_time) AS file_time
  FROM note_rows GROUP BY source_file
),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(file_name, '[0-9]+[.]csv')
                 THEN TRY_CAST(regexp_extract(file_name, '^[0-9]+') AS BIGINT) END AS id
  FROM files
)
SELECT source_file, file_name, id,
       CASE WHEN id IS NULL THEN 'bad_name' WHEN id > 72677 THEN 'out_of_range' ELSE 'kept' END AS status,
       n_rows, n_lines, file_time
FROM parsed
"""

QUARANTINE_BAD_NOTES_SQL = f"""
WITH {TYPED_NOTES_CTE},
raw_lines AS (
  SELECT id, source_file, line_no, note_id, measure, start_time, end_time,
         regexp_full_match(COALESCE(trim(start_time, ' '), ''), '[+-]?[0-9]+') AS start_ok,
         regexp_full_match(COALESCE(trim(end_time, ' '), ''), '[+-]?[0-9]+') AS end_ok
  FROM lines
),
reasons AS (
  SELECT *, 'bad_pitch' AS reason FROM raw_lines WHERE NOT regexp_full_match(COALESCE(note_id, ''), '[0-9]+')
  UNION ALL
  SELECT *, 'bad_measure' FROM raw_lines WHERE NOT regexp_full_match(COALESCE(measure, ''), '[0-9]+')
  UNION ALL
  SELECT *, 'bad_time' FROM raw_lines WHERE NOT (start_ok AND end_ok)
  UNION ALL
  SELECT *, 'negative_duration' FROM raw_lines
  WHERE start_ok AND end_ok AND TRY_CAST(trim(end_time, ' ') AS BIGINT) < TRY_CAST(trim(start_time, ' ') AS BIGINT)
)
SELECT id, source_file, line_no, reason, note_id, measure, start_time, end_time FROM reasons
"""

KEY_CONFIDENCE_SQL = f"""
WITH RECURSIVE {TYPED_NOTES_CTE}, {PROFILE_CTE}, {KEY_CTE},
scales AS (SELECT t.p AS t, c.p FROM classes t, classes c WHERE (c.p - t.p + 12) % 12 IN (0, 2, 4, 5, 7, 9, 11)),
scores AS (
  SELECT r.id, s.t, CAST(sum(power(2, 11 - r.rk)) AS INTEGER) AS score
  FROM ranked r JOIN scales s ON s.p = r.p GROUP BY r.id, s.t
),
places AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC) AS place FROM scores),
duel AS (
  SELECT a.id, a.t AS winner, b.t AS second, a.score - b.score AS margin
  FROM places a JOIN places b ON b.id = a.id AND a.place = 1 AND b.place = 2
),
deciding AS (
  SELECT d.id, arg_min(r.p, r.rk) AS p, arg_min(r.w, r.rk) AS w
  FROM duel d JOIN ranked r ON r.id = d.id
  WHERE r.p IN (SELECT p FROM scales WHERE t = d.winner) AND r.p NOT IN (SELECT p FROM scales WHERE t = d.second)
  GROUP BY d.id
)
SELECT d.id, k.song_key, a.name AS tonic, b.name AS runner_up, d.margin, x.p AS deciding_class,
       CASE WHEN s.total > 0 THEN x.w / s.total END AS deciding_share
FROM duel d JOIN keys k ON k.id = d.id JOIN names a ON a.p = d.winner JOIN names b ON b.p = d.second
JOIN deciding x ON x.id = d.id JOIN (SELECT id, sum(w) AS total FROM profile GROUP BY id) s ON s.id = d.id
"""

MEASURE_DENSITY_SQL = f"""
WITH {TYPED_NOTES_CTE}
SELECT id, measure, count(*) AS n_notes,
       count(*) FILTER (WHERE note_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL) AS n_weighted,
       CAST(sum(end_time - start_time) AS BIGINT) AS total_duration,
       measure - coalesce(lag(measure) OVER (PARTITION BY id ORDER BY measure), -1) - 1 AS n_empty_before
FROM notes WHERE measure IS NOT NULL GROUP BY id, measure
"""

# The sounding set of every stretch between two neighbouring times, then equal neighbours joined.
SOUNDING_HARMONIES_SQL = f"""
WITH {TYPED_NOTES_CTE}, {VOCABULARY_CTE},
chord_sets AS (SELECT chord_name, list(p ORDER BY p) AS pitches FROM chord_pitches GROUP BY chord_name),
heard AS (SELECT DISTINCT id, start_time AS a, end_time AS b, note_id % 12 AS p FROM notes
          WHERE note_id IS NOT NULL AND end_time > start_time),
times AS (SELECT id, a AS t FROM heard UNION SELECT id, b FROM heard),
pieces AS (SELECT id, t, lead(t) OVER (PARTITION BY id ORDER BY t) AS until FROM times),
sets AS (
  SELECT s.id, s.t, s.until, list(DISTINCT h.p ORDER BY h.p) FILTER (WHERE h.p IS NOT NULL) AS pitches
  FROM pieces s LEFT JOIN heard h ON h.id = s.id AND h.a <= s.t AND h.b > s.t
  WHERE s.until IS NOT NULL GROUP BY s.id, s.t, s.until
),
marked AS (SELECT *, CASE WHEN pitches IS DISTINCT FROM lag(pitches) OVER (PARTITION BY id ORDER BY t) THEN 1 ELSE 0 END AS new
           FROM sets),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY t) AS n FROM marked)
SELECT n.id, n.start_time, n.end_time, n.pitches AS pitch_classes, c.chord_name AS chord_value
FROM (SELECT id, min(t) AS start_time, max(until) AS end_time, any_value(pitches) AS pitches FROM numbered
      WHERE pitches IS NOT NULL GROUP BY id, n) n
LEFT JOIN chord_sets c ON c.pitches = n.pitches
"""
