"""tonal: key, chord and search analytics over note-level music annotations, on Spark.

Sub-packages:

* ``sources``: reading delivered note files, catalog deliveries, the search
  log and note archives into typed DataFrames.
* ``functions``: column expressions (parsing, music theory, text, time).
* ``operators``: DataFrame-to-DataFrame analyses (profiles, keys, chords,
  sequences, serving merges, searches, reports, models).
* ``plans``: jobs over a folder of delivered tables, and the table store.
* ``streaming``: incremental jobs over landing folders.
"""
