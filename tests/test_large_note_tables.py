"""Large note tables are dealt to more tasks; notes made up for these tests."""

from tonal.sources import notes as note_source

FIELDS = ["start_time", "end_time", "note_id", "measure"]


def test_each_task_searches_a_bounded_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(note_source, "TASK_LINES", 100)
    rows = [(f"{i}.csv", line, "1", "5", "60", "1") for i in range(100) for line in [*range(2, 42), 2]]
    notes = note_source.kept_note_lines(spark.createDataFrame(rows, ["source_file", "line_no", *FIELDS]), FIELDS)
    assert notes.rdd.getNumPartitions() == 42
    assert notes.count() == 4000


def test_small_tasks_are_not_merged(spark, monkeypatch):
    monkeypatch.setattr(note_source, "TASK_LINES", 4000)
    rows = [(f"{i}.csv", line, "1", "5", "60", "1") for i in range(100) for line in [*range(2, 42), 2]]
    notes = note_source.kept_note_lines(spark.createDataFrame(rows, ["source_file", "line_no", *FIELDS]), FIELDS)
    assert notes.rdd.getNumPartitions() == 5
    assert notes.count() == 4000
