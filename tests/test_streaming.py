"""Streaming jobs on small landing folders written by the tests (made-up rows)."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tonal.sources.notes import NOTE_TEXT_FIELDS
from tonal.plans.tables import METADATA_SCHEMA
from tonal.streaming.catalog_stream import catalog_incremental_upsert


def write_notes(path, rows, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pd.DataFrame(rows, columns=NOTE_TEXT_FIELDS).to_csv(path, index=False)
    os.utime(path, (mtime, mtime))


def note(start, end, pitch, measure):
    return [str(start), str(end), "1", str(pitch), str(measure), "1", "Quarter", None]


LOG_SCHEMA = pa.schema([("request_id", pa.int64()), ("requested_at", pa.timestamp("us", tz="UTC")),
                        ("logged_at", pa.timestamp("us", tz="UTC")), ("search_kind", pa.string()),
                        ("query_text", pa.string()), ("session", pa.string())])

T0 = dt.datetime(2026, 1, 5, 10, 0, tzinfo=dt.timezone.utc)


def log_line(rid, minutes, session, kind="key", late_minutes=0.0):
    at = T0 + dt.timedelta(minutes=minutes)
    return (rid, at, at + dt.timedelta(minutes=late_minutes), kind, "C Major", session)


def write_log(landing, name, lines, mtime):
    os.makedirs(landing, exist_ok=True)
    cols = list(zip(*lines))
    table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, LOG_SCHEMA)],
                                 schema=LOG_SCHEMA)
    path = os.path.join(landing, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def test_catalog_deliveries_after_a_restart(spark):
    root = tempfile.mkdtemp(prefix="catalog-")
    schema = METADATA_SCHEMA

    def deliver(day, composers):
        at = dt.datetime(2026, 1, day)
        rows = [{"id": id_, "composer": name, "delivered_at": at, "delivery": f"day{day}.csv", "line_no": line}
                for line, (id_, name) in enumerate(composers)]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema).coalesce(
            1).write.mode("append").parquet(f"{root}/in")
        found = catalog_incremental_upsert(spark, f"{root}/in", f"{root}/wh", f"{root}/cp")
        return {r["id"]: r["composer"] for r in found.collect()}

    assert deliver(5, [(1, "Old"), (1, "Corrected"), (2, "Other")]) == {1: "Corrected", 2: "Other"}
    assert deliver(6, [(1, "New")]) == {1: "New", 2: "Other"}
    # A delivery that arrives late doesn't undo a newer one.
    assert deliver(4, [(1, "Late"), (3, "Third")]) == {1: "New", 2: "Other", 3: "Third"}
