"""Recordings too short for a quarter, spaces in exports, and damaged archives (made-up input)."""

import datetime
import io
import os
import tempfile
import zipfile

import numpy as np

from tonal.operators.networks import profile_clusters
from tonal.operators.profiles import WEIGHT_COLUMNS
from tonal.plans import analysis
from tonal.sources.archives import decode_npy, read_npz_archives


def _tables(spark, lengths):
    at = datetime.datetime(2024, 1, 1)
    rows = [(f"landing/b1/{id_}.csv", line, str(line * 10), str(line * 10 + 10), "1", str(60 + line), "1", "1",
             " Sixteenth ", str(id_), at) for id_, n in lengths.items() for line in range(2, n + 2)]
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame(rows, "source_file string, line_no int, start_time string, end_time string, "
                          "instrument_id string, note_id string, measure string, beat string, note_value string, "
                          "song_id string, file_time timestamp").write.parquet(f"{folder}/note_rows.parquet")
    return folder


def test_every_recording_has_a_leading_quarter_key(spark):
    folder = _tables(spark, {2001: 1, 2002: 3, 2003: 4, 2004: 8})
    keys = {r["id"]: r["song_key"] for r in analysis.detect_keys_leading_quarter(spark, folder).collect()}
    assert set(keys) == {2001, 2002, 2003, 2004}
    assert keys[2001] == keys[2002] == "F# Major"


def test_a_damaged_member_leaves_the_others_readable(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="archive-"), "notes.npz")
    np.savez(path, **{"2001": np.arange(10).reshape(2, 5), "2002": np.arange(5).reshape(1, 5)})
    with zipfile.ZipFile(path) as archive:
        header = archive.getinfo("2001.npy").header_offset
    data = bytearray(io.open(path, "rb").read())
    data[header + 140] ^= 0xFF
    io.open(path, "wb").write(data)
    members = {r["member"]: bytes(r["payload"]) for r in read_npz_archives(spark, os.path.dirname(path)).collect()}
    assert decode_npy(members["2001"])[1] is not None
    assert decode_npy(members["2002"])[0].shape == (1, 5)


def test_clusters_are_stable(spark):
    rng = np.random.default_rng(5)
    rows = [(i, *map(float, rng.integers(1, 100, 12))) for i in range(60)]
    weights = spark.createDataFrame(rows, ["id", *WEIGHT_COLUMNS])
    found = {r["id"]: r["cluster"] for r in profile_clusters(weights, k=5).collect()}
    points = {r[0]: np.array(r[1:]) / sum(r[1:]) for r in rows}
    centres = {c: np.mean([points[i] for i in found if found[i] == c], axis=0) for c in set(found.values())}
    for i, point in points.items():
        distance = {c: ((point - centre) ** 2).sum() for c, centre in centres.items()}
        assert distance[found[i]] <= min(distance.values()) + 1e-9
