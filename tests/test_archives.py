"""Decoding of note archive members, built here with NumPy."""

import io
import os
import tempfile
import zipfile

import numpy as np
from pyspark.sql import functions as F

from tonal.sources.archives import convert_archives, decode_members, read_npz_archives


def npy(array) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=True)
    return buffer.getvalue()


def members(spark):
    good = np.array([[0, 10, 1, 60, 0], [10, 20, 1, 62, 1]], dtype=np.int64)
    rows = [
        ("a.npz", "1727", npy(good)),
        ("a.npz", "1728", npy(np.array([1.5, 2.0]))),
        ("a.npz", "1729", npy(np.array([{"note": 1}], dtype=object))),
        ("a.npz", "1730", npy(good)[:-8]),
        ("a.npz", "1731", npy(np.zeros((0, 5), dtype=np.int32))),
        ("a.npz", "72678", npy(good)),
        ("a.npz", "index", npy(good)),
        ("a.npz", "1732x", npy(good)),
        ("b.npz", "1727", npy(good[:1])),
        ("a.npz", "1733", npy(np.array(["a", "b"]))),
    ]
    return spark.createDataFrame(rows, "archive string, member string, payload binary")


def test_decode_members(spark):
    got = decode_members(members(spark)).collect()
    by_id = {}
    for r in got:
        by_id.setdefault(r["id"], []).append(r)
    assert sorted(by_id) == [1727, 1728, 1729, 1730, 1733]
    rows_1727 = sorted((r["row_index"], tuple(r["values"])) for r in by_id[1727])
    assert rows_1727 == [(0, (0.0, 10.0, 1.0, 60.0, 0.0)), (0, (0.0, 10.0, 1.0, 60.0, 0.0)),
                         (1, (10.0, 20.0, 1.0, 62.0, 1.0))]
    assert sorted((r["row_index"], tuple(r["values"])) for r in by_id[1728]) == [(0, (1.5,)), (1, (2.0,))]
    for bad in (1729, 1730, 1733):
        assert len(by_id[bad]) == 1
        assert by_id[bad][0]["error"] and by_id[bad][0]["values"] is None


def test_convert_archive_files(spark):
    root = tempfile.mkdtemp(prefix="npz-")
    with zipfile.ZipFile(os.path.join(root, "notes.npz"), "w") as archive:
        archive.writestr("1727.npy", npy(np.array([[0, 10, 1, 60, 0]], dtype=np.int64)))
        archive.writestr("1729.npy", npy(np.array([{"x": 1}], dtype=object)))
    out = os.path.join(root, "csv")
    rows = convert_archives(spark, root, out).collect()
    assert sorted((r["id"], r["error"] is None) for r in rows) == [(1727, True), (1729, False)]
    part = os.path.join(out, "id=1727")
    text = "".join(open(os.path.join(part, f)).read() for f in os.listdir(part) if f.startswith("part"))
    assert text.strip() == "0,10,1,60,0"


def test_members_of_one_archive_are_read_by_many_tasks(spark):
    root = tempfile.mkdtemp(prefix="npz-")
    path = os.path.join(root, "all.npz")
    np.savez_compressed(path, **{str(i): np.full((50, 5), i) for i in range(40)})
    with zipfile.ZipFile(path, "a") as archive:
        archive.writestr("40.npy", b"stored, and damaged below")
    damaged = bytearray(open(path, "rb").read())
    damaged[damaged.index(b"damaged below")] ^= 1
    open(path, "wb").write(damaged)
    members = read_npz_archives(spark, root).withColumn("task", F.spark_partition_id())
    assert members.select("task").distinct().count() > 4
    found = {r["member"]: r["payload"] for r in members.collect()}
    assert found.pop("40") == b"" and len(found) == 40
    assert all((np.load(io.BytesIO(x)) == int(name)).all() for name, x in found.items())
