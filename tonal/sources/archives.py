"""NumPy note archives: ``.npz`` files whose members are named by recording id.

A member is readable when it is a complete ``.npy`` array of integer or
float type with one or two dimensions. Object arrays are never unpickled;
they, and every other unreadable member, become one row with an error text.

An archive may hold a whole corpus. So its directory is read first, which lists
where each member lies, and the members are then dealt out: every task seeks to
its own members and reads nothing else of the archive. Archives lie on a path
every executor can read (a shared mount, or any URI that pyarrow's file systems
open, such as HDFS or S3).
"""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonal.session import ship_library
from tonal.sources.notes import MAX_RECORDING_ID, filter_id_range

MEMBER_SCHEMA = "archive string, member string, payload binary"
PLACE_SCHEMA = "archive string, member string, place long, packed long, method int, crc long"
DECODED_SCHEMA = "id bigint, row_index bigint, values array<double>, error string"
_ROWS_PER_BATCH = 10_000


def _open(path: str):
    if path.startswith("file:"):
        return open(path[len("file:"):], "rb")
    if "://" in path:
        from pyarrow import fs
        filesystem, inner = fs.FileSystem.from_uri(path)
        return filesystem.open_input_file(inner)
    return open(path, "rb")


def _member_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Where each member lies, from the directory at the end of its archive."""
    for batch in batches:
        for path in batch["path"]:
            with _open(path) as handle, zipfile.ZipFile(handle) as archive:
                yield pd.DataFrame([(path, x.filename.removesuffix(".npy"), x.header_offset, x.compress_size,
                                     x.compress_type, x.CRC) for x in archive.infolist()],
                                   columns=["archive", "member", "place", "packed", "method", "crc"])


def _read_member(handle, place: int, packed: int, method: int, crc: int) -> bytes:
    """The contents of the member at ``place``, or nothing if they are damaged."""
    handle.seek(place)
    header = handle.read(30)
    if len(header) < 30 or header[:4] != b"PK\x03\x04":
        return b""
    handle.seek(place + 30 + sum(struct.unpack("<HH", header[26:30])))
    data = handle.read(packed)
    if method == zipfile.ZIP_DEFLATED:
        try:
            data = zlib.decompress(data, -zlib.MAX_WBITS)
        except zlib.error:
            return b""
    elif method != zipfile.ZIP_STORED:
        return b""
    return data if zlib.crc32(data) == crc else b""


def _member_payloads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, members in batch.groupby("archive"):
            with _open(path) as handle:
                for x in members.sort_values("place").itertuples():
                    payload = _read_member(handle, int(x.place), int(x.packed), int(x.method), int(x.crc))
                    yield pd.DataFrame({"archive": [path], "member": [x.member], "payload": [payload]})


def read_npz_archives(spark: SparkSession, path: str) -> DataFrame:
    """(archive, member, payload) for every member of the ``.npz`` files under ``path``.

    Only file paths are listed on the driver (the binary content column is
    never read). A damaged member has an empty payload.
    """
    ship_library(spark)
    paths = (spark.read.format("binaryFile").option("pathGlobFilter", "*.npz")
             .option("recursiveFileLookup", True).load(path).select("path"))
    # The listed rows are tiny whatever the members' size, so the number of tasks is given.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    members = paths.repartition(tasks, F.col("path")).mapInPandas(_member_places, PLACE_SCHEMA)
    return members.repartition(tasks, F.col("archive"), F.col("place")).mapInPandas(_member_payloads, MEMBER_SCHEMA)


def decode_npy(payload: bytes) -> tuple[np.ndarray | None, str | None]:
    """The array of one ``.npy`` payload, or an error text."""
    try:
        stream = io.BytesIO(payload)
        version = np.lib.format.read_magic(stream)
        if version == (1, 0):
            _, _, dtype = np.lib.format.read_array_header_1_0(stream)
        else:
            _, _, dtype = np.lib.format.read_array_header_2_0(stream)
        if dtype.hasobject:
            return None, "object array; not unpickled"
        stream.seek(0)
        array = np.load(stream, allow_pickle=False)
    except Exception as exc:
        return None, f"unreadable: {type(exc).__name__}: {exc}"
    if array.dtype.kind not in "iuf":
        return None, f"unsupported dtype {array.dtype}"
    if array.ndim not in (1, 2):
        return None, f"unsupported shape {array.shape}"
    return array, None


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for member_id, payload in zip(batch["id"], batch["payload"]):
            array, error = decode_npy(payload)
            if error is not None:
                yield pd.DataFrame({"id": [member_id], "row_index": [None],
                                    "values": [None], "error": [error]})
                continue
            rows = array.reshape(-1, 1) if array.ndim == 1 else array
            for start in range(0, len(rows), _ROWS_PER_BATCH):
                chunk = rows[start:start + _ROWS_PER_BATCH].astype(np.float64)
                yield pd.DataFrame({
                    "id": np.full(len(chunk), member_id, dtype=np.int64),
                    "row_index": np.arange(start, start + len(chunk), dtype=np.int64),
                    "values": list(chunk),
                    "error": [None] * len(chunk)})


def decode_members(members: DataFrame, lo: int = 0, hi: int = MAX_RECORDING_ID) -> DataFrame:
    """Rows of every in-range member: (id, row_index, values, error).

    In range: the member name is ASCII digits with a value in [lo, hi].
    Members are spread over tasks by archive and name before decoding.
    """
    return in_range(members, lo, hi).select("id", "payload").repartition(F.col("id")).mapInPandas(_decode, DECODED_SCHEMA)


def in_range(members: DataFrame, lo: int, hi: int) -> DataFrame:
    """The members named by a recording id in [lo, hi], with that ``id``."""
    named = members.where(F.col("member").rlike(r"\A[0-9]+\z")).withColumn("id", F.col("member").try_cast("bigint"))
    return filter_id_range(named, lo, hi)


def write_member_csv(decoded: DataFrame, out_dir: str) -> None:
    """Headerless comma-separated lines, one ``id=<id>`` folder per recording.

    Whole numbers are written without a decimal point.
    """
    def text(v):
        return F.when(v == F.floor(v), F.floor(v).cast("string")).otherwise(v.cast("string"))
    lines = decoded.where(F.col("error").isNull()).select(
        "id", F.array_join(F.transform("values", text), ",").alias("value"))
    lines.hint("rebalance", "id").write.partitionBy("id").text(out_dir)


def convert_archives(spark: SparkSession, archive_path: str, out_dir: str,
                     lo: int = 0, hi: int = MAX_RECORDING_ID) -> DataFrame:
    """Decode all archives under ``archive_path``, write per-id CSV, return the rows."""
    decoded = decode_members(read_npz_archives(spark, archive_path), lo, hi)
    decoded = decoded.checkpoint(eager=True)
    write_member_csv(decoded, out_dir)
    return decoded
