"""Merkle manifest of a document table: digests that prove each document unchanged.

Every document is a leaf. Per language, runs of eight neighbouring nodes become
one parent until one is left; the languages' digests are joined the same way
into the root. A parent hashes its children one after the other and retains a
copy of the hash state before each of them. To check a document, folding
resumes the state before its slot with the claimed digest and the siblings to
its right; what lies left of it is never hashed again.

Hash states live in the tasks, so the tree is cut into tiles of three levels
(512 nodes). One pass reduces each tile to its digest, tier by tier. A pass
downward then hands each tile the siblings on its way to the root, and the
tile folds all of its documents.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonal.llm.frames import saved
from tonal.operators.sequences import global_positions
from tonal.session import ship_library
from tonal.sources.tables import read_table

FAN_OUT = 8
TILE_LEVELS = 3
TILE = FAN_OUT ** TILE_LEVELS
_HEX = 64  # characters of a digest

NODE = "tree long, pos long, n long, value binary"
PATH = "tree long, pos long, left array<binary>, right array<binary>, above int"


def leaf_digest(text: Column) -> Column:
    """The digest of a document row whose text is ``text``.

    Each field counts as '-' if null, else as its length in bytes, ':' and its value.
    """
    def field(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    fields = [F.col(c).cast("string") for c in ("doc_id", "source", "lang", "n_chars")]
    return F.unhex(F.sha2(F.concat(*[field(x) for x in [*fields, text]]), 256))


class Parent:
    """A run of nodes, with the hash state before each of them."""

    def __init__(self, children: list[bytes]):
        state, self.before, self.text = hashlib.sha256(), [], b"".join(children)
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def left(self, slot: int) -> bytes:
        return self.text[:_HEX * slot]

    def right(self, slot: int) -> bytes:
        return self.text[_HEX * (slot + 1):]


def resumed(state: hashlib._Hash, value: bytes, right: bytes) -> bytes:
    """The parent's digest if the child after ``state`` were ``value``."""
    state = state.copy()
    state.update(value + right)
    return state.hexdigest().encode()


def tile_levels(values: list[bytes], n: int) -> list[list[Parent]]:
    """The parents of a tile's nodes, level by level; ``n`` is the number of nodes in the whole tree."""
    levels = []
    while n > 1 and len(levels) < TILE_LEVELS:
        levels.append([Parent(values[i:i + FAN_OUT]) for i in range(0, len(values), FAN_OUT)])
        values, n = [x.digest for x in levels[-1]], -(-n // FAN_OUT)
    return levels


def _values(column: pa.ChunkedArray) -> list[bytes]:
    return [x.hex().encode() for x in column.to_pylist()]


def _binary(value: bytes) -> bytes:
    return bytes.fromhex(value.decode())


def _tile() -> Column:
    return F.floor(F.col("pos") / TILE).cast("long").alias("tile")


def tile_digests(nodes: DataFrame) -> DataFrame:
    """The next tier: one node for each tile of ``nodes``."""

    def digest(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("pos")
        n, values = table.column("n")[0].as_py(), _values(table.column("value"))
        levels = tile_levels(values, n)
        top = levels[-1][0].digest if levels else values[0]
        return pa.table({"tree": [key[0].as_py()], "pos": [key[1].as_py()], "n": [-(-n // TILE)], "value": [_binary(top)]})

    return nodes.select("tree", "pos", "n", "value", _tile()).groupBy("tree", "tile").applyInArrow(digest, NODE)


def tiers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the digests of its tiles, and so on up to one node for each tree."""
    found, most = [nodes], nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        found.append(saved(tile_digests(found[-1])))
        most = -(-most // TILE)
    return found


def paths_below(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """The siblings on the way from each node to the root, given those of its tile's digest."""

    def extend(table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("pos")
        up = above.to_pylist()[0]
        levels = tile_levels(_values(table.column("value")), table.column("n")[0].as_py())
        rows = []
        for i, (tree, pos) in enumerate(zip(table.column("tree").to_pylist(), table.column("pos").to_pylist(), strict=True)):
            at = [(run[i // FAN_OUT ** (k + 1)], i // FAN_OUT ** k % FAN_OUT) for k, run in enumerate(levels)]
            rows.append({"tree": tree, "pos": pos, "above": up["above"],
                         "left": [_binary(p.left(slot)) for p, slot in at] + up["left"],
                         "right": [_binary(p.right(slot)) for p, slot in at] + up["right"]})
        return pa.Table.from_pylist(rows, pa.schema([
            ("tree", pa.int64()), ("pos", pa.int64()), ("left", pa.list_(pa.binary())), ("right", pa.list_(pa.binary())),
            ("above", pa.int32())]))

    return (nodes.select("tree", "pos", "n", "value", _tile()).groupBy("tree", "tile")
            .cogroup(paths.withColumnRenamed("pos", "tile").groupBy("tree", "tile")).applyInArrow(extend, PATH))


def folded_leaves(leaves: DataFrame, paths: DataFrame) -> DataFrame:
    """Each leaf's way to the root: digests on it, its proof, and the root its claimed digest leads to."""

    def fold(table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("pos")
        up = above.to_pylist()[0]
        values, claimed = _values(table.column("value")), _values(table.column("claimed"))
        levels = tile_levels(values, table.column("n")[0].as_py())
        # States before this tile's slot in each run further up, and what is to its right there.
        left, right = ([x.hex().encode() for x in up[side]] for side in ("left", "right"))
        states = [hashlib.sha256(x) for x in left]
        top = levels[-1][0].digest if levels else values[0]
        ways = [top]
        for state, rest in zip(states, right, strict=True):
            ways.append(resumed(state, ways[-1], rest))
        siblings = b"".join(x + y for x, y in zip(left, right, strict=True))
        proofs, roots = [], []
        for i, value in enumerate(claimed):
            proof = hashlib.sha256()
            for k, runs in enumerate(levels):
                parent, slot = runs[i // FAN_OUT ** (k + 1)], i // FAN_OUT ** k % FAN_OUT
                rest = parent.right(slot)
                proof.update(parent.left(slot) + rest)
                value = resumed(parent.before[slot], value, rest)
            proof.update(siblings)
            for state, rest in zip(states, right, strict=True):
                value = resumed(state, value, rest)
            proofs.append(proof.hexdigest())
            roots.append(value.decode())
        n = len(values)
        return pa.table({"doc_id": table.column("doc_id"), "leaf": [x.decode() for x in values],
                         "subroot": [ways[len(left) - up["above"]].decode()] * n, "root": [ways[-1].decode()] * n,
                         "proof_sha256": proofs, "folded_root": roots})

    return (leaves.select("doc_id", "tree", "pos", "n", "value", "claimed", _tile()).groupBy("tree", "tile")
            .cogroup(paths.withColumnRenamed("pos", "tile").groupBy("tree", "tile"))
            .applyInArrow(fold, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
                                "folded_root string"))


def verified_rows(docs: DataFrame, claimed_text: Column) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) of every document.

    ``docs`` needs ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``;
    other columns are ignored. The manifest is built over the rows as they
    are. ``claimed_text`` is the text to check against it: ``folded_root`` is
    the root that the row with that text and its siblings lead to, and
    ``verified`` says whether it is the manifest's.

    Leaves ascend by doc_id within a language, languages by their UTF-8 bytes;
    nulls come first. Rows with the same doc_id are leaves of their own, in the
    order of their digests. ``proof_sha256`` is the digest of all siblings on
    the way up; a lone document has none. An empty table returns no rows.
    """
    ship_library(docs.sparkSession)
    leaves = saved(docs.select("doc_id", "lang", leaf_digest(F.col("text")).alias("value"),
                               leaf_digest(claimed_text).alias("claimed")))
    placed = global_positions(leaves, ["lang", "doc_id", "value", "claimed"], "at")
    # A tree is named by the position of its first leaf, so trees sort as their languages do.
    trees = saved(placed.groupBy("lang").agg(F.min("at").alias("tree"), F.count("*").alias("n")))
    same = placed["lang"].eqNullSafe(trees["lang"])
    placed = placed.join(trees, same).select("doc_id", "tree", (F.col("at") - F.col("tree")).alias("pos"), "n", "value", "claimed")

    own = tiers(placed)
    ranks = global_positions(trees.select("tree"), ["tree"], "rank")
    subroots = saved(own[-1].join(ranks, "tree").select(
        "tree", "rank", F.lit(trees.count()).cast("long").alias("n"), "value"))
    joined = tiers(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("rank").alias("pos"), "n", "value"))

    none = F.array().cast("array<binary>")
    paths = joined[-1].select("tree", "pos", none.alias("left"), none.alias("right"), F.lit(0).alias("above"))
    for tier in reversed(joined[:-1]):
        paths = saved(paths_below(tier, paths))
    paths = (paths.withColumnRenamed("pos", "rank").drop("tree").join(subroots.select("tree", "rank"), "rank")
             .select("tree", F.lit(0).cast("long").alias("pos"), "left", "right", F.size("left").alias("above")))
    for tier in reversed(own[1:-1]):
        paths = saved(paths_below(tier, paths))
    return folded_leaves(placed, paths).withColumn("verified", F.col("folded_root") == F.col("root"))


def lower_cased(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return F.translate(text, upper, upper.lower())


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of the documents table, checked against copies of which a third lost their capitals."""
    damaged = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    return verified_rows(read_table(spark, tables_dir, "documents"),
                         F.when(damaged, lower_cased(F.col("text"))).otherwise(F.col("text")))
