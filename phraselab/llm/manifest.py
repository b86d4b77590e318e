"""A manifest of a table: one digest for all rows, and a proof that each row belongs to it.

Rows are the leaves of a tree of SHA-256 digests.  Every group of rows (such as a
language) has a tree of its own, and the roots of these are the leaves of the last
one.  A parent hashes its children one after another and keeps a copy of the hash's
state before each of them.  To see what a changed child would make of the root, the
copy before it is resumed with the new digest and the siblings to its right alone;
what lies to its left is never hashed again.

A task builds the part of a tree above a few thousand neighbouring nodes, and the
tops of these parts are the nodes of the next pass, so no task or driver ever holds
a whole tree and the number of passes grows with the logarithm of the rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phraselab.llm.tables import saved

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
CHILDREN = 2
NODES_AT_ONCE = 4096


def row_digest(values: Iterable[Column]) -> Column:
    """SHA-256 of a row's values, each led by its length so that no two rows are written alike."""
    written = [F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written), 256)


def _parts(size: int, length: int) -> int:
    return -(-size // length)


class Tree:
    """The parents above some neighbouring nodes, level by level, with their hash states."""

    def __init__(self, digests: list[bytes], size: int, children: int, nodes_at_once: int):
        """``size`` nodes make up the whole level; a level of one node has no parent."""
        self.children, self.levels = children, []
        reach = 1
        while size > 1 and reach < nodes_at_once:
            before, parents = [], []
            for start in range(0, len(digests), children):
                state = sha256()
                for digest in digests[start : start + children]:
                    before.append(state.copy())
                    state.update(digest)
                parents.append(state.hexdigest().encode())
            self.levels.append((before, digests))
            digests, size, reach = parents, _parts(size, children), reach * children
        self.top = digests[0]

    def siblings(self, at: int) -> list[tuple[bytes, bytes]]:
        """What stands to the left and to the right of a node and of each parent above it."""
        found = []
        for _, digests in self.levels:
            start = at - at % self.children
            found.append((b"".join(digests[start:at]), b"".join(digests[at + 1 : start + self.children])))
            at //= self.children
        return found

    def fold(self, at: int, digest: bytes) -> bytes:
        """The top as it would be with another digest in one place."""
        for before, digests in self.levels:
            state = before[at].copy()
            state.update(digest)
            for right in digests[at + 1 : at - at % self.children + self.children]:
                state.update(right)
            digest, at = state.hexdigest().encode(), at // self.children
        return digest


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Nodes with ``at``, their place in their tree, and the tree's ``size``.

    Places are counted within sorted parts of the table first, so that one tree may
    hold nearly all nodes.
    """
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = saved(ordered.withColumn("row", F.monotonically_increasing_id()), "nodes")
    ordered = ordered.withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree",
        "part",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    return ordered.join(parts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _digests(table: pa.Table, column: str = "digest") -> list[bytes]:
    return table[column].cast(pa.binary()).to_pylist()


class Forest:
    """Trees over the nodes ``(tree, at, size, digest)`` of a table, built pass by pass."""

    def __init__(self, nodes: DataFrame, children: int, nodes_at_once: int):
        def build(table: pa.Table) -> Tree:
            return Tree(_digests(table), table["size"][0].as_py(), children, nodes_at_once)

        def top(table: pa.Table) -> pa.Table:
            table = table.sort_by("at")
            tree, at, size = (table[c][0].as_py() for c in ("tree", "at", "size"))
            row = [[tree], [at // nodes_at_once], [_parts(size, nodes_at_once)], [build(table).top.decode()]]
            return pa.table(row, schema=pa.schema([("tree", pa.string()), ("at", pa.int64()), ("size", pa.int64()), ("digest", pa.string())]))

        self.build = build
        self.passes = []
        size = nodes.agg(F.max("size")).first()[0] or 0
        while True:
            nodes = nodes.withColumn("block", F.floor(F.col("at") / nodes_at_once))
            self.passes.append(nodes)
            tops = nodes.select("tree", "block", "at", "size", "digest").groupBy("tree", "block")
            nodes = saved(tops.applyInArrow(top, "tree string, at long, size long, digest string"), "tops")
            if size <= nodes_at_once:
                break
            size = _parts(size, nodes_at_once)
        self.roots = nodes.select("tree", "digest")

    def descend(self, paths: DataFrame) -> DataFrame:
        """Hand the siblings above each root, ``(tree, at, subroot, lefts, rights)``, down to the lowest tops."""
        build = self.build

        def lower(nodes: pa.Table, above: pa.Table) -> pa.Table:
            nodes = nodes.sort_by("at")
            tree = build(nodes)
            path = above.to_pylist()[0]
            sides = [tree.siblings(i) for i in range(len(nodes))]
            rows = [
                {
                    **path,
                    "at": at,
                    "lefts": [left.decode() for left, _ in own] + path["lefts"],
                    "rights": [right.decode() for _, right in own] + path["rights"],
                }
                for at, own in zip(nodes["at"].to_pylist(), sides)
            ]
            return pa.Table.from_pylist(rows, schema=above.schema)

        for nodes in reversed(self.passes[1:]):
            groups = nodes.groupBy("tree", "block").cogroup(paths.groupBy("tree", "at"))
            paths = saved(groups.applyInArrow(lower, paths.schema), "paths")
        return paths


def prove_rows(
    docs: DataFrame,
    claimed: dict[str, str] | None = None,
    key: str = "doc_id",
    group: str = "lang",
    fields: Iterable[str] = FIELDS,
    children: int = CHILDREN,
    nodes_at_once: int = NODES_AT_ONCE,
) -> DataFrame:
    """Digests of every row, its group and the table, and whether the row's claimed values fit them.

    ``claimed`` names, for some of the fields, the column that holds what someone
    says the value is.  Result: ``key``, ``leaf``, ``subroot`` (of the row's group),
    ``root``, ``proof_sha256`` (of all siblings on the way up, from left to right),
    ``folded_root`` (what the root would be with the claimed values) and ``verified``
    (whether that is the root).

    A group's rows stand in order of ``key``, repeated keys in order of their digests.
    Rows without a group form one of their own, before all others.  Nulls differ from
    empty texts, and any column may hold them.  Repeated rows are leaves of their own.
    An empty table gives an empty result.  ``nodes_at_once`` is a power of ``children``.
    """
    claimed = claimed or {}
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"),
        row_digest(F.col(c) for c in fields).alias("digest"),
        row_digest(F.col(claimed.get(c, c)) for c in fields).alias("claim"),
    )
    groups = Forest(_numbered(leaves, "key", "digest"), children, nodes_at_once)
    subroots = groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    whole = Forest(_numbered(subroots, "name"), children, nodes_at_once)
    root = whole.roots.first()
    root = root.digest if root else ""

    nothing = F.array().cast("array<string>")
    start = whole.roots.select("tree", F.lit(0).cast("long").alias("at"), F.lit("").alias("subroot"), nothing.alias("lefts"), nothing.alias("rights"))
    paths = whole.descend(start)
    build_whole, build_group = whole.build, groups.build

    def to_groups(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("at")
        tree, path = build_whole(nodes), above.to_pylist()[0]
        rows = []
        for i, (name, digest) in enumerate(zip(nodes["name"].to_pylist(), nodes["digest"].to_pylist())):
            own = tree.siblings(i)
            lefts, rights = ([side[k].decode() for side in own] for k in (0, 1))
            rows.append({"tree": name, "at": 0, "subroot": digest, "lefts": lefts + path["lefts"], "rights": rights + path["rights"]})
        return pa.Table.from_pylist(rows, schema=above.schema)

    tops = whole.passes[0].groupBy("tree", "block").cogroup(paths.groupBy("tree", "at")).applyInArrow(to_groups, paths.schema)
    paths = groups.descend(saved(tops, "paths"))

    def to_rows(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("at")
        tree, path = build_group(nodes), above.to_pylist()[0]
        upper = [(sha256(left.encode()), right.encode()) for left, right in zip(path["lefts"], path["rights"])]
        siblings_above = "".join(left + right for left, right in zip(path["lefts"], path["rights"])).encode()
        proofs, folded = [], []
        for i, claim in enumerate(_digests(nodes, "claim")):
            proof = sha256(b"".join(left + right for left, right in tree.siblings(i)))
            proof.update(siblings_above)
            proofs.append(proof.hexdigest())
            digest = tree.fold(i, claim)
            for before, right in upper:
                state = before.copy()
                state.update(digest + right)
                digest = state.hexdigest().encode()
            folded.append(digest.decode())
        subroot = pa.array([path["subroot"]] * len(nodes), pa.string())
        columns = [nodes["key"], nodes["digest"], subroot, pa.array(proofs, pa.string()), pa.array(folded, pa.string())]
        return pa.table(columns, names=["key", "leaf", "subroot", "proof_sha256", "folded_root"])

    rows = groups.passes[0].groupBy("tree", "block").cogroup(paths.groupBy("tree", "at"))
    key_type = leaves.schema["key"].dataType.simpleString()
    proved = rows.applyInArrow(to_rows, f"key {key_type}, leaf string, subroot string, proof_sha256 string, folded_root string")
    return proved.select(
        F.col("key").alias(key),
        "leaf",
        "subroot",
        F.lit(root).alias("root"),
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )
