"""A Merkle manifest of a dataset, and copies of rows checked against it.

Every row is a leaf, the digest of its fields. The leaves of a subset form a
tree in their order, and the roots of the subsets form another one, whose root
stands for the whole dataset. A parent is the SHA-256 of its children's digests.

Parents keep a copy of their hash state from before each child. To check another
copy of a row, its path is folded upwards: the parent's state from before the
child goes on with the new digest and the siblings to its right only.

Trees are built and folded in blocks of some thousand neighbouring nodes, level
by level, so a subset that holds most rows spreads over many tasks. A block gets
the siblings above it as one short list.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tillflow.config import written
from tillflow.llm.ordering import running_totals

# Children of a parent, and the levels that one block spans.
CHILDREN = 2
LEVELS = 12

_NODE = "tree string, position bigint, digest string, size bigint"
_PATH = "tree string, position bigint, subroot string, lefts array<string>, rights array<string>"


class StateTree:
    """A block of nodes with the levels above it.

    ``size`` is the number of nodes of the whole tree: the levels end where it
    has one node left, or after ``height`` of them.
    """

    def __init__(self, digests: list[str], size: int, height: int = LEVELS):
        nodes = [d.encode() for d in digests]
        self.levels: list[tuple[list[bytes], list]] = []
        while size > 1 and len(self.levels) < height:
            parents, states = [], []
            for first in range(0, len(nodes), CHILDREN):
                state = sha256()
                for child in nodes[first:first + CHILDREN]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append((nodes, states))
            nodes, size = parents, -(-size // CHILDREN)
        self.top = nodes[0].decode()
        self.size = size

    def path(self, at: int) -> list[tuple[bytes, bytes]]:
        """The siblings left and right of a node and of each parent."""
        out = []
        for nodes, _ in self.levels:
            first = at - at % CHILDREN
            out.append((b"".join(nodes[first:at]), b"".join(nodes[at + 1:first + CHILDREN])))
            at //= CHILDREN
        return out

    def fold(self, at: int, digest: bytes) -> bytes:
        """The block's top with another digest in place of node ``at``."""
        for nodes, states in self.levels:
            state = states[at].copy()
            state.update(digest)
            for right in nodes[at + 1:at - at % CHILDREN + CHILDREN]:
                state.update(right)
            digest = state.hexdigest().encode()
            at //= CHILDREN
        return digest


def _top(nodes: pa.Table, tree: StateTree, height: int) -> pa.Table:
    return pa.table({"tree": nodes["tree"][:1], "position": [nodes["position"][0].as_py() // CHILDREN ** height], "digest": [tree.top],
                     "size": [tree.size]})


def _paths(nodes: pa.Table, tree: StateTree, above: pa.Table) -> pa.Table:
    """The siblings of each node up to the root, given those above its block."""
    lefts, rights = above["lefts"][0].as_py(), above["rights"][0].as_py()
    own = [tree.path(at) for at in range(len(nodes))]
    return pa.table({"tree": nodes["tree"], "position": nodes["position"], "subroot": above["subroot"].take([0] * len(nodes)),
                     "lefts": [[x.decode() for x, _ in p] + lefts for p in own],
                     "rights": [[x.decode() for _, x in p] + rights for p in own]})


def _checked(nodes: pa.Table, tree: StateTree, above: pa.Table) -> pa.Table:
    """Proof and folded root of each leaf."""
    lefts, rights = ([x.encode() for x in above[c][0].as_py()] for c in ("lefts", "rights"))
    states = [sha256(left) for left in lefts]
    upper = b"".join(left + right for left, right in zip(lefts, rights))
    proofs, roots = [], []
    for at, received in enumerate(nodes["received"].to_pylist()):
        proofs.append(sha256(b"".join([left + right for left, right in tree.path(at)]) + upper).hexdigest())
        digest = tree.fold(at, received.encode())
        for before, right in zip(states, rights):
            state = before.copy()
            state.update(digest)
            state.update(right)
            digest = state.hexdigest().encode()
        roots.append(digest.decode())
    return pa.table({"row": nodes["row"], "leaf": nodes["digest"], "subroot": above["subroot"].take([0] * len(nodes)),
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(roots, pa.string())})


class _Blocks:
    """Steps between a level of nodes and the tops of its blocks."""

    def __init__(self, height: int):
        self.height = height

    def _of(self, nodes: DataFrame):
        return nodes.groupBy("tree", F.floor(F.col("position") / CHILDREN ** self.height).cast("bigint").alias("block"))

    def _tree(self, nodes: pa.Table) -> tuple[pa.Table, StateTree]:
        nodes = nodes.sort_by("position")
        return nodes, StateTree(nodes["digest"].to_pylist(), nodes["size"][0].as_py(), self.height)

    def levels(self, nodes: DataFrame) -> list[DataFrame]:
        """The nodes, the tops of their blocks, and so on up to one node a tree."""
        height, tree = self.height, self._tree
        levels = [nodes]
        while (levels[-1].agg(F.max("size")).first()[0] or 1) > 1:
            known = levels[-1].select("tree", "position", "digest", "size")
            levels.append(written(self._of(known).applyInArrow(lambda own: _top(*tree(own), height), _NODE), "manifest-nodes"))
        return levels

    def under(self, nodes: DataFrame, above: DataFrame, handle, kind: str) -> DataFrame:
        """``handle`` applied to every block of nodes and the path of its top."""
        tree = self._tree
        tops = above.withColumn("block", F.col("position")).groupBy("tree", "block")
        return self._of(nodes).cogroup(tops).applyInArrow(lambda own, top: handle(*tree(own), top), kind)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Nodes with their position in their tree and its number of nodes."""
    placed = running_totals(nodes.withColumn("one", F.lit(1)), "tree", order, "one").withColumnRenamed("before", "position").drop("one")
    return written(placed.join(placed.groupBy("tree").agg(F.count(F.lit(1)).alias("size")), "tree"), "manifest-leaves")


def field_digest(fields: list[Column]) -> Column:
    """SHA-256 (hexadecimal) of some fields, each with its length in bytes
    before it, so that no two rows read alike. Nulls are told apart from empty
    texts."""
    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(framed, fields)), 256)


def checked_copies(rows: DataFrame, fields: list[str], received: list[str], subset: str, key: str,
                   height: int = LEVELS) -> DataFrame:
    """The manifest of ``rows``, and whether another copy of each row fits it.

    A leaf is the digest of the columns ``fields``. The copy to check has the
    columns ``received``, in the same order; where only some of them can differ,
    the others may be named in both lists. Each value of ``subset`` has a tree
    of its own, in the order of ``key``; subsets follow their names, null first.

    Returns ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of
    all siblings on the path to the root), ``folded_root`` (the root that the
    received copy leads to) and ``verified``. Rows with equal keys follow their
    digests, and rows repeated in full are leaves of their own. Nulls are values
    like any other; null keys come first. An empty table has an empty manifest.
    ``height`` is the number of tree levels that one task handles at a time.
    """
    blocks = _Blocks(height)
    leaves = written(rows.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
        F.coalesce(F.concat(F.lit("="), subset), F.lit("")).alias("tree"),
        field_digest([F.col(c) for c in fields]).alias("digest"), field_digest([F.col(c) for c in received]).alias("received")),
        "manifest-digests")
    within = blocks.levels(_numbered(leaves, ["key", "digest", "row"]))
    subsets = within[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    across = blocks.levels(_numbered(subsets, ["name"]))
    root = across[-1].first()
    # Down again: each node's siblings, from the root to the blocks of leaves.
    paths = across[-1].selectExpr("tree", "position", "digest AS subroot", "CAST(array() AS array<string>) AS lefts", "CAST(array() AS array<string>) AS rights")
    for nodes in reversed(across[:-1]):
        paths = written(blocks.under(nodes, paths, _paths, _PATH), "manifest-paths")
    named = across[0].select("position", "name", F.col("digest").alias("subroot"))
    paths = paths.drop("tree", "subroot").join(named, "position").selectExpr("name AS tree", "0L AS position", "subroot", "lefts", "rights")
    for nodes in reversed(within[1:-1]):
        paths = written(blocks.under(nodes, paths, _paths, _PATH), "manifest-paths")
    checked = blocks.under(within[0], paths, _checked, "row bigint, leaf string, subroot string, proof_sha256 string, folded_root string")
    top = F.lit(root.digest if root else None).cast("string")
    return leaves.select("row", F.col("key").alias(key)).join(checked, "row").select(
        key, "leaf", "subroot", top.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == top).alias("verified"))
