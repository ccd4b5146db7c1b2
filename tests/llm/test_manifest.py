"""The manifest against a plain recursive build of the same trees."""

from __future__ import annotations

from hashlib import sha256

import pytest

from tillflow.llm.manifest import StateTree, checked_copies


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields) -> str:
    texts = [None if f is None else str(f) for f in fields]
    return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def folded(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a tree, and the siblings of each node on its path."""
    paths, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, spots):
            path += [nodes[i] for i in (at - at % 2, at - at % 2 + 1) if i != at and i < len(nodes)]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        spots = [at // 2 for at in spots]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    """(id, leaf, subroot, root, proof, verified) of (id, part, size, received size) rows."""
    parts = {}
    for i, part, size, received in rows:
        parts.setdefault(part, []).append((i, leaf(i, part, size), leaf(i, part, received)))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: folded([x[1] for x in sorted(parts[p], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))]) for p in names}
    root, above = folded([trees[p][0] for p in names])
    out = []
    for p, upper in zip(names, above):
        for (i, own, received), path in zip(sorted(parts[p], key=lambda x: (x[0] is not None, x[0] or 0, x[1])), trees[p][1]):
            out.append((i, own, trees[p][0], root, digest(*path, *upper), own == received))
    return out


def test_states_fold_to_the_same_top():
    nodes = [digest(str(i)) for i in range(11)]
    tree = StateTree(nodes, len(nodes))
    for at in range(len(nodes)):
        other = [*nodes[:at], digest("other"), *nodes[at + 1:]]
        assert tree.fold(at, nodes[at].encode()).decode() == tree.top == folded(nodes)[0]
        assert tree.fold(at, digest("other").encode()).decode() == folded(other)[0]


SCHEMA = "id bigint, part string, size bigint, received bigint, tree string, row string"


def _manifest(spark, rows, **options):
    df = spark.createDataFrame([(*r, "clashing", "names") for r in rows], SCHEMA)
    return checked_copies(df, ["id", "part", "size"], ["id", "part", "received"], "part", "id", **options).collect()


@pytest.mark.parametrize("height", [12, 2, 1])
def test_manifest_equals_a_plain_build(spark, height):
    rows = [(i, p, i * 3, i * 3 + (i % 7 == 0)) for p, n in (("en", 13), ("de", 4), (None, 3), ("", 1), ("é", 2)) for i in range(n)]
    rows += [(None, "en", 5, 5), (None, "de", None, None), (3, "en", 9, 9), (2, "de", 6, 6), (2, "de", 6, 6)]
    got = _manifest(spark, rows, height=height)
    key = lambda r: (str(r[0]), *r[1:])
    assert sorted(((r.id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got), key=key) == sorted(expected(rows), key=key)
    assert all(r.verified == (r.folded_root == r.root) for r in got)


def test_small_datasets(spark):
    (only,) = _manifest(spark, [(5, "en", 1, 2)])
    assert only.leaf == only.subroot == only.root and only.folded_root == leaf(5, "en", 2) and not only.verified
    assert only.proof_sha256 == digest()
    assert _manifest(spark, []) == []
