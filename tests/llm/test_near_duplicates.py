"""Fingerprints, links and groups against brute force on small rows."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from tillflow.llm.components import connected_components
from tillflow.llm.near_duplicates import fingerprint_links, near_duplicate_groups, without_near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_fingerprint(text: str | None, size: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    shingles = [words[i:i + size] for i in range(len(words) - size + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_roots(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def odd_texts() -> list[str | None]:
    rnd = random.Random(5)
    words = ["Tea", "milk", "ÉCLAIR", "ünder", "x y", "ice", "cup", "bean", "café", "roast", "日本", "😀"]
    base = [rnd.choice(words) for _ in range(400)]
    texts = [None, "", " \t\n\x0b\x0c\r ", "one", "One  two", "a b c", "A b\nC", "a b c", " ".join(base), " ".join(base)]
    for _ in range(12):
        near = list(base)
        near[rnd.randrange(400)] = "changed"
        texts.append("\n".join(near))
    texts += [" ".join(rnd.choice(words) for _ in range(rnd.randint(1, 900))) for _ in range(25)]
    return texts


def test_groups_match_brute_force(spark):
    texts = odd_texts()
    rows = [(i + 100, t, "extra") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    prints = {i: brute_fingerprint(t) for i, t, _ in rows}
    roots = brute_roots(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(df).collect()}
    assert got == {i: (f"{prints[i]:016x}", roots[i]) for i in prints}
    assert len(set(roots.values())) < len(roots)
    kept = without_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(roots.values()))


def test_links_join_all_fingerprints_within_three_bits(spark):
    rnd = random.Random(1)
    values = {0, 2**64 - 1}
    for _ in range(30):
        seed = rnd.getrandbits(64)
        for _ in range(12):
            values.add(seed)
            for _ in range(rnd.randint(1, 4)):
                seed ^= 1 << rnd.randrange(64)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    close = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3
    want = brute_roots(signed, close)
    for segments in (2, 4):
        links = fingerprint_links(df, 3, segments)
        assert all(close(r.one, r.other) for r in links.collect())
        found = {r.node: r.root for r in connected_components(links).collect()}
        assert {v: found.get(v, v) for v in signed} == want


def test_rows_without_ids_repeats_and_empty_tables(spark):
    schema = "doc_id bigint, text string"
    rows = [(None, "same words in here"), (None, "same words in here"), (7, "other text altogether now"), (7, "other text altogether now")]
    df = spark.createDataFrame(rows, schema)
    got = near_duplicate_groups(df).collect()
    assert sorted(str(r.component_id) for r in got) == ["7", "7", "None", "None"]
    assert sorted(str(r.doc_id) for r in without_near_duplicates(df).collect()) == ["7", "None", "None"]
    empty = spark.createDataFrame([], schema)
    assert near_duplicate_groups(empty).count() == 0 and without_near_duplicates(empty).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(200, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{100 + i: 100 for i in range(40)}}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint").select("a", F.col("b"))).count() == 0
