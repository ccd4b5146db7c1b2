"""Targets against a plain loop, and what the mix takes against the targets."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from tillflow.llm.mixing import mixed


def plain_targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = {}, share * sum(sizes.values()), set(names)
    while free:
        per = left / sum(weight[s] for s in free)
        over = {s for s in free if per * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: per * weight[s] for s in free}
        target |= {s: float(most * sizes[s]) for s in over}
        left, free = left - sum(most * sizes[s] for s in over), free - over
    return target


def rows_of(words: dict) -> list[tuple]:
    rows, i = [], 0
    for source, sizes in words.items():
        for n in sizes:
            rows.append((i, " \t".join(["w"] * n) if n is not None else None, source, "clash"))
            i += 1
    return rows


SCHEMA = "doc_id bigint, text string, source string, name string"


@pytest.mark.parametrize("words", [
    {"b": [5] * 300, "a": [40] * 10, None: [7, 0, None, 900], "é": [1], "B": [3000]},
    {"a": [10, 20]}, {"a": [0, None]}, {}])
def test_mix_meets_its_targets(spark, words):
    documents = spark.createDataFrame(rows_of(words), SCHEMA)
    mix, report = mixed(documents, (3, 1, 2))
    found, pieces = report.collect(), mix.collect()
    assert sorted(r.doc_id for r in found) == list(range(sum(map(len, words.values()))))
    source = {i: s for i, _, s, _ in rows_of(words)}
    text = {i: t for i, t, _, _ in rows_of(words)}
    sizes = {s: sum(n or 0 for n in ns) for s, ns in words.items()}
    targets, taken = plain_targets(sizes), defaultdict(int)
    for r in found:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text[r.doc_id] or ""))
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(targets[source[r.doc_id]])
        assert 0 <= r.taken <= 2 * r["size"]
        taken[source[r.doc_id]] += r.taken
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 4
    # The pieces add up to what was taken, and each slot has words of one source.
    assert sum(p.words for p in pieces) == sum(taken.values())
    assert all(0 <= p["first"] and p["first"] + p.words <= len((text[p.doc_id] or "").split()) for p in pieces)


def test_every_stretch_of_the_mix_has_the_weights(spark):
    documents = spark.createDataFrame(rows_of({"a": [50] * 200, "b": [50] * 200, "c": [50] * 200}), SCHEMA)
    mix, _ = mixed(documents, (3, 1, 2))
    order = [p.doc_id // 200 for p in mix.orderBy("slot").collect()]
    for at in range(0, len(order) - 600, 600):
        part = order[at:at + 600]
        # 45,000 words: a's limit is 20,000, which leaves 25,000 for b and c.
        assert abs(part.count(0) / 600 - 20 / 45) < 0.02 and abs(part.count(1) / 600 - 25 / 3 / 45) < 0.02


def test_reruns_agree(spark):
    documents = spark.createDataFrame(rows_of({"a": [9, 8, 7] * 30, "b": [100] * 3}), SCHEMA)
    first, again = (sorted((r.doc_id, r.taken) for r in mixed(d, (3, 1, 2))[1].collect()) for d in (documents, documents.repartition(3, "text")))
    assert first == again
