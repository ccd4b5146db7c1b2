"""Contained items against brute force over word shingles."""

from __future__ import annotations

import random
import re
import weakref

from tillflow.llm import contamination
from tillflow.llm.contamination import leaked_items, without_leaks


def words_of(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = words_of(text)
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def test_leaks_match_brute_force(spark):
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(3000)] + ["é", "日本", "Zoo"]
    text = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([3, 5, 6, 9, 12, 17, 30, 31, 33, 60, 64, 70, 200, 900])]
    items += [(50, None), (51, ""), (2, items[2][1]), (60, items[6][1]), (61, " ".join(items[9][1].split()[:40]))]
    docs = [None, "", "short", text(4000)]
    for _, passage in items[:14]:
        part = passage.split()
        for changed in (0, 1, max(1, len(part) // 40), len(part) // 12):
            near = list(part)
            for _ in range(changed):
                near[rnd.randrange(len(near))] = "other"
            docs.append(f"{text(rnd.choice([0, 3, 500, 5000]))}\n{', '.join(near).upper()}! {text(rnd.choice([0, 40, 900]))}")
    rows = [(i, t, 1) for i, t in enumerate(docs)] + [(4, docs[4], 2)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    want = []
    for i, t, _ in rows:
        for item, passage in set(items):
            size = min(5, max(1, len(words_of(passage))))
            wanted, own = shingles(passage, size), shingles(t, size)
            if wanted and len(wanted & own) / len(wanted) >= 0.8:
                want.append((i, item, round(len(wanted & own) / len(wanted), 9)))
    got = [(r.doc_id, r.item_id, round(r.containment, 9)) for r in leaked_items(df, bench).collect()]
    assert sorted(got) == sorted(want) and len(want) > 30 and any(item == 0 for _, item, _ in want)
    clean = without_leaks(df, bench)
    assert clean.columns == df.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(r[0] for r in rows if r[0] not in {w[0] for w in want})


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id bigint, text string")
    assert leaked_items(docs, items.limit(0)).columns == ["doc_id", "item_id", "containment"]
    assert leaked_items(docs, items.limit(0)).count() == 0 and leaked_items(docs.limit(0), items).count() == 0
    assert without_leaks(docs, items.limit(0)).count() == 1 and without_leaks(docs, items).count() == 0


def test_one_block_of_items_is_held_at_a_time(spark, monkeypatch):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(12))) for i in range(20)]
    docs = [(i, f"tea {items[i][1]} cup" if i % 2 else "tea and a cup of milk") for i in range(20)]
    items = spark.createDataFrame(items, "item_id int, text string")
    docs = spark.createDataFrame(docs, "doc_id int, text string")
    held, alive, build = [], [], contamination.ItemIndex.build

    def watched(*args):
        alive.append(sum(ref() is not None for ref in held))
        index = build(*args)
        held.append(weakref.ref(index))
        return index

    monkeypatch.setattr(contamination, "BLOCK_BYTES", 400)
    monkeypatch.setattr(contamination.ItemIndex, "build", staticmethod(watched))
    assert {(r.doc_id, r.item_id) for r in leaked_items(docs, items).collect()} == {(i, i) for i in range(1, 20, 2)}
    assert {r.doc_id for r in without_leaks(docs, items).collect()} == set(range(0, 20, 2))
    assert len(alive) > 4 and not any(alive)
