"""Licence notices against brute force over word shingles."""

from __future__ import annotations

import random
import re

from tillflow.llm.licenses import NOTICES, license_notices, notices


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_notices_match_brute_force(spark):
    rnd = random.Random(7)
    words = ["tea", "Milk", "under", "the", "license", "é", "日本", "cup-of", "version", "free"]
    text = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    docs = [None, "", "under the license", text(3000)]
    for _, notice in NOTICES:
        part = notice.split()
        for changed in (0, 1, 3):
            near = list(part)
            for _ in range(changed):
                near[rnd.randrange(len(near))] = "other"
            docs.append(f"{text(rnd.choice([0, 2, 90, 2000]))}\n* {'  '.join(near).upper()}.\n{text(rnd.choice([0, 5, 300]))}")
    rows = [(i, t, 0) for i, t in enumerate(docs)] + [(5, docs[5], 1)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, license int")
    want = {}
    for i, t, _ in rows:
        found = [(name, shingles(notice) & shingles(t), len(shingles(notice))) for name, notice in NOTICES]
        found = [(name, own, len(own) / size) for name, own, size in found if len(own) / size >= 0.8]
        best = {a for a, own, share in found
                if not any(a != b and own <= other and (len(other) > len(own) or more > share) for b, other, more in found)}
        for name, _, share in found:
            if name in best:
                want[i, name] = max(round(share, 9), want.get((i, name), 0))
    got = {(r.doc_id, r.license): round(r.containment, 9) for r in license_notices(df, notices(spark)).collect()}
    assert got == want and len(want) > 15


def test_versions_and_relatives_are_told_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
           "by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    texts = {
        "GPL-2.0": gnu.format("General Public License", "2"),
        "GPL-3.0": gnu.format("General Public License", "3"),
        "AGPL-3.0": gnu.format("Affero General Public License", "3"),
        "LGPL-3.0": gnu.format("Lesser General Public License", "3"),
        "LGPL-2.1": gnu.format("Lesser General Public License", "2.1"),
        **{name: notice for name, notice in NOTICES if name in ("BSD-2-Clause", "ISC", "CC-BY-SA-4.0")},
        "BSD-3-Clause": max((notice for name, notice in NOTICES if name == "BSD-3-Clause"), key=len),
    }
    rows = [(name, f"Tea and cups.\n{text}\nMore tea.") for name, text in texts.items()]
    rows.append(("both", f"{texts['GPL-2.0']} Parts of it are older. {texts['GPL-3.0']}"))
    got = license_notices(spark.createDataFrame(rows, "doc_id string, text string"), notices(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == sorted([*((n, n) for n in texts), ("both", "GPL-2.0"), ("both", "GPL-3.0")])


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, "Released under the MIT License.")], "doc_id bigint, text string")
    assert [tuple(r) for r in license_notices(df, notices(spark)).collect()] == [(1, "MIT", 1.0)]
    assert license_notices(df, notices(spark).limit(0)).count() == 0
    assert license_notices(df.limit(0), notices(spark)).count() == 0
