"""Word statistics against plain Python, and the perplexity bands on made-up
texts of known kinds."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np

from tillflow.llm.quality_rules import COUNTS, PerplexityModel, _read_texts, judged, passing


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_statistics_match_plain_python(spark):
    rnd = random.Random(8)
    pieces = ["a", "b", "é", "日本", "#", "|x", "\n", "\n\n", "\r\n", "\t", "  ", "a b c d e", "😀 <>", "\x0b", "\x1c", "\xa0"]
    texts = [None, "", "\n", "\n\n a\n a\n", "x\nx", " a b c d e a b c d e", "a\n" * 50]
    texts += [" ".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 60))) for _ in range(200)]
    rows = [(i, t, rnd.choice(["en", "de", None])) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in judged(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    for i, text, _ in rows:
        want = plain_counts(text)
        assert tuple(got[i][c] for c in COUNTS) == want, repr(text)
        failed = want[0] < 10 or 100 * want[4] > 20 * want[0]
        assert got[i].base_failed == failed and not (failed and got[i].kept)


def test_bands_reject_noise_and_keep_ordinary_text(spark):
    rnd = random.Random(2)
    words = {"en": "the of and tea shop morning order with milk sugar cup water green bean roast".split(),
             "de": "der die und kaffee laden morgen mit milch zucker tasse wasser bohne schön".split()}
    prose = lambda lang, n: " ".join(rnd.choice(words[lang]) for _ in range(n))
    rows = [(i, prose(lang, rnd.randint(40, 300)), lang) for i, lang in enumerate(["en", "de"] * 150)]
    noise = ["".join(rnd.choice("qxzjkvwpy0123456789|#!;") for _ in range(9)) for _ in range(60)]
    flat = [("m" * k) for k in range(1, 80)]
    quoting = f"{prose('en', 60)} {prose('de', 40)}"
    signs = " ".join(w + rnd.choice(["###", "&&&", " |"]) for w in prose("en", 90).split())
    rows += [(500, quoting, "en"), (1003, signs, "en")]
    rows += [(1000, " ".join(noise), "en"), (1001, " ".join(flat), "de"), (1002, prose("en", 20), None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = {r.doc_id for r in judged(df).collect() if r.kept}
    assert {*range(300), 500} <= kept and not {1000, 1001, 1003} & kept
    assert {r.doc_id for r in passing(df).collect()} == kept and passing(df).columns == df.columns
    assert judged(df.limit(0)).count() == 0


def test_texts_with_signs_count_like_all_others(spark):
    rnd = random.Random(5)
    words = ["".join(rnd.choice("aeiou") + rnd.choice("lmnrst") for _ in range(rnd.randint(1, 4))) for _ in range(400)]
    prose = lambda i: (" | " if i % 5 == 0 else " ").join(rnd.choice(words) for _ in range(rnd.randint(60, 200)))
    rows = [(i, prose(i), "en") for i in range(200)]
    got = judged(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()
    assert len(got) == 200 and all(r.kept for r in got)


def test_every_language_has_its_own_band(spark):
    # Made-up languages, each with a few letters of its own, and a small one.
    rnd = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = []
    for k in range(40):
        own = rnd.sample(letters, 4 if k < 39 else 20)
        for _ in range(12 if k < 39 else 3):
            rows.append((len(rows), " ".join("".join(rnd.choice(own) for _ in range(5)) for _ in range(400)), f"l{k:02}"))
    got = judged(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()
    lang = {i: name for i, _, name in rows}
    assert len({(lang[r.doc_id], r.low) for r in got}) == len({r.low for r in got}) == 40
    assert all(r.kept for r in got if not r.base_failed) and not any(r.base_failed for r in got if lang[r.doc_id] == "l39")


def test_model_gives_a_distribution_after_every_context():
    rnd = np.random.default_rng(1)
    # How often each of 80 words stands after each other one; the last three stand nowhere.
    table = rnd.integers(1, 9, (80, 80)) * (rnd.random((80, 80)) < 0.3)
    table[:, 77:] = table[77:] = 0
    different = (table > 0).sum(axis=0)
    frequencies = lambda counts: np.bincount(np.minimum(counts, 5), minlength=6)
    model = PerplexityModel(frequencies(table.ravel()), frequencies(different[:77]))
    # Words that were never seen are no part of the vocabulary.
    alone = model.alone(different)[:77]
    assert abs(alone.sum() - 1) < 1e-3
    for context in range(80):
        counts = table[context, :77]
        total = model.after(counts, counts.sum(), model.taken(counts).sum(), alone).sum()
        assert abs(total - 1) < 1e-3


def test_word_order_counts(spark):
    # Made-up text in which six words may follow each word, and the same words shuffled.
    rnd = random.Random(4)
    words = ["".join(rnd.choice("lmnrst") + rnd.choice("aeiou") for _ in range(3)) for _ in range(120)]
    follow = {w: rnd.sample(words, 6) for w in words}

    def prose():
        text = [rnd.choice(words)]
        while len(text) < 150:
            text.append(rnd.choice(follow[text[-1]]))
        return text
    rows = [(i, " ".join(prose()), "en") for i in range(200)]
    rows += [(1000 + i, " ".join(rnd.sample(text, len(text))), "en") for i, text in enumerate(prose() for _ in range(5))]
    # Copies are not monotonous: they have as many different words as other text.
    rows += [(2000 + i, rows[0][1], "en") for i in range(3)]
    got = judged(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()
    assert not any(r.base_failed for r in got)
    assert {r.doc_id for r in got if not r.kept} == set(range(1000, 1005))


def test_other_texts_decide_what_is_usual(spark):
    # The model's probabilities by plain counting, each text's own pairs taken off.
    rnd = random.Random(6)
    texts = [" ".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(10, 40))) for _ in range(30)] + ["x y z " * 4]
    pairs = [Counter(zip(["", *t.split()], t.split())) for t in texts]
    every = sum(pairs, Counter())
    before = Counter(w for _, w in every)
    frequencies = lambda counts: np.bincount([min(c, 5) for c in counts], minlength=6)
    model = PerplexityModel(frequencies(every.values()), frequencies(before.values()))
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    for r in judged(df.repartition(3)).collect():
        others = every - pairs[r.doc_id]
        bits = 0.0
        for (v, w), times in pairs[r.doc_id].items():
            after = np.array([c for (a, _), c in others.items() if a == v], np.int64)
            alone = model.alone(np.array([sum(b == w for _, b in others)]))
            bits -= times * np.log2(model.after(np.array([others[v, w]]), after.sum(), model.taken(after).sum(), alone)[0])
        assert abs(r.bits - bits / r.n_words) < 1e-4


def test_texts_are_read_for_their_size_and_once_more(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row
    rows = [(i, f"some words of text {i} that stand in one line, and {i % 7} more", "en") for i in range(40)]
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3).map(counted), "doc_id bigint, text string, lang string")
    assert judged(df).count() == 40
    assert read.value == 80


def test_small_chunks_give_the_same_results(spark):
    rnd = random.Random(9)
    rows = [(i, " ".join(rnd.choice("abcdefghijkl") * rnd.randint(1, 3) for _ in range(20_000)), "en") for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(2)
    # Means are summed up in another order, which shows in the last digits.
    rounded = lambda row: tuple(round(x, 8) if isinstance(x, float) else x for x in row)
    whole, parts = (sorted(map(rounded, judged(df, **limits).collect())) for limits in ({}, {"chunk_bytes": 1 << 18}))
    assert len(whole) == 30 and whole == parts


def test_texts_are_not_held_once_they_are_read():
    # Long words, so that texts take far more memory than the numbers of their words.
    rows = lambda count: ((i, "en", f"{i} " + f"{i:09}" * 30_000) for i in range(count))
    ask = lambda count: sum(1 for _ in _read_texts(4, 64 << 20, 1, 0, rows(count)))
    ask(1)  # Tables that stay are built once.
    tracemalloc.start()
    try:
        assert ask(150) > 1
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()
