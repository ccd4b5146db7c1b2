"""Alignment against the tokenizers' own encodings of whole texts, with groups
and links found by trying every pair of tokens."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillflow.llm.alignment import aligned, common_ends
from tillflow.llm.merges import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    "The quick brown fox, it's 12345 times as quick.", None, "", " ", "  two  spaces ", "a\n\n b\t c \n", "naïve café — ﬁne 東京 🦊🦊",
    "a mark ▁ that cannot be spelled", "a▁b", "tabs\t\tand\r\nlines", "\x1c \x1c a \xa0 b  c", "x" * 3000, "the the the the",
    "The quick brown fox, it's 12345 times as quick.", "\0 nul", "trailing ", "''s 're'", "don't <|endoftext|> stop <s> </s>",
]


def _content(name: str) -> bytes:
    with open(os.path.join(FOLDER, name), "rb") as file:
        return file.read()


def _expected(texts: list) -> list[tuple]:
    byte_level = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    back = {letter: b for b, letter in byte_letters().items()}
    docs, counts = [], Counter()
    for text in texts:
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        spans = []
        for ids, spell in ((a, lambda i: bytes(back[c] for c in byte_level.id_to_token(i))),
                           (b, lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode())):
            parts, at = [], 0
            for i in ids:
                parts.append((at, at := at + len(spell(i)), i))
            spans.append((b"".join(map(spell, ids)), parts))
        if not text or any(joined != (" " + text).encode() for joined, _ in spans):
            docs.append(([], [], []))
            continue
        one, other = spans[0][1], spans[1][1]
        links = [(x[2], y[2]) for x in one for y in other if x[0] < y[1] and y[0] < x[1]]
        counts.update(links)
        docs.append((one, other, links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    out = []
    for one, other, links in docs:
        ends = sorted({x[1] for x in one} & {y[1] for y in other})
        groups = [(",".join(str(x[2]) for x in one if lo < x[1] <= hi), ",".join(str(y[2]) for y in other if lo < y[1] <= hi)) for lo, hi in zip([0, *ends], ends)]
        shown = ";".join("|".join(g) for g in groups)
        out.append((len(one), len(other), len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
                    sha256(shown.encode()).hexdigest() if shown else "", shown))
    return out


@pytest.mark.parametrize("travelling", [1_000_000, 40, 0])
def test_alignment_equals_trying_all_pairs(spark, travelling):
    df = spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, row string, links bigint").repartition(3)
    got = aligned(df, _content("byte_bpe_50k.tiktoken"), _content("piece_bpe_32k.model"), with_groups=True, travelling=travelling)
    assert [tuple(r)[1:] for r in got.orderBy("doc_id").collect()] == _expected(TEXTS)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert aligned(none, _content("byte_bpe_50k.tiktoken"), _content("piece_bpe_32k.model")).collect() == []


def test_common_ends_on_random_cuts():
    draw = random.Random(3)
    for size in (1, 2, 5, 50, 400):
        for share in (0.1, 0.5, 0.95, 1.0):
            one, other = (sorted({*(i for i in range(1, size) if draw.random() < share), size}) for _ in range(2))
            both = sorted({*one} & {*other})
            assert common_ends(one, other) == ([one.index(x) + 1 for x in both], [other.index(x) + 1 for x in both])
