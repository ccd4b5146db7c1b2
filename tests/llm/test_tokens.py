"""Token counts, ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm import token_codec
from tillflow.llm.merges import merge_table
from tillflow.llm.token_codec import decode, encode, encode_texts, round_trip
from tillflow.llm.token_counts import WordTransducer, count_tokens, token_count


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _content(name: str) -> str:
    with open(_path(name), encoding="utf-8") as file:
        return file.read()


def odd_texts() -> list[str]:
    rnd = random.Random(4)
    alphabet = "aAeEtThsz09 ½²'’.,!-–\n\t\r\x0b\x0c\x1c\x85  ​　éÉßΣςİı日本한😀́ः<|>_"
    texts = ["", " ", "  a", "a  ", "a \n b\n\n c \t", "it's 's  's \n's '''s we're'rex 'r 've'l'll I'M ΟΔΟΣ ΣΑΣ.",
             "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|startoftext|>'s", "<|endoftext|", "x" * 6000, "ab" * 3000 + "'s't"]
    texts += ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 80))) for _ in range(600)]
    texts += [" ".join("".join(rnd.choice("etaoinshrdlu") for _ in range(rnd.randint(1, 14))) for _ in range(300)) for _ in range(5)]
    return texts


def test_counts_and_ids_match_the_library():
    texts = odd_texts()
    by_bytes, by_words = (Tokenizer.from_file(_path(n)) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    want = [len(by_bytes.encode(t, add_special_tokens=False).ids) for t in texts]
    assert count_tokens(texts, _content("byte_bpe_50k.json")).tolist() == want
    want = [by_words.encode(t, add_special_tokens=False).ids for t in texts]
    assert encode_texts(texts, _content("word_bpe_49k.json")) == want


def test_every_character_is_encoded_as_by_the_library():
    texts = [f"a{chr(c)}a" for c in (*range(0xD800), *range(0xE000, 0x110000))]
    library = Tokenizer.from_file(_path("word_bpe_49k.json"))
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [hex(ord(t[1])) for t, own, ids in zip(texts, encode_texts(texts, _content("word_bpe_49k.json")), want) if own != ids] == []


def test_ids_do_not_depend_on_what_is_remembered(monkeypatch):
    texts, file = odd_texts(), _content("word_bpe_49k.json")
    want = encode_texts(texts, file)
    monkeypatch.setattr(token_codec._encoder(file), "remembered", 40)
    monkeypatch.setattr(token_codec, "LONGEST", 7)
    assert [encode_texts([t], file)[0] for t in texts] == want


def test_counts_do_not_depend_on_what_is_remembered(monkeypatch):
    texts, file = odd_texts(), _content("byte_bpe_50k.json")
    want = count_tokens(texts, file).tolist()
    monkeypatch.setattr(WordTransducer, "REMEMBERED", 5)
    monkeypatch.setattr(WordTransducer, "COMPILED", 50)
    assert count_tokens(texts, file).tolist() == want


def test_adjacent_tokens_stand_together_exactly_when_merging_keeps_them():
    table = merge_table(_content("byte_bpe_50k.json"))
    rnd = np.random.default_rng(2)
    left, right = rnd.integers(0, 50256, (2, 3000))

    def symbols(token: int) -> list[int]:
        if table.made[token] < 0:
            return [token]
        return symbols(int(table.left[token])) + symbols(int(table.right[token]))
    want = [table.merged(symbols(a) + symbols(b)) == [a, b] for a, b in zip(left.tolist(), right.tolist())]
    assert table.compatible(left, right).tolist() == want and 0 < sum(want) < 3000


def test_columns_take_nulls_and_empty_tables(spark):
    rows = [(1, None), (2, ""), (3, "Two Words"), (3, "Two Words")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert [r.n for r in df.select(token_count(F.col("text"), _content("byte_bpe_50k.json")).alias("n")).collect()] == [0, 0, 2, 2]
    word_file = _content("word_bpe_49k.json")
    library = Tokenizer.from_file(_path("word_bpe_49k.json"))
    ids = df.select("doc_id", encode(F.col("text"), word_file).alias("ids"))
    assert [r.ids for r in ids.collect()] == [library.encode(t or "", add_special_tokens=False).ids for _, t in rows]
    back = [r.text for r in ids.select(decode(F.col("ids"), word_file).alias("text")).collect()]
    assert back == [library.decode(library.encode(t or "", add_special_tokens=False).ids, skip_special_tokens=False) for _, t in rows]
    digests = df.select(round_trip(F.col("text"), word_file).alias("d")).select("d.*").collect()
    with_ids = df.select(round_trip(F.col("text"), word_file, with_ids=True).alias("d")).select("d.ids").collect()
    assert [r.ids for r in with_ids] == [r.ids for r in ids.collect()]
    for (_, t), text, d in zip(rows, back, digests):
        own = library.encode(t or "", add_special_tokens=False).ids
        assert tuple(d) == (len(own), sha256(" ".join(map(str, own)).encode()).hexdigest(), sha256(text.encode()).hexdigest())
    assert df.limit(0).select(round_trip(F.col("text"), word_file)).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_every_token_is_what_merging_makes_of_it(name):
    assert merge_table(_content(name)).stable.all()
