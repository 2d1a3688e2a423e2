import json
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roofatlas.llm import bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(bpe.tokenizer_file())


def ids(packed):
    return np.frombuffer(packed, "<i4").tolist()


@settings(max_examples=300, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(text=st.text(max_size=80))
def test_any_text_is_encoded_as_by_the_library(encoder, library, text):
    assert ids(encoder.encode([text])[0]) == library.encode(text, add_special_tokens=False).ids


def test_words_with_shared_beginnings_and_repeats(encoder, library):
    letters = random.Random(5)
    texts = ["".join(letters.choice("aabcehinrstTHE'1!  ") for _ in range(60)) for _ in range(3000)]
    texts += ["a" * n for n in range(1, 60)] + ["in" * 5000, "<|endoftext|>in<|startoftext|> <|endoftext|>", "they'll", "a\x1cb"]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids(p) for p in encoder.encode(texts)] == expected


def test_a_word_is_encoded_once_whatever_its_capitals_and_signs(monkeypatch):
    encoder, encoded = bpe.Encoder(bpe.tokenizer_file()), []
    encode_words = encoder.merges.encode_words
    monkeypatch.setattr(encoder.merges, "encode_words", lambda words: encoded.extend(words) or encode_words(words))
    for text in ("dinner", "Dinner, DINNER!", "(dinner)", "the dinner's"):
        encoder.encode([text])
    assert encoded.count("dinner") == 1 and len(encoded) == len(set(encoded))


def test_latin_text_among_other_characters(encoder, library):
    signs = [chr(c) for c in range(0x250)] + ["\u0301", "\u0307", "\u2003", "’", "Σ", "中", "\U0001f600"]
    texts = [f"Ab{c}'S{c}9{c}{c} {c}" for c in signs] + [f"I{c}{d}'LL e{d}{c}" for c in signs[32::7] for d in signs[-7:]]
    texts += ["L’École d’ÉTÉ's İstanbul ΟΔΟΣ Cafe\u0301 THEY'RE x²½ 中文'S", "é" * 50_000 + "中" + "É" * 50_000]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids(p) for p in encoder.encode(texts)] == expected


@pytest.mark.parametrize("step", [None, {"type": "Replace", "pattern": {"String": "o"}, "content": "u"}])
def test_a_tokenizer_with_other_steps(tmp_path, step):
    with open(bpe.tokenizer_file(), encoding="utf-8") as f:
        spec = json.load(f)
    spec["normalizer"]["normalizers"][2:] = [step] if step else []
    path = tmp_path / "other.json"
    path.write_text(json.dumps(spec), encoding="utf-8")
    texts = ["The dog's DINNER, l'Été", "a\x1cB"]
    expected = [e.ids for e in Tokenizer.from_file(str(path)).encode_batch(texts, add_special_tokens=False)]
    assert [ids(p) for p in bpe.Encoder(str(path)).encode(texts)] == expected


def test_every_token_is_its_own_encoding(encoder):
    merges = encoder.merges
    whole = {t[: -len(merges.end)]: i for t, i in merges.ids.items() if t.endswith(merges.end) and t != merges.end}
    coded = merges.encode_words(whole)
    assert {w: ids(p) for w, p in coded.items()} == {w: [i] for w, i in whole.items()}


def test_columns_with_nulls_and_clashing_names(documents, library):
    docs = documents((1, None), (2, ""), (3, "The  Dog's\tdinner"), (3, "The  Dog's\tdinner"), (4, "word " * 30_000))
    both = docs.withColumn("ids", bpe.encode(F.col("text"))).withColumn("back", bpe.decode(F.col("ids")))
    once = docs.select("doc_id", bpe.encode_and_decode(F.col("text")).alias("t"))
    rows = both.orderBy("doc_id").collect()
    assert [r.ids for r in rows[:2]] == [[], []] and [r.back for r in rows[:2]] == ["", ""]
    assert rows[2] == rows[3] and rows[2].spans == "kept"
    for row in rows:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected and row.back == library.decode(expected, skip_special_tokens=False)
    assert [(r.ids, r.back) for r in rows] == [(r.t.ids, r.t.decoded) for r in once.orderBy("doc_id").collect()]
    assert both.limit(0).count() == 0
