"""Token ids against a second library over the same vocabulary, and the way back."""

import base64
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from segmint.llm import bpe

FOLDER = os.environ["TOKENIZER_DIR"]
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RNG = random.Random(3)
ODD = [None, "", " ", "<|endoftext|>", "日本語 \U0001f600é", "a" * 20_000, "\x00\u0085  x", "don't  stop\n\n", "don't  stop\n\n"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(FOLDER, bpe.VOCABULARY), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def other():
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_places_and_round_trip(spark, definition, other):
    texts = ODD + ["".join(RNG.choices("ab  \n'sé½漢\U0001f600-0", k=RNG.randint(0, 60))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, tokens string, data string")
    found = bpe.decode(bpe.encode(docs, definition).withColumn("ids", F.col("tokens.ids")), "ids", definition).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.ids == other.encode_ordinary(text)
        assert bytes(row.data) == text.encode() and row.decoded == text
        pieces = [other.decode_single_token_bytes(i) for i in row.ids]
        for piece, start, end in zip(pieces, row.tokens.starts, row.tokens.ends, strict=True):
            assert piece in text[start:end].encode() and end - start <= len(piece)


def test_texts_are_split_alike_at_every_character(definition, other):
    # All characters of the basic plane, 64 to a text.
    characters = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a {c}b1{c}{c}  x" for c in characters[i:i + 64]) for i in range(0, len(characters), 64)]
    assert bpe.ByteEncoder(definition).ids(texts) == other.encode_ordinary_batch(texts)


def test_ids_cut_inside_a_character(spark, definition, other):
    ids = other.encode_ordinary("漢")
    assert len(ids) > 1
    rows = spark.createDataFrame([(ids[:1],), ([*ids, None, 50_256, -5],), (None,), ([],)], "ids array<int>")
    assert [r.decoded for r in bpe.decode(rows, "ids", definition).collect()] == ["�", "漢", "", ""]


def test_empty_table(spark, definition):
    assert bpe.encode(spark.createDataFrame([], "text string"), definition).count() == 0
