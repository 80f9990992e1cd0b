"""Byte-level BPE: texts to token ids with the characters they stand for, and ids back to bytes.

The vocabulary writes every byte as one printable character.  A token's name
therefore tells its bytes, which gives both the place of a token in its text
and the way back.  A character of several bytes may be split between tokens;
each of them then names that character, and only their bytes together make it
whole again.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from segmint.llm.tokens import pieces

# Vocabulary of the registered job, in the folder of tokenizer files.
VOCABULARY = "byte_bpe_50k.json"
# Byte-level vocabularies are made for words split like this; no token crosses from one match into the next.
SPACE = r"\p{White_Space}"
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|{SPACE}+(?![^{SPACE}])|{SPACE}+"
)
# A worker keeps the ids of about so many words, then starts anew.
KNOWN_WORDS = 200_000
WORDS_AT_ONCE = 10_000


def byte_characters() -> dict[str, int]:
    """The byte that each character of a token's name stands for.

    Printable Latin-1 characters but the space stand for themselves, the
    other bytes in their order for the characters from U+0100 on.
    """
    plain = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def token_bytes(definition: str) -> dict[int, bytes]:
    """The bytes of every token id of a tokenizer file's content, special tokens left out."""
    byte_of = byte_characters()
    content = json.loads(definition)
    special = {token["id"] for token in content.get("added_tokens", [])}
    return {
        number: bytes(byte_of[c] for c in name)
        for name, number in content["model"]["vocab"].items() if number not in special
    }


class ByteEncoder:
    """A tokenizer file's content, ready to encode.

    Most words occur again and again, so texts are split here, and the
    tokenizer sees a word only when it isn't among those kept.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        # A special token's name inside a text is ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, list[int]] = {}
        bytes_of = token_bytes(definition)
        self.sizes = np.zeros(max(bytes_of, default=0) + 1, dtype=np.int64)
        self.sizes[list(bytes_of)] = [len(b) for b in bytes_of.values()]

    def ids(self, texts: list[str]) -> list[list[int]]:
        """The token ids of each text."""
        words = [SPLIT.findall(text) for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list(set().union(*words) - self.known.keys())
        for some in range(0, len(new), WORDS_AT_ONCE):
            part = new[some:some + WORDS_AT_ONCE]
            self.known.update(zip(part, (e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False))))
        return [list(chain.from_iterable(map(self.known.__getitem__, found))) for found in words]

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """``ids``, ``starts`` and ``ends`` of the texts in their order, some texts at a time; NULL texts are empty."""
        for _, data, offsets in pieces(texts):
            raw = data.tobytes()
            found = self.ids([raw[s:e].decode() for s, e in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
            count = np.array([len(f) for f in found], dtype=np.int64)
            ids = np.fromiter(chain.from_iterable(found), np.int32, count.sum())
            # The tokens' bytes lie end to end, as the texts do.
            end = np.cumsum(self.sizes[ids])
            character = np.cumsum((data & 0xC0) != 0x80)
            before = np.repeat(np.append(0, character)[offsets[:-1]], count)
            starts = (character[end - self.sizes[ids]] - 1 - before).astype(np.int32)
            ends = (character[end - 1] - before).astype(np.int32)
            borders = pa.array(np.append(0, np.cumsum(count)), pa.int32())
            lists = [pa.ListArray.from_arrays(borders, column) for column in (ids, starts, ends)]
            yield pa.StructArray.from_arrays(lists, ["ids", "starts", "ends"])


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> ByteEncoder:
    """The encoder of a tokenizer file's content, kept for the worker's next task."""
    # Spark gives a task one core; threads of the tokenizer would only compete with other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteEncoder(definition)


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with ``tokens``: the ids of each text, and the first and the end character of each id.

    ``definition`` is the content of a tokenizer file.  Positions count code
    points from 0, ends are exclusive.  Special tokens are neither added nor
    recognised.  NULL and empty texts have no tokens, equal texts equal ones;
    an input column named ``tokens`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("ids array<int>, starts array<int>, ends array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from encoder_of(shared.value).encode(texts)

    return docs.withColumn("tokens", encoded("text"))


def decode(rows: DataFrame, ids: str, definition: str) -> DataFrame:
    """``rows`` with ``data``, the bytes that the column ``ids`` stands for, and ``decoded``, these as text.

    Bytes of a character whose other bytes are missing, because the ids were
    cut there, become U+FFFD in ``decoded``.  NULL lists and ids outside the
    vocabulary stand for no bytes.  Input columns named like the two are replaced.
    """
    shared = rows.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        bytes_of = token_bytes(shared.value)
        flat = pc.fill_null(lists.flatten(), -1).to_numpy()
        ends = np.cumsum(pc.fill_null(lists.value_lengths(), 0).to_numpy()).tolist()
        parts = (flat[s:e].tolist() for s, e in zip([0, *ends], ends))
        return pa.array([b"".join(bytes_of.get(i, b"") for i in part) for part in parts], pa.binary())

    return rows.withColumn("data", decoded(ids)).withColumn("decoded", F.make_valid_utf8(F.col("data").cast("string")))


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, told by a digest, and a digest of what they decode to.

    ``tokenizers`` is the folder of tokenizer files, by default the one that TOKENIZER_DIR names.
    Ids enter their digest as little-endian unsigned 32-bit integers.
    """

    @F.arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(ids.values.to_numpy().astype("<u4").tobytes()).hexdigest() for ids in lists])

    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        definition = file.read()
    docs = encode(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), definition)
    ids = docs.select("doc_id", F.col("tokens.ids").alias("ids"))
    return decode(ids, "ids", definition).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), digest("ids").alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )
