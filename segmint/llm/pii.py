"""Personal data in text: patterns propose spans, checksums confirm them, context words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
# Kinds whose pattern and checks are proof enough; the others need the score.
CERTAIN = 4

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
# Only the start of a run of digits can begin a match, so long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])")

# Score before the context is read, and the words within CONTEXT characters that raise it.
BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.4}
CONTEXT_WORDS = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "server", "host"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "local_phone": ("phone", "call", "tel", "mobile", "fax"),
}
CONTEXT = 40
CONTEXT_GAIN = 0.2
# Least score of a span whose kind is not certain.
LEAST_SCORE = 0.6


def luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(iban: str) -> bool:
    """The check digits of bank account numbers."""
    code = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their "@": the local part cannot hold one."""
    end, at = 0, text.find("@")
    while at >= 0:
        # The run of local-part characters before the "@" is read in growing steps.
        step = 64
        while (local := LOCAL_PART.search(text, max(end, at - step), at)) and local.start() == at - step > end:
            step *= 4
        if local and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield local.start(), end
        at = text.find("@", max(at + 1, end))


def proposals(text: str) -> Iterator[tuple[int, int, int]]:
    """Confirmed spans as ``(kind number, start, end)``, end exclusive, in order of kind and start."""
    yield from ((0, s, e) for s, e in emails(text))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield 1, m.start(), m.end()
    for m in CARD.finditer(text):
        if 16 <= m.end() - m.start() and 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d):
            yield 2, m.start(), m.end()
    for m in PHONE.finditer(text):
        if 8 <= len(digits_of(m[0])) <= 15:
            yield 3, m.start(), m.end()
    for m in IBAN.finditer(text):
        if mod97(m[0]):
            yield 4, m.start(), m.end()
    for m in LOCAL_PHONE.finditer(text):
        yield 5, m.start(), m.end()


def score(text: str, kind: int, start: int, end: int) -> float:
    """Belief in a span: its kind's base, more if a fitting word stands near."""
    near = f"{text[max(0, start - CONTEXT):start]} {text[end:end + CONTEXT]}".lower()
    words = re.findall(r"[^\W\d_]+", near)
    gain = any(w in CONTEXT_WORDS[KINDS[kind]] for w in words)
    return min(1.0, BASE_SCORE[KINDS[kind]] + CONTEXT_GAIN * gain)


def spans_of(text: str | None) -> list[tuple[int, int, int, float]]:
    """Accepted spans with their scores; spans of certain kinds stay whatever their score."""
    scored = [(k, s, e, score(text, k, s, e)) for k, s, e in proposals(text or "")]
    return [x for x in scored if x[0] < CERTAIN or x[3] >= LEAST_SCORE]


def find_pii(docs: DataFrame) -> DataFrame:
    """``docs`` with ``pii``: an array of ``(kind, start, end, score)``, ordered by kind and start.

    Positions count code points, end exclusive.  NULL and empty texts have
    no spans.  An input column named ``pii`` is replaced.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,score:double>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([
            [{"kind": KINDS[k], "start": s, "end": e, "score": p} for k, s, e, p in spans_of(t)] for t in texts
        ], dtype=object)

    return docs.withColumn("pii", spans("text"))


def pii_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much personal data of each kind it holds, where, and a digest of the places."""
    found = find_pii(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

    def listed(*kinds: str) -> Column:
        """The spans of these kinds as text."""
        of_kind = F.filter("pii", lambda s: s["kind"].isin(*kinds))
        return F.transform(of_kind, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    counts = [F.size(listed(k)).cast("long").alias(f"n_{k}") for k in KINDS[:CERTAIN]]
    return found.select(
        "doc_id", *counts, F.sha2(F.array_join(listed(*KINDS[:CERTAIN]), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(listed(*KINDS), ",").alias("spans"),
    )
