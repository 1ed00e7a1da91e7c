"""Secrets in texts: known patterns, and random-looking strings told from ordinary ones by character Markov models."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.words import text_chunks
from quarry.session import read_table, ship_package

# Known kinds of secrets, in the order in which spans with the same start are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "random")
LEAST = {"assign": 6, "access": 20, "hex": 24}

STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
LEAST_RATIO = 1.0

_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_HEX_RUNS = bytes(120 if chr(k) in "0123456789abcdef" else 32 for k in range(256))
_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"]] = np.arange(1, 68)
_SIZE = 68


def known_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """Spans of known secrets in order: start, place of the kind in KINDS, end, and the secret itself."""
    raw, found = text.encode("utf-8", "surrogatepass"), []
    lower = raw.lower()
    if any(k in lower for k in _KEYWORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
    if b"AKIA" in raw:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST["access"]]
    if b"x" * LEAST["hex"] in raw.translate(_HEX_RUNS):
        found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text) if len(m[0]) >= LEAST["hex"]]
    return sorted(found)


def _pairs(text: bytes | np.ndarray) -> np.ndarray:
    """Counts of neighbouring symbols; 0 stands for the border of a string."""
    codes = _SYMBOLS[np.frombuffer(text, np.uint8) if isinstance(text, bytes) else text]
    return np.bincount(codes[:-1] * _SIZE + codes[1:], minlength=_SIZE * _SIZE)


def train_markov(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each pair of neighbouring characters, random strings against ordinary text.

    The samples label themselves: known secrets are random strings, every other
    run of the same characters is ordinary. All documents count.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random, every = np.zeros(_SIZE * _SIZE, np.int64), np.zeros(_SIZE * _SIZE, np.int64)
        for batch in batches:
            for _, text, _ in text_chunks(batch.column(0)):
                every += _pairs(text) if len(text) > 1 else 0
            for text in batch.column(0):
                for *_, secret in known_secrets(text.as_py() or ""):
                    random += _pairs(f" {secret} ".encode())
        pairs = np.flatnonzero(every | random)
        yield pa.record_batch([pa.array(pairs, pa.int32()), pa.array(random[pairs]), pa.array(every[pairs])], ["pair", "random", "every"])

    counts = np.ones((2, _SIZE, _SIZE))
    for row in docs.select("text").mapInArrow(count, "pair int, random long, every long").groupBy("pair").sum("random", "every").collect():
        a, b = divmod(row[0], _SIZE)
        counts[:, a, b] += row[1], max(0, row[2] - row[1])
    logs = np.log(counts / counts.sum(axis=2, keepdims=True))
    return logs[0] - logs[1]


def random_strings(text: str, ratios: np.ndarray, least: float = LEAST_RATIO) -> list[tuple[int, int]]:
    """Spans of strings of 16 or more characters that look random by ``least`` nats a character."""
    found = []
    for m in STRING.finditer(text):
        codes = _SYMBOLS[np.frombuffer(m[0].encode(), np.uint8)]
        if ratios[codes[:-1], codes[1:]].mean() >= least:
            found.append(m.span())
    return found


def find_secrets(docs: DataFrame, least: float = LEAST_RATIO) -> DataFrame:
    """Secrets of each row of ``docs`` (doc_id, text): counts by known kind, digest of the known spans, all spans.

    spans lists kind:start:end, in code points, end exclusive, by start and then
    kind, comma-joined; base_sha256 is the hex digest of the same list without
    kind ``random``. Strings that overlap a known secret aren't listed again. A
    null text is an empty one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ratios = spark.sparkContext.broadcast(train_markov(docs))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                known = [x[:3] for x in known_secrets(text)]
                more = [(a, 3, b) for a, b in random_strings(text, ratios.value, least) if all(b <= x[0] or a >= x[2] for x in known)]
                base, spans = (",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in x) for x in (known, sorted(known + more)))
                rows.append((*(sum(x[1] == k for x in known) for k in range(3)), hashlib.sha256(base.encode()).hexdigest(), spans))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.record_batch([batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), *(pa.array(c, pa.string()) for c in columns[3:])],
                                  ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read_table(spark, root, "documents", ["doc_id", "text"]))
