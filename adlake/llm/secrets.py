"""Secrets in whole texts: known forms, and random-looking strings by entropy.

Known forms are credentials assigned to a telling name, cloud access key ids
and long hexadecimal strings. Beyond those, every long run of key characters is
a candidate. A window slides over it while the counts of its characters are
kept up to date, so the Shannon entropy of each window costs two updates. The
entropy needed depends on the candidate's character class. Strings on the allow
list (well-known digests, alphabets, identifiers such as UUIDs) are no finds;
they are cut out, and what stands before and after them is a candidate itself.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.frames import map_batches, table

# Order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_LEAST_ASSIGNED, _LEAST_ACCESS = 12, 18


@dataclass(frozen=True)
class EntropyRule:
    """Least bits per character of a window, by the class of the candidate's characters."""

    window: int = 20
    digits: float = 2.9
    hexadecimal: float = 3.0
    letters: float = 3.9
    mixed: float = 3.7

    def least(self, text: str) -> float:
        if text.isdigit():
            return self.digits
        if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
            return self.hexadecimal
        return self.mixed if any(c.isdigit() for c in text) else self.letters


# Strings that look random but are public by nature.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUIDs
    r"(?i)(0123456789)?abcdefghijklmnopqrstuvwxyz(0123456789)?|0123456789abcdef",  # alphabets
    r"d41d8cd98f00b204e9800998ecf8427e|da39a3ee5e6b4b0d3255bfef95601890afd80709",  # digests of nothing
    r"e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855",
    r"(?i)example|placeholder|changeme|your[_-]?(api|secret|token)",  # fillers of documentation
)


def random_spans(text: str, rule: EntropyRule) -> list[tuple[int, int]]:
    """Parts of `text` covered by windows of enough entropy, joined where they overlap."""
    size, least = rule.window, rule.least(text)
    counts = Counter(text[:size])
    # The entropy of a window is log2(size) - sum(n * log2(n)) / size over its counts n.
    total = sum(n * math.log2(n) for n in counts.values())
    spans: list[tuple[int, int]] = []
    for start in range(len(text) - size + 1):
        if start:
            for char, change in ((text[start - 1], -1), (text[start + size - 1], 1)):
                for n, sign in ((counts[char], -1), (counts[char] + change, 1)):
                    total += sign * n * math.log2(n) if n > 1 else 0.0
                counts[char] += change
        if math.log2(size) - total / size >= least - 1e-9:
            if spans and spans[-1][1] >= start:
                spans[-1] = (spans[-1][0], start + size)
            else:
                spans.append((start, start + size))
    return spans


def find_secrets(text: str, rule: EntropyRule, allowed: re.Pattern) -> tuple[list[tuple], list[tuple]]:
    """Known-form spans and entropy spans of one text, each (start, kind index, end)."""
    known = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= _LEAST_ASSIGNED]
    known += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= _LEAST_ACCESS]
    known += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found = []
    for m in _CANDIDATE.finditer(text):
        at = m.start()
        for start, end in [*(known.span() for known in allowed.finditer(text, m.start(), m.end())), (m.end(), m.end())]:
            found += [(at + first, 3, at + last) for first, last in random_spans(text[at:start], rule)]
            at = end
    return sorted(known), found


def _joined(spans: list[tuple]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


_SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_entropy long"


def scan(docs: DataFrame, rule: EntropyRule = EntropyRule(), allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Secrets in every text of `docs` (doc_id, text).

    Returns per row: doc_id, the number of spans of each known form (n_assign,
    n_access, n_hex), base_sha256 (digest of the known-form spans), spans (all
    spans as kind:start:end in code points, end exclusive, by start and kind) and
    n_entropy. A null or empty text has no spans. Each row gives one row, repeats
    included; an empty table gives an empty result; other columns are ignored.
    """
    patterns = re.compile("|".join(f"(?:{p.removeprefix('(?i)')})" for p in allowed) or r"(?!)", re.IGNORECASE)

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            known, found = find_secrets(text or "", rule, patterns)
            kinds = Counter(kind for _, kind, _ in known)
            digest = hashlib.sha256(_joined(known).encode()).hexdigest()
            rows.append((doc_id, kinds[0], kinds[1], kinds[2], digest, _joined(sorted(known + found)), len(found)))
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
        names = [part.split()[0] for part in _SCHEMA.split(", ")]
        columns = zip(zip(*rows, strict=True), types, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in columns], names)

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), each, _SCHEMA)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return scan(table(spark, tables_dir, "documents"))
