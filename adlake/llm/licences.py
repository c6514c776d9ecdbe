"""Licences of files: from their own headers, or inherited from a directory above.

A file's own licence is looked for in three ways, the surest first:

- an SPDX tag is read as it stands, expressions such as `MIT OR Apache-2.0` included;
- passages that open like a short licence are compared with its whole text;
- lines that mention licensing, alone and joined with the lines around them, are
  compared with the notices, titles and headers of known licences.

Both comparisons take the cosine of sparse TF-IDF vectors, and the best match
above a threshold counts. Licence files often go on with the licences of bundled
parts, so the first licence text counts, and a notice or title above it more. A notice only matches a passage that states the same
version and holds the same telling words, such as "Lesser" or "NC", so near
relatives stay apart. What a text says it is *not* released under is left out.

A file without a licence of its own takes that of the nearest directory above it
that holds a licence file (LICENSE, COPYING and the like).
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.frames import durable, map_batches
from adlake.llm.licence_texts import NOTICES, TELLING, TEXTS, WORD_FORMS

# Least cosine with a notice, and with a whole licence text.
LEAST_COSINE, LEAST_TEXT_COSINE = 0.6, 0.9

_CUE = re.compile(
    r"licen[sc]e|permission (?:is|to use)|redistribution and use|public domain|creative commons|\bcc[ -]by|provided 'as-is'", re.IGNORECASE
)
_TERM = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")
_HYPHEN = re.compile(r"(?<=non)-(?=commercial)|(?<=no)-(?=deriv)|(?<=share)-(?=alike)")
# "not released under ...", up to the end of the sentence.
_DENIED = re.compile(r"(?:\b(?:not|never|no longer)|n['\u2019]t)\W+(?:\w+\W+){0,3}under\b(?:[^.;]|\.(?=\S))*", re.IGNORECASE)
_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
_TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)")
_ANY_VERSION = re.compile(r"-only\b|-or-later\b|\+")
# Lines that are joined at most, and words by which a licence text's start is found.
_BLOCK, _OPENING = 4, 8
LICENCE_FILE = r"(?i)^(un)?(licen[sc]e|copying|copyright)([._-].*)?$"


def _terms(text: str) -> list[str]:
    """Words and numbers of a text; 2.0 is the same as 2, and identifiers fall into their parts."""
    terms = (term.removesuffix(".0") for term in _TERM.findall(_HYPHEN.sub("", text.lower())))
    return [word for term in terms for word in WORD_FORMS.get(term, term).split()]


def _passages(text: str) -> set[str]:
    """Lines that mention licensing, alone and joined with lines around them."""
    lines = [line for line in text.split("\n") if line.strip()]
    starts = {start for i, line in enumerate(lines) if _CUE.search(line) for start in (i - 1, i) if start >= 0}
    joined = {" ".join(lines[start : start + size]) for start in starts for size in range(1, _BLOCK + 1)}
    return {passage for passage in joined if _CUE.search(passage)}


def tagged(text: str) -> str | None:
    """The licence that SPDX tags of `text` state; several different tags all apply.

    Identifiers name the licence as notices do, without "-only" and "-or-later".
    """
    found = [_ANY_VERSION.sub("", tag).rstrip(".:-") for tag in _TAG.findall(text)]
    known = [tag for tag in dict.fromkeys(found) if tag not in ("NONE", "NOASSERTION")]
    if len(known) > 1:
        known = [f"({tag})" if " OR " in tag and tag[0] != "(" else tag for tag in known]
    return " AND ".join(known) or None


class Notices:
    """TF-IDF vectors of licence notices and texts; a term's weight falls with the ones that hold it."""

    def __init__(self, notices: dict[str, tuple[str, ...]], texts: dict[str, str] = TEXTS):
        short = [(licence, Counter(_terms(notice))) for licence, lines in notices.items() for notice in lines]
        whole = [(licence, _terms(text)) for licence, text in texts.items()]
        spread = Counter(term for terms in [*(terms for _, terms in short), *(set(terms) for _, terms in whole)] for term in set(terms))
        total = len(short) + len(whole)
        self._weight = {term: 1 + math.log((1 + total) / (1 + n)) for term, n in spread.items()}
        self._unknown = 1 + math.log(1 + total)
        self._notices = [(licence, self._unit(terms), self._marks(terms)) for licence, terms in short]
        self._texts = [(licence, terms[:_OPENING], len(terms), self._unit(Counter(terms))) for licence, terms in whole]
        openings = {"[^a-z0-9]+".join(opening) for _, opening, _, _ in self._texts}
        self._openings = re.compile("|".join(sorted(openings)), re.IGNORECASE)
        self._longest = max((len(text) for text in texts.values()), default=0)

    def _unit(self, terms: Counter) -> dict[str, float]:
        vector = {term: n * self._weight.get(term, self._unknown) for term, n in terms.items()}
        length = math.sqrt(sum(weight**2 for weight in vector.values())) or 1.0
        return {term: weight / length for term, weight in vector.items()}

    @staticmethod
    def _marks(terms: Counter) -> tuple[frozenset[str], frozenset[str]]:
        """Telling words and numbers."""
        return TELLING & terms.keys(), frozenset(term for term in terms if term[0].isdigit())

    def best(self, text: str) -> tuple[float, str]:
        """The highest cosine of any notice with `text`, and its licence; ties go to the later name."""
        terms = Counter(_terms(text))
        telling, numbers = self._marks(terms)
        able = [(licence, known) for licence, known, marks in self._notices if marks[0] == telling and marks[1] <= numbers]
        vector = self._unit(terms) if able else {}
        return max(((_cosine(known, vector), licence) for licence, known in able), default=(0.0, ""))

    def whole(self, text: str, least: float = LEAST_TEXT_COSINE) -> tuple[int, float, str]:
        """Where the first whole licence text starts in `text`, its cosine and its licence; the end if there is none."""
        for start in self._openings.finditer(text) if self._texts else ():
            # Comment signs and indents may double a text's length.
            words, opening = _terms(text[start.start() : start.start() + 2 * self._longest]), _terms(start.group())
            able = [(licence, size, known) for licence, first, size, known in self._texts if first == opening]
            cosine, licence = max((_cosine(known, self._unit(Counter(words[:size]))), licence) for licence, size, known in able)
            if cosine >= least:
                return start.start(), cosine, licence
        return len(text), 0.0, ""

    def of_text(self, text: str, least: float) -> tuple[str | None, float | None]:
        """The licence that `text` states, with the cosine of what states it (1 for a tag), or nothing."""
        if not _CUE.search(text):
            return None, None
        if tag := tagged(text):
            return tag, 1.0
        end, *whole = self.whole(text)
        noticed = max(map(self.best, _passages(_DENIED.sub(" ", text[:end]))), default=(0.0, ""))
        cosine, licence = noticed if noticed[0] >= least else whole
        return (licence, cosine) if licence else (None, None)


def _cosine(one: dict[str, float], other: dict[str, float]) -> float:
    return sum(weight * other.get(term, 0.0) for term, weight in one.items())


def licences(files: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, least: float = LEAST_COSINE) -> DataFrame:
    """The licence of every file of `files` (path, text).

    Returns per row: path, licence (SPDX identifier or expression, or null), origin ('own',
    'inherited' or null), cosine (of the notice) and directory (where an
    inherited licence comes from).

    A null or empty text states no licence, and a null path inherits none. If a
    directory has several licence files, the clearest notice counts, then the
    last path. Repeated rows are each returned; an empty table gives an empty
    result; other columns are ignored.
    """

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = Notices(notices)
        found = [known.of_text(text or "", least) for text in batch.column(1).to_pylist()]
        columns = [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]
        return pa.RecordBatch.from_arrays(columns, ["path", "licence", "cosine"])

    stated = map_batches(files.select("path", "text"), each, "path string, licence string, cosine double")
    parts = F.split("path", "/")
    stated = durable(
        stated.withColumn("name", F.element_at(parts, -1)).withColumn(
            "directory", F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
        )
    )
    granted = (
        stated.where(F.col("licence").isNotNull() & F.col("name").rlike(LICENCE_FILE))
        .groupBy(F.col("directory").alias("above"))
        .agg(F.max(F.struct("cosine", "path", "licence")).alias("grant"))
    )
    # Inheritance is settled once per directory, however many files it holds.
    levels = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(levels)), lambda depth: F.array_join(F.slice(levels, 1, depth), "/"))
    directories = stated.where("licence is null and directory is not null").select("directory").distinct()
    inherited = (
        directories.select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(granted, "above")
        .groupBy("directory")
        .agg(F.max(F.struct(F.char_length("above").alias("depth"), "above", "grant")).alias("nearest"))
    )
    own = F.col("licence").isNotNull()
    grant = F.col("nearest.grant")
    return stated.join(inherited, "directory", "left").select(
        "path",
        F.coalesce("licence", grant["licence"]).alias("licence"),
        F.when(own, "own").when(grant.isNotNull(), "inherited").alias("origin"),
        F.coalesce("cosine", grant["cosine"]).alias("cosine"),
        F.when(~own, F.col("nearest.above")).alias("directory"),
    )
