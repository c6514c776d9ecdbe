"""Token counts of whole texts, without shuffling their words.

A byte-level BPE tokenizer splits a text before every space that starts a word,
so a text's tokens are those of its words, each with the space before it. Words
are looked up in two tiers inside the tasks that read the texts. The first tier
is broadcast: the frequent words, which are those the tokenizer's vocabulary
holds as one token (tens of thousands, whatever the corpus). The second is each
Python worker's own cache, filled as rarer words are met and encoded. It takes
words of up to `CACHED_LENGTH` characters and starts anew once it holds
`CACHE_WORDS` of them, so it stays within some 25 megabytes.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlake.llm.frames import map_batches, table

CACHE_WORDS, CACHED_LENGTH = 150_000, 40
TOKEN_LIMIT = 512
TOKENIZER_FILE = "byte_bpe_50k.json"

# How a byte-level tokenizer cuts a text before merging: contractions, words,
# numbers, other signs, and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A space inside or at the end of longer white space belongs to it, not to a word.
_SPACE_OF_NO_WORD = re.compile(r"\s (?!\S)")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_tokenizer(path: str) -> str:
    """The text of a byte-level BPE tokenizer file; other kinds are refused."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    parts = json.loads(text)
    kind = parts.get("pre_tokenizer") or {}
    if parts["model"]["type"] != "BPE" or kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or parts.get("normalizer"):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return text


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class WordEncoder:
    """Token ids of words and texts under one tokenizer file."""

    def __init__(self, text: str):
        parts = json.loads(text)
        self.special = [token["content"] for token in parts.get("added_tokens", [])]
        letters = _byte_letters()
        self.ranks = {
            bytes(letters[letter] for letter in token): rank
            for token, rank in parts["model"]["vocab"].items()
            if token not in self.special
        }
        self._whole = Tokenizer.from_str(text)
        self.encode = tiktoken.Encoding(
            "words", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={}
        ).encode_ordinary

    def single_token_words(self) -> list[str]:
        """Words that are one token together with the space before them."""
        words = (token[1:] for token in self.ranks if token[:1] == b" " and len(token) > 1)
        return [word.decode() for word in words if _is_text(word) and b" " not in word]

    def whole(self, text: str) -> list[int] | None:
        """Ids of a text that cannot be taken word by word, else None."""
        if any(special in text for special in self.special):
            return self._whole.encode(text, add_special_tokens=False).ids
        return self.encode(text) if _SPACE_OF_NO_WORD.search(text) else None


def _is_text(data: bytes) -> bool:
    try:
        data.decode()
    except UnicodeDecodeError:
        return False
    return True


class WordCache(dict):
    """Maps a word to `value` of its token ids, the space before it included."""

    def __init__(self, known: dict, encode: Callable[[str], list[int]], value: Callable[[list[int]], object]):
        super().__init__(known)
        self._known, self._encode, self._value = known, encode, value
        self._limit = len(known) + CACHE_WORDS

    def __missing__(self, word: str):
        found = self._value(self._encode(" " + word))
        if len(word) <= CACHED_LENGTH:
            if len(self) >= self._limit:
                self.clear()
                self.update(self._known)
            self[word] = found
        return found


@lru_cache(maxsize=2)
def encoder(text: str) -> WordEncoder:
    """The encoder of a tokenizer file's text, built once per Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(text)


@lru_cache(maxsize=2)
def _length_cache(text: str, frequent: tuple[tuple[str, int], ...]) -> WordCache:
    return WordCache(dict(frequent), encoder(text).encode, len)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Tokens of every text of `docs` (doc_id, text): doc_id, n_bytes, n_tokens, over_limit.

    Counts are those of the tokenizer without added begin or end tokens; special
    tokens written out in a text count as such. A null text is empty and has no
    tokens. Each row gives one row, repeats included; other columns are ignored.
    """
    text = read_tokenizer(tokenizer_file)
    frequent = tuple((word, 1) for word in encoder(text).single_token_words())
    shared = docs.sparkSession.sparkContext.broadcast((text, frequent))

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode = encoder(shared.value[0])
        length_of = _length_cache(*shared.value).__getitem__
        sizes, counts = [], []
        for value in batch.column(1).to_pylist():
            value = value or ""
            sizes.append(len(value.encode("utf-8", "replace")))
            ids = encode.whole(value)
            if ids is None:
                first, *words = value.split(" ")
                counts.append(len(encode.encode(first)) + sum(map(length_of, words)))
            else:
                counts.append(len(ids))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array([n > limit for n in counts], pa.bool_())],
            ["doc_id", "n_bytes", "n_tokens", "over_limit"],
        )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(rows, each, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(table(spark, tables_dir, "documents"), tokenizer_path())
