"""Tokenizer alignment against brute force, on rows made up for the tests."""

import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from adlake.llm import alignment
from adlake.llm.tokens import tokenizer_path

TEXTS = [
    None, "", " ", "one", "The cat's whiskers, unbelievably  long\n\nand 12345 thin", "<|endoftext|> is <s>text</s> here", "Ünï çödé ½ 字 🙂",
    "lower ▁ block", "tab\tand\r\nlines\n", "word " * 700, "same text here", "same text here", "x" * 3000, " lead", "tail ", "\x00 zero", "<0x41>",
    "run();\r\n}\r\n  end;\r x", "wide　 space\u00a0\u00a0 and \x1c \x85  next\n\t  two", "\n start", " \n  deep\n", "▁", "a\r", "it's  we'll\v\f x",
]


def _byte_of():
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@pytest.fixture(scope="module")
def expected():
    """Each text's figures, from the libraries' own tokens and a comparison of all pairs of them."""
    first, letters = Tokenizer.from_file(tokenizer_path()), _byte_of()
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=alignment.piece_path())
    cut = []
    for text in TEXTS:
        a = b = []
        if text:
            a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
            b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
            if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == b" " + text.encode():
                a = b = []
        spans = []
        for tokens in (a, b):
            ends = np.cumsum([len(t) for _, t in tokens]).tolist()
            spans.append([(i, end - len(t), end) for (i, t), end in zip(tokens, ends, strict=True)])
        cut.append(spans)
    links = [[(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e] for a, b in cut]
    counts = Counter(pair for found in links for pair in found)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    rows = []
    for number, ((a, b), found) in enumerate(zip(cut, links, strict=True)):
        shared = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[",".join(str(i) for i, _, e in side if start < e <= end) for side in (a, b)] for start, end in zip([0, *shared], shared, strict=False)]
        digest = hashlib.sha256(";".join("|".join(group) for group in groups).encode()).hexdigest() if shared else ""
        n_best = sum(counts[pair] == best[pair[1]] for pair in found)
        rows.append((number, len(a), len(b), len(shared), len(found), n_best, sum(counts[pair] for pair in found), digest))
    return Counter(rows)


@pytest.mark.parametrize("block_pairs", [alignment.BLOCK_PAIRS, 40])
def test_alignment_against_all_pairs_of_tokens(spark, expected, block_pairs):
    docs = spark.createDataFrame([(i, text, "clash", 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, pair string, n int")
    got = alignment.align_tokenizers(docs.repartition(3), tokenizer_path(), alignment.piece_path(), block_pairs).collect()
    assert Counter(tuple(row) for row in got) == expected


@pytest.mark.parametrize("block_pairs", [alignment.BLOCK_PAIRS, 2])
def test_repeated_rows_count_each_and_empty_tables_pass(spark, block_pairs):
    docs = spark.createDataFrame([(1, "unbelievable whiskers")] * 3 + [(None, None)] * 2, "doc_id long, text string")
    got = alignment.align_tokenizers(docs, tokenizer_path(), alignment.piece_path(), block_pairs).collect()
    assert len(got) == 5 and len(set(got)) == 2
    known = next(row for row in got if row.doc_id)
    assert known.count_sum == 3 * known.n_links == 3 * known.n_best
    assert alignment.align_tokenizers(docs.limit(0), tokenizer_path(), alignment.piece_path(), block_pairs).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(5).integers(0, 2**62, 100_000))
    found = alignment.PerfectHash(keys)
    assert np.array_equal(np.sort(found.numbers(keys)), np.arange(len(keys)))
    known = alignment.PairCounts(keys)
    slots, own = known.slots(np.concatenate((keys[:10], keys[:10] + 1)))
    assert np.array_equal(known.keys[slots], np.concatenate((keys[:10], keys[:10] + 1))[own]) and own[:10].all()
    assert len(alignment.PairCounts(keys[:0]).slots(keys)[0]) == 0


def test_vectors_add_up_over_several_levels(spark):
    size, parts = alignment._SLICE + 5, 40
    vectors = [np.arange(size) * (part + 1) for part in range(parts)]
    rows = [(part, at, v[at * alignment._SLICE :][: alignment._SLICE].tobytes()) for part, v in enumerate(vectors) for at in (0, 1)]
    total = alignment._tree_sum(spark.createDataFrame(rows, alignment._VECTOR), parts)
    assert np.array_equal(total, sum(vectors))
