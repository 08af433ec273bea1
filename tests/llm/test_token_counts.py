"""Token counts against the tokenizer library, on texts made up for the test."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from tidewatch.llm.token_counts import PairMerger, token_counts
from tidewatch.llm.tokens import tokenizer_path

NAME = "word_bpe_49k.json"
PARTS = ["a", "B", "é", "ÿ", "ß", " ", "\n", "\t", "\xa0", "'", "'s", "'ll", "1", "23", "_", "-", "!!", "İ", "ſ", "Σ", "́", "日", "×",
         "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "the", "don't", "undeniably"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(NAME))


@pytest.fixture(scope="module")
def merger() -> PairMerger:
    with open(tokenizer_path(NAME), encoding="utf-8") as f:
        return PairMerger(f.read())


def test_counts_equal_the_number_of_ids(library, merger):
    chosen = random.Random(11)
    texts = ["".join(chosen.choices(PARTS, k=chosen.randint(1, 12))) for _ in range(20_000)]
    assert [merger.count(t) for t in texts] == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_words_without_spaces_of_any_length_are_counted_and_not_remembered(library, merger):
    word = "".join(random.Random(2).choices("abcdefgh", k=200_000))
    known = len(merger.known)
    assert merger.count(word) == len(library.encode(word, add_special_tokens=False).ids)
    assert len(merger.known) == known


def test_rows_are_counted_one_by_one(spark, library):
    rows = [(1, "Ten words, or so.", 7), (1, "Ten words, or so.", 7), (None, None, 8), (2, "", 9), (3, "one two three", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")  # a column with a name of the result
    found = sorted(map(tuple, token_counts(docs, tokenizer_path(NAME), limit=3).collect()), key=str)
    assert found == sorted([(1, 17, 6, True), (1, 17, 6, True), (None, 0, 0, False), (2, 0, 0, False), (3, 13, 3, False)], key=str)
    assert len(library.encode(rows[0][1], add_special_tokens=False).ids) == 6
    assert token_counts(docs.limit(0), tokenizer_path(NAME)).collect() == []
