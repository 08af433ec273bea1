"""Token counts without token ids: byte pairs are merged in a heap and only the merges are counted.

A word starts as one symbol per byte.  Its adjacent pairs lie in a heap by
the rank of their merge, and the symbols form a linked list, so each merge
touches only its two neighbours and a word of any length takes
``n log n`` steps.  A word has as many tokens as symbols at the start minus
merges done.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewatch.llm.common import read_table
from tidewatch.llm.tokens import shared_definition, tokenizer_path

TOKEN_LIMIT = 2048
#: A Python worker remembers counts of this many words, none longer than ``LONGEST`` characters; then it starts over.
REMEMBERED, LONGEST = 500_000, 40
#: Western letters, which lower-case one to one, with ASCII marks behind them: two tokens at least.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\\[-`{-~]*)")
_PLAIN_SPACE = re.compile("[ \n]+")


class PairMerger:
    """Counts tokens of texts for a byte-pair vocabulary with word ends, given as the text of its tokenizer file.

    White space only separates words in such a vocabulary.  Added tokens are
    taken as the file's library takes them by default: each occurrence in the
    raw text is one token.
    """

    def __init__(self, definition: str):
        told = json.loads(definition)
        model, added = told["model"], [t["content"] for t in told["added_tokens"]]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or any(t["normalized"] for t in told["added_tokens"]):
            raise ValueError("only byte-pair vocabularies with word ends and added tokens matched in the raw text are supported")
        tokenizer = Tokenizer.from_str(definition)
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.end = model["end_of_word_suffix"]
        self.signs = {sign: i for i, sign in enumerate(model["vocab"])}
        self.size = len(self.signs)
        self.ranks = {self.signs[left] * self.size + self.signs[right]: rank for rank, (left, right) in enumerate(model["merges"])}
        self.merged = [self.signs[left + right] for left, right in model["merges"]]
        # a byte's sign is itself where it prints, else the next character from 256 on
        hidden = iter(range(256, 512))
        self.byte_signs = {b: next(hidden) for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173}
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.known: dict[str, int] = {}

    def tokens_of(self, symbols: str) -> int:
        """Tokens of one word, given as the signs of its bytes."""
        signs, size, rank_of = self.signs, self.size, self.ranks.get
        row = [signs[s] for s in symbols]
        row[-1] = signs[symbols[-1] + self.end]
        n = count = len(row)
        # an entry holds a pair's rank and the place of its left symbol
        heap = [rank * n + i for i in range(n - 1) if (rank := rank_of(row[i] * size + row[i + 1])) is not None]
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            rank, left = divmod(heappop(heap), n)
            right = after[left]
            if right >= n or rank_of(row[left] * size + row[right]) != rank:
                continue  # one of the two was merged with another neighbour since
            count -= 1
            merged = row[left] = self.merged[rank]
            following = after[left] = after[right]
            after[right] = n  # no longer in the list
            if following < n:
                before[following] = left
                if (rank := rank_of(merged * size + row[following])) is not None:
                    heappush(heap, rank * n + left)
            if (previous := before[left]) >= 0 and (rank := rank_of(row[previous] * size + merged)) is not None:
                heappush(heap, rank * n + previous)
        return count

    def _word(self, word: str) -> int:
        if plain := _PLAIN_WORD.fullmatch(word):
            letters, marks = plain.groups()
            found = self.tokens_of(letters.lower().encode().decode("latin-1").translate(self.byte_signs)) if not marks else self.count(letters) + self.tokens_of(marks)
        else:
            found = sum(self.tokens_of(part) for part, _ in self.split(self.normalize(word)))
        if len(word) <= LONGEST:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = found
        return found

    def count(self, text: str | None) -> int:
        """Number of tokens of ``text``; none for null."""
        if not text:
            return 0
        parts = self.added.split(text) if self.added else [text]
        total, known = len(parts) - 1, self.known
        for part in parts:
            for word in _PLAIN_SPACE.split(part):
                if word:
                    found = known.get(word)
                    total += self._word(word) if found is None else found
        return total


@lru_cache(maxsize=1)
def _merger(definition: str) -> PairMerger:
    """One per Python worker, which keeps its words from task to task."""
    return PairMerger(definition)


def token_counter(spark: SparkSession, tokenizer: str) -> Callable[[Column | str], Column]:
    """A column function that counts the tokens of a text by the tokenizer file at the path ``tokenizer``."""
    definition = shared_definition(spark, tokenizer)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(_merger(definition.value).count).astype("int64")

    return count


def token_counts(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) per row of ``docs`` (doc_id, text, any other columns).

    A null text counts as empty and has no tokens.  Rows that repeat, or lack
    an id, are counted one by one; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_counter(docs.sparkSession, tokenizer)(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_count_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training sequence."""
    return token_counts(read_table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
