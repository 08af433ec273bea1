"""Periodic runs against a search of every period, on words made up for the test."""

from __future__ import annotations

import hashlib
import random

from tidewatch.llm.runs import lyndon_lengths, run_summary, runs, runs_of_words, word_runs


def every_run(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [i + period < len(words) and words[i] == words[i + period] for i in range(len(words))]
        start = 0
        while start < len(words):
            end = start
            while same[end]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)) if end > start else True
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(chosen: random.Random) -> list[int]:
    words = [chosen.randrange(chosen.choice([1, 2, 3, 9])) for _ in range(chosen.randint(0, 30))]
    return words + words[-chosen.randint(1, 4):] * chosen.randint(0, 7) + words[:chosen.randint(0, 5)]


def test_lyndon_lengths_reach_to_the_next_smaller_suffix():
    chosen = random.Random(1)
    for _ in range(3000):
        words = random_words(chosen)
        ends = [next((j for j in range(i + 1, len(words)) if words[j:] < words[i:]), len(words)) for i in range(len(words))]
        assert lyndon_lengths(words) == [end - i for i, end in enumerate(ends)], words


def test_all_runs_are_found():
    chosen = random.Random(2)
    for _ in range(3000):
        words = random_words(chosen)
        assert runs(words) == runs_of_words([b"%d" % w for w in words]) == every_run(words), words


def test_long_texts_take_one_pass():
    assert runs([0, 1] * 200_000) == [(0, 400_000, 2)]
    assert runs(list(range(100_000))) == []


def test_documents_are_collapsed_and_summed_up(spark):
    rows = [(1, "go  on and on and on and on and\nthen stop stop stop stop stop stop", "x"), (2, None, "x"), (2, None, "x"), (None, "a b", "x"), (3, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")  # a column with a name of the result
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r["doc_id"]: tuple(r)[1:] for r in run_summary(word_runs(docs)).collect()}
    assert found == {1: (2, 10, 6, 1, 6000, digest("1,8,2\n10,6,1\n"), digest("go on and then stop")),
                     2: (0, None, None, None, None, digest(""), digest("")), 3: (0, None, None, None, None, digest(""), digest("")),
                     None: (0, None, None, None, None, digest(""), digest("a b"))}
    assert run_summary(word_runs(docs)).count() == 5 and run_summary(word_runs(docs.limit(0))).collect() == []
