"""Quality rules as weak supervision: rules vote or abstain, and a label model weighs the votes.

Each rule looks at one measure of a text and votes good, bad or neither.
Expectation-maximisation over the counts of vote patterns estimates how often
each rule is right, without any labelled document, and a document is kept when
its posterior probability of being good is high enough.  Texts that fail the
base checks (too few words, or mostly repeated phrases) are never kept.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.common import SPACE, WORD, let, materialized, read_table

SYMBOL = r"[#*$%&|<>]"
#: A word of letters, with one mark after it at most.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}+[.,;:?!]?(?![^\x20\x09-\x0D])"
WINDOW = 5
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
GOOD, BAD, ABSTAIN = 1, -1, 0
#: Rule: (measure, good up to, bad from); between the two it abstains.
RULES = (
    ("symbols_per_word", 0.05, 0.20),
    ("repeated_share", 0.02, 0.15),
    ("duplicate_line_share", 0.10, 0.50),
    ("capital_share", 0.15, 0.50),
    ("word_length_distance", 3.0, 8.0),
    ("odd_word_share", 0.15, 0.40),
)
LEAST_POSTERIOR = 0.5
#: Where the estimates start: share of good documents; approval of good ones and objection to bad ones.
FIRST_SHARE, FIRST_RIGHT = 0.85, (0.995, 0.25)


def _windows(hashes: Column, size: int = WINDOW) -> Column:
    """One hash per window of ``size`` words."""
    last = F.size(hashes) - size
    at = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(size))))


def _repeated_words(windows: Column, size: int = WINDOW) -> Column:
    """Words inside windows that occur at least twice, the first occurrence included."""
    def covered(starts: Column) -> Column:
        gains = F.transform(starts, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(starts, i + 1) - x, F.lit(size))))
        return F.aggregate(gains, F.lit(0), lambda a, b: a + b)

    def repeated(order: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(order, j)["hash"] == x["hash"], F.lit(False))
        starts = F.transform(order, lambda x, i: F.when(same(x, i - 1) | same(x, i + 1), x["at"]))
        return let(F.sort_array(F.filter(starts, lambda x: x.isNotNull())), covered)

    order = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(order, repeated))


def measured(rows: DataFrame) -> DataFrame:
    """``rows`` (row, text) as (row, measures): what the base checks and the rules look at; a null text has no words.

    Each step is a projection of its own, so that what several measures share is computed once.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    steps = (rows.select("row", F.coalesce(text, F.lit("")).alias("text"))
             .select("row", "text", F.array_remove(F.split(text, SPACE), "").alias("words"), lines.alias("lines"))
             .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
             .withColumn("windows", _windows(F.col("hashes"))))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
        "n_plain_words": F.regexp_count(text, F.lit(PLAIN_WORD)),
        "n_repeat_words": _repeated_words(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    return steps.select("row", F.struct(*(c.cast("long").alias(n) for n, c in counts.items())).alias("measures"))


def base_failed(m: Column) -> Column:
    return (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])


def votes(m: Column) -> list[Column]:
    """One vote per rule: 1 good, -1 bad, 0 abstains."""
    words, chars = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["word_chars"], F.lit(1))
    values = {
        "symbols_per_word": m["n_symbols"] / words,
        "repeated_share": m["n_repeat_words"] / words,
        "duplicate_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        "capital_share": m["n_capitals"] / chars,
        "word_length_distance": F.abs(m["word_chars"] / words - 6),
        "odd_word_share": 1 - m["n_plain_words"] / words,
    }
    return [F.when(values[name] <= good, GOOD).when(values[name] >= bad, BAD).otherwise(ABSTAIN).alias(name) for name, good, bad in RULES]


def fit_accuracies(patterns: Sequence[tuple[Sequence[int], int]], rounds: int = 50, prior: float = 100.0) -> tuple[float, list[tuple[float, float]]]:
    """Share of good documents, and per rule how often its votes on good and on bad documents are right.

    ``patterns`` holds each combination of votes with its count: at most
    three to the number of rules, whatever the size of the corpus.  A bad
    document usually has one fault and passes the other rules, so
    expectation-maximisation starts from rules that nearly always approve of
    good documents and object to a quarter of the bad ones; a prior of
    ``prior`` such votes keeps rules that hardly ever vote there.
    """
    rules = len(patterns[0][0]) if patterns else 0
    share, right = FIRST_SHARE, [FIRST_RIGHT] * rules
    for _ in range(rounds):
        mass, total = 0.0, 0
        hits = [[prior * FIRST_RIGHT[0], prior, prior * FIRST_RIGHT[1], prior] for _ in range(rules)]
        for given, count in patterns:
            p = posterior(given, share, right)
            mass, total = mass + p * count, total + count
            for h, vote in zip(hits, given):
                if vote:
                    h[0] += p * count * (vote == GOOD)
                    h[1] += p * count
                    h[2] += (1 - p) * count * (vote == BAD)
                    h[3] += (1 - p) * count
        share = min(max(mass / max(total, 1), 0.01), 0.99)
        right = [(min(max(g / n, 0.001), 0.999), min(max(b / m, 0.001), 0.999)) for g, n, b, m in hits]
    return share, right


def _weights(share: float, right: Sequence[tuple[float, float]]) -> tuple[float, list[tuple[float, float]]]:
    """Log odds of good before any vote, and what a good and a bad vote of each rule add."""
    return math.log(share / (1 - share)), [(math.log(g / (1 - b)), math.log((1 - g) / b)) for g, b in right]


def posterior(given: Sequence[int], share: float, right: Sequence[tuple[float, float]]) -> float:
    start, weights = _weights(share, right)
    odds = start + sum(w[0] if v == GOOD else w[1] for v, w in zip(given, weights) if v)
    return 1 / (1 + math.exp(-odds))


def judged(docs: DataFrame, *keep: str) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``measures``, ``base_failed``, ``quality`` (posterior of good) and ``kept``.

    Texts are measured once and stored with the columns to keep.  The label
    model sees, through the counts of their vote patterns, all documents that
    the base checks leave undecided.
    """
    stored = materialized(measured(docs.select(F.struct(*keep).alias("row"), "text")), "measured")
    ballots = stored.select("row", "measures", F.array(*votes(F.col("measures"))).alias("votes"))
    undecided = ballots.where(~base_failed(F.col("measures")))
    share, right = fit_accuracies([(r["votes"], r["count"]) for r in undecided.groupBy("votes").count().collect()])
    start, weights = _weights(share, right)
    odds = F.lit(start)
    for i, (good, bad) in enumerate(weights):
        vote = F.get("votes", F.lit(i))
        odds = odds + F.when(vote == GOOD, good).when(vote == BAD, bad).otherwise(0.0)
    quality = 1 / (1 + F.exp(-odds))
    failed = base_failed(F.col("measures"))
    return ballots.select("row", "measures", failed.alias("base_failed"), quality.alias("quality"),
                          (~failed & (quality >= LEAST_POSTERIOR)).alias("kept"))


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its measures, whether it fails the base checks, and whether the label model keeps it."""
    m = F.col("measures")
    return judged(read_table(spark, sf_dir, "documents"), "doc_id").select(
        "row.doc_id", *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", "kept", "quality")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the label model keeps."""
    return judged(docs, *docs.columns).where("kept").select("row.*")
