"""Secret scans: exact patterns, and Markov models that tell random strings from ordinary identifiers.

Three patterns find assigned credentials, access key ids and long hexadecimal
strings.  Beyond them, every long run of identifier characters is scored by
two first-order character models, one of random strings and one of ordinary
identifiers: the log-likelihood ratio decides.  Both models are learned from
labelled samples with Spark, and everything runs as SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.common import WORD, let, read_table, running, sample_rows

#: Kind, pattern, the group that must be long enough, and its least length.  Ordered as spans that start together are.
PATTERNS = (
    ("assign", r"(?i:(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
RANDOM_KIND = "random"
#: What the models look at: runs of at least this many characters.
RUN = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: A run is a secret from this log-likelihood ratio on, in total and for each pair of characters.
LEAST_TOTAL, LEAST_EACH = 12.0, 0.7
#: Documents whose words show what ordinary identifiers look like, and random strings made as their counterpart.
SAMPLE_DOCUMENTS, SAMPLE_STRINGS = 2000, 20000

_SPANS = "array<struct<start:int,end:int,value:string>>"


def spans_of(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, end, value of ``group``), in code points.

    The gaps between matches and the matches themselves, laid end to end, give the positions.
    """
    gaps = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.zip_with(F.zip_with(gaps, hits, lambda g, h: F.struct(F.length(g).alias("gap"), F.length(h).alias("size"))),
                        values, lambda p, v: F.struct(p["gap"].alias("gap"), p["size"].alias("size"), v.alias("value")))

    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda p: p["gap"] + F.coalesce(p["size"], F.lit(0))), lambda a, b: a + b, 0)
        spans = F.zip_with(parts, ends, lambda p, end: F.struct((end - p["size"]).alias("start"), end.alias("end"), p["value"].alias("value")))
        return F.slice(spans, F.lit(1), F.size(spans) - 1)  # behind the last gap there is no match

    return F.when(F.regexp_like(text, F.lit(pattern)), let(pieces, placed)).otherwise(F.array().cast(_SPANS))


def _pairs(strings: DataFrame) -> dict[tuple[str, str], int]:
    """How often each pair of adjacent characters occurs in the column ``string`` (at most 67 x 67 rows)."""
    chars = strings.select(F.split("string", "").alias("c"))
    pairs = chars.select(F.explode(F.transform(F.expr("slice(c, 1, size(c) - 1)"), lambda x, i: F.concat(x, F.get("c", i + 1)))).alias("pair"))
    known = pairs.where(F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$"))
    return {(r["pair"][0], r["pair"][1]): r["count"] for r in known.groupBy("pair").count().collect()}


def ordinary_identifiers(docs: DataFrame, count: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Words of ``count`` documents, alone and joined as code joins them (camel case, underscore, hyphen, slash)."""
    some = sample_rows(docs.select("doc_id", "text"), "doc_id", count)
    words = F.filter(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda w: w.rlike(r"^[A-Za-z]{1,30}[.,]?$"))
    rows = some.select(F.transform(words, lambda w: F.regexp_replace(w, "[.,]", "")).alias("w"))
    joined = F.transform("w", lambda w, i: F.concat(
        w, F.element_at(F.array(*map(F.lit, ("", "_", "-", "/"))), i % 4 + 1),
        F.when(i % 4 == 0, F.initcap(F.coalesce(F.get("w", i + 1), F.lit("")))).otherwise(F.coalesce(F.get("w", i + 1), F.lit("")))))
    return rows.select(F.explode(joined).alias("string"))


def random_strings(spark: SparkSession, count: int = SAMPLE_STRINGS) -> DataFrame:
    """Random strings in the alphabets that keys use: base64 and hexadecimal digests."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    return spark.range(count).select(F.when(F.col("id") % 4 == 0, digest).otherwise(
        F.regexp_replace(F.base64(F.unhex(digest)), "=+$", "")).alias("string"))


def fit(random: DataFrame, ordinary: DataFrame, smoothing: float = 1.0) -> list[float]:
    """Log-likelihood ratio of every pair of characters, row by row over ``ALPHABET``."""
    ratios, models = [], (_pairs(random), _pairs(ordinary))
    for a in ALPHABET:
        totals = [sum(m.get((a, b), 0) for b in ALPHABET) + smoothing * len(ALPHABET) for m in models]
        for b in ALPHABET:
            p, q = ((m.get((a, b), 0) + smoothing) / t for m, t in zip(models, totals))
            ratios.append(round(math.log(p / q), 4))
    return ratios


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """Sum of the pairs' log-likelihood ratios over the string ``value``."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    n = len(ALPHABET)

    def step(done: Column, char: Column) -> Column:
        code = F.instr(F.lit(ALPHABET), char) - 1
        return F.struct(code.alias("last"), (done["sum"] + F.when(done["last"] < 0, 0.0).otherwise(F.get(table, done["last"] * n + code))).alias("sum"))

    return F.aggregate(F.split(value, ""), F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")), step, lambda done: done["sum"])


def _apart(spans: Column) -> Column:
    """``spans``, sorted by start, without the random ones that overlap another kind's."""
    exact = lambda s: s["kind"] != RANDOM_KIND
    until = running(F.transform(spans, lambda s: F.when(exact(s), s["end"]).otherwise(0)), F.greatest, 0)
    onward = F.reverse(running(F.reverse(F.transform(spans, lambda s: F.when(exact(s), s["start"]).otherwise(_FAR))), F.least, _FAR))
    return let(until, lambda u: let(onward, lambda o: F.filter(
        spans, lambda s, i: exact(s) | ((F.get(u, i) <= s["start"]) & (F.get(o, i) >= s["end"])))))


_FAR = 2 ** 31 - 1


def add_spans(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with ``spans``: (start, rank, end, kind) of every secret in ``text``, sorted.

    ``rank`` is the kind's place in ``PATTERNS``; runs that the models call
    random come last and never overlap a pattern's span.  Null and empty texts
    have no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def of_kind(spans: Column, rank: int, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    def exact(rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
        return of_kind(F.filter(spans_of(text, pattern, group), lambda s: F.length(s["value"]) >= least), rank, kind)

    def is_random(span: Column) -> Column:
        size = F.length(span["value"])
        return let(log_ratio(span["value"], ratios), lambda r: (r >= LEAST_TOTAL) & (r >= LEAST_EACH * (size - 1)))

    random = of_kind(F.filter(spans_of(text, RUN), is_random), len(PATTERNS), RANDOM_KIND)
    both = F.array_sort(F.concat(*(exact(i, *p) for i, p in enumerate(PATTERNS)), random))
    return docs.withColumn("spans", let(both, lambda b: F.when(F.size(b) > 0, _apart(b)).otherwise(b)))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span (sorted by start) replaced by ``mark``; overlapping spans share one."""
    def cut(chars: Column) -> Column:
        done = F.concat(F.array(F.lit(0)), running(F.transform(spans, lambda s: s["end"]), F.greatest, 0))
        between = lambda start, end: F.array_join(F.slice(chars, start + 1, end - start), "")
        pieces = lambda d: F.transform(spans, lambda s, i: let(F.get(d, i), lambda at: F.when(s["start"] < at, "").otherwise(
            F.concat(between(at, F.greatest(at, s["start"])), F.lit(mark)))))
        return let(done, lambda d: F.concat(F.array_join(pieces(d), ""), between(F.element_at(d, -1), F.size(chars))))

    return F.when(F.size(spans) > 0, let(F.split(text, ""), cut)).otherwise(text)


def learn(docs: DataFrame) -> list[float]:
    """Both character models, from words of ``docs`` and random strings."""
    return fit(random_strings(docs.sparkSession), ordinary_identifiers(docs))


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many secrets each pattern found, a digest of their places, and the places of all secrets."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    spans = add_spans(docs, learn(docs)).select("doc_id", "spans")
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != RANDOM_KIND)
    return spans.select("doc_id", *(count(kind) for kind, *_ in PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; ``n_chars`` follows, other columns stay."""
    found = add_spans(docs.select(F.struct("*").alias("row"), F.col("doc_id"), F.col("text")), learn(docs))
    clean = found.select("row", redacted(F.col("text"), F.col("spans")).alias("clean"))
    return clean.select(F.col("row").withField("text", F.col("clean")).withField("n_chars", F.length("clean").cast("long")).alias("row")).select("row.*")
