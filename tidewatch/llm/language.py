"""Language identification with n-gram filters that hold a bitmask of languages.

A Bloom filter of slots, each with one bit per language, answers which
languages contain an n-gram: the slots that its hashes name are combined with
AND.  Hits per language, less what the filter would return by chance, are
averaged over the text and the best language wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.common import read_table

SIZES = (2, 3, 4)
#: About so many documents of each language are learned from.
SAMPLE_DOCUMENTS = 2000
#: An n-gram belongs to the languages where it is at least this common, as a share of its frequency where it is most common.
LEAST_SHARE, LEAST_COUNT = 0.25, 5
SLOT_BITS, HASHES = 20, 3
UNKNOWN = "und"
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def ngrams(text: str) -> np.ndarray:
    """Hashes of the 2- to 4-character n-grams of ``text``; whatever is no letter counts as one space."""
    letters = "".join(c if c.isalpha() else " " for c in text.lower()) if not text.isascii() else text.lower().translate(_ASCII)
    codes = np.frombuffer(f" {' '.join(letters.split())} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    found, rolled = [], codes
    for n in range(2, max(SIZES) + 1):
        if len(codes) < n:
            break
        rolled = rolled[:len(codes) - n + 1] * np.uint64(0x100000001B3) + codes[n - 1:]
        if n in SIZES:
            found.append(rolled * np.uint64(_MIX[0]) + np.uint64(n))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


_ASCII = {i: " " for i in range(128) if not chr(i).isalpha()}


def slots(grams: np.ndarray) -> np.ndarray:
    """The ``HASHES`` slots of each n-gram, one row per hash."""
    return np.stack([(((grams ^ (grams >> np.uint64(31))) * np.uint64(m)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for m in _MIX])


class LanguageFilter:
    """Bit-sliced Bloom filter: 64 languages for each word of a slot."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.bits = np.zeros(((len(languages) + 63) // 64, 1 << SLOT_BITS), np.uint64)

    def add(self, grams: np.ndarray, language: int) -> None:
        self.bits[language // 64][slots(grams).ravel()] |= np.uint64(1 << language % 64)

    def finish(self) -> None:
        """Measures how often each language is returned for an n-gram it lacks."""
        self.chance = np.array([np.mean(self._has(self.bits[i // 64], i)) ** HASHES for i in range(len(self.languages))])

    @staticmethod
    def _has(words: np.ndarray, language: int) -> np.ndarray:
        return (words >> np.uint64(language % 64)) & np.uint64(1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The best language and its share of the evidence; ``und`` for a text without letters or a filter without languages."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        rows = slots(ngrams(text))
        masks = np.bitwise_and.reduce(self.bits[:, rows], axis=1)
        hits = np.array([np.mean(self._has(masks[i // 64], i)) for i in range(len(self.languages))])
        real = np.clip((hits - self.chance) / (1 - self.chance), 0, 1)
        best = int(np.argmax(real))
        return self.languages[best], float(real[best])


def learn(labelled: DataFrame, per_language: int = SAMPLE_DOCUMENTS) -> LanguageFilter:
    """A filter learned from about ``per_language`` documents of each language in ``labelled`` (doc_id, text, lang).

    The documents with the smallest hashes are taken, so the choice does not
    depend on partitioning.  The n-gram counts of such a sample have a bounded
    size and are brought together to fill the filter.
    """
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageFilter([])
    part = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    limits = F.create_map(*(x for lang, n in counts.items() for x in (F.lit(lang), F.lit(int(1_000_000 * min(1, per_language / n)) + 1))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.to_pandas()
            for lang, texts in rows.groupby("lang")["text"]:
                grams, n = np.unique(np.concatenate([ngrams(t) for t in texts]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams.view(np.int64), "n": n.astype(np.int64)})

    sample = labelled.where(part < limits[F.col("lang")]).where("text is not null").select("lang", "text")
    grams = sample.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = grams.where(F.col("n") >= LEAST_COUNT).toPandas()
    totals = table.groupby("lang")["n"].transform("sum")
    table["rate"] = table["n"] / totals
    table = table[table["rate"] >= LEAST_SHARE * table.groupby("gram")["rate"].transform("max")]
    model = LanguageFilter(sorted(counts))
    for lang, rows in table.groupby("lang"):
        model.add(rows["gram"].to_numpy(np.int64).view(np.uint64), model.languages.index(lang))
    model.finish()
    return model


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """(doc_id, lang_pred, score) per row of ``docs``, from ``text`` alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the predicted language and its score, learned from the documents that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull()).select("doc_id", "text", "lang"))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
