"""Benchmark decontamination with a positional inverted index.

Training texts are stored once as lists of term hashes, from which the index
takes its postings (document, term, position) for the terms a lookup needs.
Each window of a benchmark item is looked up by its rarest terms: their
posting lists, moved back by the terms' offsets in the item, must agree on
where the item would start.  Alignments that do are compared word by word.
Only SQL expressions, joins and groupings are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import ascii_lower, broadcast_if_small, let, materialized, read_table

#: What lies between words; words are ASCII letters, digits and everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 13
#: Terms that must agree on an alignment before it is compared in full.
RAREST = 2
#: A document is contaminated when at least one in so many of its words is in a benchmark passage.
ONE_IN = 20


def split_words(text: Column) -> Column:
    """Words of ``text`` in their own case; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def term_hashes(text: Column) -> Column:
    """One 64-bit hash per word of ``text``, with A-Z in lower case."""
    return F.transform(split_words(text), lambda w: F.xxhash64(ascii_lower(w)))


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, item, terms) per different benchmark text that has words; ``item`` tells texts apart."""
    terms = items.select("item_id", term_hashes(F.col("text")).alias("terms"))
    return terms.where(F.size("terms") > 0).distinct().withColumn("item", F.xxhash64("item_id", "terms"))


def stored_terms(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) stored as (key, doc_id, terms); ``key`` tells rows apart even if they share an id or have none."""
    return materialized(docs.select(key_of_row().alias("key"), "doc_id", term_hashes(F.col("text")).alias("terms")), "document-terms")


def key_of_row() -> Column:
    return F.xxhash64("doc_id", "text")


def postings(stored: DataFrame, terms: DataFrame) -> DataFrame:
    """The index over ``terms`` (column ``term``): (key, term, at), one row per occurrence."""
    return stored.select("key", F.posexplode("terms").alias("at", "term")).join(terms, "term")


def rarest_terms(items: DataFrame, stored: DataFrame, window: int = WINDOW, rarest: int = RAREST) -> DataFrame:
    """(item, offset, term): for every window of each item, its ``rarest`` terms by their count in all documents."""
    terms = items.select("item", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term"))
    counts = postings(stored, broadcast_if_small(terms.select("term").distinct())).groupBy("term").count()
    counted = terms.join(counts, "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    first, last = F.greatest(F.col("offset") - (window - 1), F.lit(0)), F.least("offset", F.greatest(F.col("size") - window, F.lit(0)))
    inside = counted.withColumn("start", F.explode(F.sequence(F.least(first, last), last)))
    order = Window.partitionBy("item", "start").orderBy("count", "offset")
    return inside.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rarest).select("item", "offset", "term").distinct()


def alignments(stored: DataFrame, items: DataFrame, probes: DataFrame) -> DataFrame:
    """(key, item, shift): where in a document an item may start, by the agreement of its rarest terms ``probes``."""
    lists = postings(stored, broadcast_if_small(probes))
    agree = lists.groupBy("key", "item", (F.col("at") - F.col("offset")).alias("shift")).agg(F.count("*").alias("agreeing"))
    needed = items.select("item", F.least(F.size("terms"), F.lit(RAREST)).alias("needed"))
    return agree.join(broadcast_if_small(needed), "item").where(F.col("agreeing") >= F.col("needed")).drop("agreeing", "needed")


def near_matches(stored: DataFrame, items: DataFrame, probes: DataFrame, slack: int = 5, share: float = 0.8) -> DataFrame:
    """Proximity matches (key, item_id, n_terms): at least ``share`` of an item's rarest terms ``probes``, each up to ``slack`` words off its place."""
    sizes = probes.groupBy("item").agg(F.count("*").alias("size"))
    shifts = postings(stored, broadcast_if_small(probes)).withColumn("bin", F.floor((F.col("at") - F.col("offset")) / (2 * slack)))
    both = shifts.select("key", "item", "offset", F.explode(F.array("bin", F.col("bin") + 1)).alias("bin")).distinct()
    found = both.groupBy("key", "item", "bin").agg(F.count("*").alias("n"))
    best = found.groupBy("key", "item").agg(F.max("n").alias("n_terms")).join(sizes, "item").where(F.col("n_terms") >= share * F.col("size"))
    return best.join(items.select("item", "item_id"), "item").select("key", "item_id", "n_terms")


def _covered(terms: Column, match: Column, window: int) -> Column:
    """Positions in ``terms`` inside windows of the item that occur where ``match`` aligns it."""
    size = F.least(F.size(match["terms"]), F.lit(window))

    def spans(same: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(same) - size), lambda s: ~F.array_contains(F.slice(same, s + 1, size), False))
        return F.flatten(F.transform(starts, lambda s: F.sequence(match["shift"] + s, match["shift"] + s + size - 1)))

    return let(F.transform(match["terms"], lambda t, i: F.coalesce(F.get(terms, match["shift"] + i) == t, F.lit(False))), spans)


def exact_matches(stored: DataFrame, items: DataFrame, probes: DataFrame, window: int = WINDOW) -> DataFrame:
    """(key, hits) of the documents in which windows of ``items`` occur: per item its id and the word positions it covers."""
    found = alignments(stored, items, probes)
    matches = materialized(found.join(broadcast_if_small(items, size=F.size("terms")), "item").groupBy("key").agg(
        F.collect_list(F.struct("item_id", "shift", "terms")).alias("matches")), "item-matches")
    joined = stored.select("key", "terms").join(broadcast_if_small(matches, size=F.aggregate("matches", F.lit(0), lambda n, m: n + F.size(m["terms"]))), "key")
    hits = F.transform("matches", lambda m: F.struct(m["item_id"].alias("item_id"), _covered(F.col("terms"), m, window).alias("at")))
    return joined.select("key", F.filter(hits, lambda h: F.size(h["at"]) > 0).alias("hits")).where(F.size("hits") > 0).dropDuplicates(["key"])


def contamination(docs: DataFrame, items: DataFrame, near: bool = False) -> DataFrame:
    """(key, doc_id, n_words, n_hit, item_ids, contaminated) per row of ``docs`` (doc_id, text) against benchmark ``items``.

    With ``near`` also ``near_ids``: items that occur with words moved, put in
    or left out (see :func:`near_matches`); they don't contaminate.  Null and
    empty texts have no words and no hits; repeated rows are each judged.  An
    empty table gives no rows, empty ``items`` no hits.
    """
    stored, items = stored_terms(docs), materialized(item_terms(items), "items")
    probes = materialized(rarest_terms(items, stored), "item-probes")
    hits = exact_matches(stored, items, probes)
    n_hit = F.size(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["at"]))))
    ids = F.array_distinct(F.transform("hits", lambda h: h["item_id"].cast("string")))
    found = materialized(hits.select("key", n_hit.alias("n_hit"), F.sort_array(F.filter(ids, lambda x: x.isNotNull())).alias("item_ids")), "item-hits")
    judged = stored.select("key", "doc_id", F.size("terms").alias("n_words")).join(found, "key", "left")
    none = F.array().cast("array<string>")
    judged = judged.withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)), "item_ids": F.coalesce("item_ids", none)}).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (ONE_IN * F.col("n_hit") >= F.col("n_words")))
    if not near:
        return judged
    close = near_matches(stored, items, probes).groupBy("key").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("near_ids"))
    return judged.join(close, "key", "left").withColumn("near_ids", F.coalesce("near_ids", none))


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, of which items, whether that contaminates it, and items it comes near to."""
    found = contamination(read_table(spark, sf_dir, "documents").select("doc_id", "text"), read_table(spark, sf_dir, "benchmark"), near=True)
    return found.select("doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", F.array_join("near_ids", ",").alias("near_items"))


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that benchmark ``items`` do not contaminate."""
    bad = materialized(contamination(docs.select("doc_id", "text"), items).where("contaminated").select("key").distinct(), "contaminated")
    rows = docs.select(F.struct("*").alias("row"), key_of_row().alias("key"))
    return rows.join(broadcast_if_small(bad), "key", "left_anti").select("row.*")
