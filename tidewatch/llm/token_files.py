"""Token-id files: documents in id order, as range-coded blocks in Parquet.

Every row of a file is a block that can be read alone: which documents it
holds, how many ids each has, and the ids, coded by
:mod:`tidewatch.llm.context_coder` with a checksum.  Spark's writers commit the
files, so they can lie in any storage and survive lost executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm import context_coder
from tidewatch.llm.common import broadcast_if_small, materialized, read_table
from tidewatch.llm.tokens import END, encoder_of, shared_definition, tokenizer_path

#: A block is closed after the document with which it reaches this many ids.
BLOCK_IDS = 1 << 20
_BLOCK = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())])


def blocks(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` (doc_id, text) as rows of a token file: (part, first, doc_ids, lengths, ids).

    Documents are in ascending order of id, parts included; rows without an id
    come first, and rows that repeat one follow each other.  ``first`` counts
    the ids of the same part before the block.
    """
    definition = shared_definition(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = encoder_of(definition.value, True), TaskContext.get().partitionId(), 0
        held, doc_ids, lengths, total = [], [], [], 0
        end = np.frombuffer(END, "<u4")

        def block() -> pa.RecordBatch:
            coded = context_coder.encode(np.concatenate(held), encoder.size)
            return pa.RecordBatch.from_pylist([{"part": part, "first": first, "doc_ids": doc_ids, "lengths": lengths, "ids": coded}], _BLOCK)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                held += [ids, end]
                doc_ids.append(doc_id)
                lengths.append(len(ids) + 1)
                total += lengths[-1]
                if total >= BLOCK_IDS:
                    yield block()
                    first += total
                    held, doc_ids, lengths, total = [], [], [], 0
        if held:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(run, "part int, first bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary")


def read_blocks(stored: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in a token file; ``start`` counts all ids before it."""
    sizes = stored.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = context_coder.decode(row["ids"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                own = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"] + row["before"]), pa.array(row["lengths"], pa.int64()), pa.array(own, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return stored.join(broadcast_if_small(before), "part").mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written to a token file and read back: where each starts, its length and a checksum of its ids."""
    stored = materialized(blocks(read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json")), "token-file")
    return read_blocks(stored).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
