"""Versioned Parquet tables: replace, upsert and reload.

A table is a folder of versions, ``{path}/table_version=N/``.  Each is written
to its own folder and counts only once Spark has marked the write as finished,
so readers never see half a version and two runs at once do not mix.  Readers
take the highest finished version.  Pruning old versions is left to the
storage's retention policy.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.latest import latest_by_key

VERSION_COLUMN = "table_version"
_VERSION_RE = re.compile(VERSION_COLUMN + r"=(\d+)")
#: Spark leaves this file in a folder when its write has finished.
_FINISHED = "_SUCCESS"


class TableMissing(LookupError):
    """Raised by :func:`read_table` when a table has no readable version."""


def _finished(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write has finished."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/{_FINISHED}")
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
    return [f.getPath().getParent().toString() for f in found or ()]


def _folder(path: str, version: int | str) -> str:
    return f"{path.rstrip('/')}/{VERSION_COLUMN}={version}"


def list_versions(spark: SparkSession, path: str) -> list[int]:
    """Finished versions of the table at ``path``, ascending (empty when absent)."""
    return sorted(int(_VERSION_RE.search(f).group(1)) for f in _finished(spark, _folder(path, "*")))


def read_table(spark: SparkSession, path: str, missing_ok: bool = False, format: str = "parquet") -> DataFrame | None:
    """The latest version of the table at ``path``.

    A table that does not exist (or holds no version yet) raises
    :class:`TableMissing`, or gives ``None`` with ``missing_ok``; any other
    error propagates.
    """
    versions = list_versions(spark, path)
    if not versions:
        if missing_ok:
            return None
        raise TableMissing(path)
    return spark.read.format(format).load(_folder(path, versions[-1]))


def write_table(df: DataFrame, path: str, key: Sequence[str] | None = None, order_by: Sequence[str] = (),
                format: str = "parquet", keep_if_empty: bool = False, **options: str) -> DataFrame:
    """Writes ``df`` as the new version of the table at ``path`` and returns exactly that version.

    With ``key`` the table keeps one row per key, the greatest by
    ``order_by`` (as a keyed store would after upserting every row).  Any
    file-based Spark ``format`` works, with its writer ``options``.  An empty
    ``df`` makes an empty version; with ``keep_if_empty`` the version before
    it, if there is one, is written again and returned instead.
    """
    spark = df.sparkSession
    if key:
        df = latest_by_key(df, key, order_by)

    def write(rows: DataFrame) -> DataFrame:
        versions = list_versions(spark, path)
        folder = _folder(path, max(time.time_ns(), versions[-1] + 1 if versions else 0))
        rows.write.format(format).options(**options).mode("errorifexists").save(folder)
        return spark.read.format(format).schema(rows.schema).load(folder)

    before = read_table(spark, path, missing_ok=True, format=format) if keep_if_empty else None
    stored = write(df)
    return write(before) if before is not None and stored.isEmpty() else stored


def upsert_table(batch: DataFrame, path: str, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Merges ``batch`` into the table at ``path``: per key, the row greatest by ``order_by`` wins.

    Rows already stored compete with the batch on the same ordering, so an
    older landing never overrides a newer stored row, and replaying a batch
    writes the same content again.
    """
    spark = batch.sparkSession
    current = read_table(spark, path, missing_ok=True)
    merged = batch if current is None else current.select(*batch.columns).unionByName(batch)
    return write_table(latest_by_key(merged, keys, order_by), path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` once to ``path`` (a fresh folder on shared storage) and returns a scan of it.

    Used to cut lineage where a result is read more than once or feeds an
    expensive stage: unlike an RDD checkpoint it is computed by a single job,
    stored column-wise, and a lost executor re-reads it instead of
    recomputing its inputs.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ------------------------------------------------------------------ tables kept in parts
# A version of such a table holds only the parts that its write touched: one
# folder per value of the part column, all written by one job.  Each part is
# read from the latest finished version that has it.

def _latest_parts(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """Part value, as folders spell it, to the folder with its latest content."""
    finished = {_folder(path, v).rsplit("/", 1)[1]: v for v in list_versions(spark, path)}
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{_folder(path, '*')}/part_{column}=*")
    found = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern)
    latest: dict[str, tuple[int, str]] = {}
    for status in found or ():
        folder = status.getPath().toString()
        version, part = folder.split("/")[-2:]
        if version in finished:
            latest[part] = max(latest.get(part, (-1, "")), (finished[version], folder))
    return {part.partition("=")[2]: folder for part, (_, folder) in latest.items()}


def read_partitioned(spark: SparkSession, path: str, column: str, missing_ok: bool = False, values: Sequence | None = None) -> DataFrame | None:
    """The latest content of every part of a table written by :func:`upsert_partitioned`, or of the parts ``values``."""
    folders = _latest_parts(spark, path, column)
    if values is not None:
        wanted = {"__HIVE_DEFAULT_PARTITION__" if v is None else str(v) for v in values}
        folders = {v: f for v, f in folders.items() if v in wanted}
    if not folders:
        if missing_ok:
            return None
        raise TableMissing(path)
    return spark.read.parquet(*(f for _, f in sorted(folders.items())))


def rewrite_parts(batch: DataFrame, path: str, column: str, merge) -> list:
    """Rewrites the parts (values of ``column``) that ``batch`` touches, all in one write.

    ``merge(current, rows)`` gets the content of the touched parts (``None``
    if all are new) and the batch, and returns their new content, or ``None``
    to leave them as they are.  The batch is stored first, so what it comes
    from is read once however many parts it touches.  A write that fails
    changes nothing.  The distinct values touched are collected to choose the
    parts (a handful of years, not rows).  Returns them.
    """
    spark = batch.sparkSession
    stored = f"{path.rstrip('/')}/batch-{uuid.uuid4().hex}"
    rows = materialize(batch, stored)
    values = [row[0] for row in rows.select(column).distinct().collect()]
    merged = merge(read_partitioned(spark, path, column, missing_ok=True, values=values), rows) if values else None
    if merged is not None:
        versions = list_versions(spark, path)
        folder = _folder(path, max(time.time_ns(), versions[-1] + 1 if versions else 0))
        merged.withColumn(f"part_{column}", F.col(column)).write.partitionBy(f"part_{column}").mode("errorifexists").parquet(folder)
    folder = spark._jvm.org.apache.hadoop.fs.Path(stored)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
    return values


def upsert_partitioned(batch: DataFrame, path: str, keys: Sequence[str], order_by: Sequence[str],
                       column: str) -> list:
    """Upserts ``batch`` into a table kept in one part per value of ``column``.

    ``column`` should be a function of the key (for example the year of a
    week key), so each key lives in one part; only the parts the batch
    touches are rewritten.  Per key and part the row greatest by ``order_by``
    wins.  Returns the values touched.
    """
    def merge(current: DataFrame | None, rows: DataFrame) -> DataFrame:
        both = rows if current is None else current.select(*rows.columns).unionByName(rows)
        return latest_by_key(both, list(dict.fromkeys([*keys, column])), order_by)

    return rewrite_parts(batch, path, column, merge)
