"""Helpers shared by the corpus operators."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from rankweave.session import checkpoint_root

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path in the folder that all machines of the cluster share."""
    return f"{checkpoint_root(spark)}/rankweave/{name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to the shared folder and return a scan of the written files.

    Cuts the lineage, so a lost executor repeats one task of the later stages and
    not the work that led here.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let each query that runs in this block delete its shuffle files as soon as it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8, with A-Z lower-cased; none for null.

    ``bytes.lower`` and ``bytes.split`` treat exactly the ASCII letters and the
    ASCII white space that :data:`WORD` names.
    """
    return (text or "").encode("utf-8", "surrogatepass").lower().split()
