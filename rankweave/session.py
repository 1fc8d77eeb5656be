"""Session-level helpers: where jobs keep written tables and checkpoints."""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. Only a
    local-mode session without the setting gets a fresh temporary folder, so that
    tests and notebooks run out of the box.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="rankweave-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A stable path under the checkpoint root for a job's written tables."""
    return "/".join([checkpoint_root(spark), "rankweave", *parts])


def job_dir(spark: SparkSession, job: str, tables_dir: str, *parts: str) -> str:
    """The output folder of ``job`` run over ``tables_dir`` by this application.

    Stable for the same input, so a rerun replaces its earlier output, and distinct
    for different inputs and applications, so runs over other tables or beside this
    one never overwrite each other.
    """
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return workspace(spark, job, spark.sparkContext.applicationId, tag, *parts)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and return the re-read plan.

    Used for small intermediate results (one row per ticker) that are read several
    times, so upstream scans are not recomputed and a lost executor does not
    replay the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_concurrently(tasks: list[Callable[[], DataFrame]]) -> list[DataFrame]:
    """Run independent Spark actions from parallel threads; results in task order.

    Independent branches of a job (for example one score table per factor) then
    share the cluster instead of waiting for each other; each branch is still an
    ordinary Spark job with its own stages, in the caller's job group and pool.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        own = inheritable_thread_target(SparkSession.builder.getOrCreate())
        futures = [pool.submit(own(t)) for t in tasks]
        return [f.result() for f in futures]
