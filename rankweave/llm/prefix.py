"""Running totals over a whole table in two passes, without a task that sees all rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from rankweave.llm.common import materialise


def add_part_offsets(parts: DataFrame, values: Sequence[str]) -> DataFrame:
    """Second pass: turn totals within a part into totals over all parts.

    ``parts`` holds ``_part`` and, for each value v, v itself and ``v_before``: the sum
    of v over the earlier rows of the part. Parts follow each other as ``_part`` sorts.
    Only one row per part reaches the driver; their number is about that of the tasks
    which wrote the table.
    """
    sums = parts.groupBy("_part").agg(*(F.sum(v).alias(v) for v in values)).orderBy("_part").collect()
    totals = np.array([[r[v] or 0 for v in values] for r in sums], np.int64).reshape(len(sums), len(values))
    starts = (totals.cumsum(axis=0) - totals).tolist()
    schema = StructType([parts.schema["_part"], *(StructField(f"_{v}_start", LongType()) for v in values)])
    offsets = parts.sparkSession.createDataFrame([(r["_part"], *s) for r, s in zip(sums, starts)], schema)
    joined = parts.join(F.broadcast(offsets), "_part")
    return joined.withColumns({f"{v}_before": F.col(f"{v}_before") + F.col(f"_{v}_start") for v in values}).drop(
        "_part", *(f"_{v}_start" for v in values)
    )


def running_totals(df: DataFrame, values: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Add ``v_before`` for each long column v of ``values``: its sum over all earlier rows.

    The rows are range-partitioned by ``order``, summed within their partition, written
    once, and shifted by the totals of the partitions before. Rows that tie on
    ``order`` come in any order, one after the other. Nulls count as zero.
    """
    schema = StructType([*df.schema, StructField("_part", IntegerType()), *(StructField(f"{v}_before", LongType()) for v in values)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, so_far = TaskContext.get().partitionId(), dict.fromkeys(values, 0)
        for batch in batches:
            before = []
            for v in values:
                own = batch.column(v).fill_null(0).to_numpy(zero_copy_only=False)
                before.append(pa.array(own.cumsum() - own + so_far[v], pa.int64()))
                so_far[v] += int(own.sum())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(batch), part, np.int32)), *before], names=schema.names)

    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return add_part_offsets(materialise(ranged.mapInArrow(scan, schema), name), values)
