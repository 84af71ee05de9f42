"""Global order of a distributed table: running totals without a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from ..session import materialize


def running_total(df: DataFrame, keys: list[Column | str], into: str, amount: str | None = None) -> DataFrame:
    """Sort by ``keys`` across the whole table and add, as ``into``, the sum of
    ``amount`` (of 1 when not given) over all rows before each row.

    Rows are range-partitioned, summed within partitions, and shifted by the
    totals of earlier partitions (one row each).  The keys should be unique.
    """
    part = f"{into}_part"
    schema = StructType(list(df.schema)).add(into, LongType()).add(part, IntegerType())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, task = 0, TaskContext.get().partitionId()
        for batch in batches:
            n = batch.num_rows
            own = np.ones(n, np.int64) if amount is None else batch.column(amount).to_numpy(zero_copy_only=False)
            ends = total + np.cumsum(own)
            columns = [*batch.columns, pa.array(ends - own, pa.int64()), pa.array(np.full(n, task), pa.int32())]
            yield pa.record_batch(columns, [*batch.schema.names, into, part])
            total = int(ends[-1]) if n else total

    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = materialize(ranged.mapInArrow(add, schema))
    last = F.max(F.col(into) + (F.lit(1) if amount is None else F.col(amount)))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shift = rows.groupBy(part).agg(last.alias("total")).select(
        part, F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shift")
    )
    return rows.join(F.broadcast(shift), part).withColumn(into, F.col(into) + F.col("shift")).drop(part, "shift")
