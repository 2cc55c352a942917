"""Global row numbering that avoids moving a large table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from featurefuse.functions.columns import PARTITION_ROW_BITS
from featurefuse.runtime.scratch import MAX_IN_MEMORY_ROWS, Materializer, materialize


def with_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    index_col: str,
    max_local_rows: int = MAX_IN_MEMORY_ROWS,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Add ``index_col``, a consecutive 0-based row index in the given sort order."""
    sorted_df = df.orderBy(*order_by)
    head = sorted_df.limit(max_local_rows + 1).toArrow()
    if head.num_rows > max_local_rows:
        return _index_by_partition(sorted_df, index_col, materializer)
    indexed = head.append_column(index_col, pa.array(range(head.num_rows), pa.int64()))
    return df.sparkSession.createDataFrame(
        indexed, StructType([*df.schema]).add(index_col, LongType())
    )


def _index_by_partition(
    sorted_df: DataFrame, index_col: str, materializer: Materializer
) -> DataFrame:
    """Number rows within each sorted partition, then add the row count of earlier partitions."""
    materialized_df = materializer(
        sorted_df.withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, PARTITION_ROW_BITS).cast("int")
    sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate((sizes.get(index, 0) for index in range(max(sizes))), initial=0)
    )
    return materialized_df.withColumn(
        index_col,
        F.get(F.lit(offsets), partition_id) + F.col(index_col) % 2**PARTITION_ROW_BITS,
    )
