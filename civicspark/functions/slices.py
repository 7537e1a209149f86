"""Arrow functions over long documents that hold few documents, parsed or not, and few results at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_ROWS = 64
BATCH_BYTES_CONF, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def small_batches(spark: SparkSession | None = None) -> None:
    """Have Spark hand documents to Python a few megabytes at a time, unless the session sets a size of its own.

    Without ``spark`` this is for the active session, which a thread or a new session may not have as its own.

    By default a batch grows with the table up to 64 MB, and each Python worker holds two of them.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is not None and BATCH_BYTES_CONF not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def in_slices(convert: Callable[[pa.Array], pa.Array]) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """``convert`` for use in an Arrow UDF, called for ``SLICE_ROWS`` rows at a time.

    A batch has many documents. Results leave slice by slice, so memory doesn't grow with the batch.
    """

    def convert_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                yield convert(batch.slice(start, SLICE_ROWS))

    return convert_all
