"""Run a NumPy function over a DataFrame in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows handled at once: enough to share work between rows, few enough that
#: a batch of very long texts still fits in a small executor.
BATCH_ROWS = 512


def table_of(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """A record batch of ``columns`` in the order and the types of ``schema``."""
    arrays = [
        c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type)
        for c, f in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    df: DataFrame, fn: Callable[[pa.RecordBatch], Sequence], schema: str, rows: int = BATCH_ROWS
) -> DataFrame:
    """``fn`` applied to slices of ``rows`` rows; it returns one array per column of ``schema``."""
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield table_of(fn(batch.slice(start, rows)), arrow)

    return df.mapInArrow(run, schema)


def texts_of(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text; NULL becomes the empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]
