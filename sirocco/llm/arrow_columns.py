"""Adding columns computed from Arrow batches, without moving rows between tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Rows handled at once, which bounds the Python objects alive in a task.
SLICE_ROWS = 1000
# Code points or bytes of texts worked on together, where work takes many times their memory; a longer text is alone.
GROUP_SIZE = 1 << 20


def groups(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and following row of neighbours with together at most ``GROUP_SIZE``, or of one larger row."""
    total, at = np.cumsum(sizes), 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + GROUP_SIZE, "right")))
        yield at, to
        at = to


def encoded(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null gives no bytes."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def boxed(df: DataFrame, text: str) -> DataFrame:
    """``row, text``: the other columns as one struct, so that no added column can clash with them."""
    others = [df[f"`{x}`"] for x in df.columns if x != text]
    return df.select(F.struct(F.lit(0).alias(""), *others).alias("row"), df[f"`{text}`"].alias("text"))


def unboxed(df: DataFrame, like: DataFrame, text: str) -> DataFrame:
    """The columns of ``like`` from what ``boxed`` made of it, with the text as it is now."""
    return df.select(*(F.col("text" if x == text else f"row.`{x}`").alias(x) for x in like.columns))


def with_computed(df: DataFrame, inputs: list[str], added: str, start: Callable[[], Callable]) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``.

    ``start`` runs once per task and returns a function from the input columns of
    a batch to one list or Arrow array per added column. Added columns replace
    existing ones of the same name, in any case.
    """
    new = T.StructType.fromDDL(added)
    taken = {x.lower() for x in new.names}
    kept = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in taken]
    read = [df.columns.index(x) for x in inputs]
    schema = T.StructType([df.schema.fields[i] for i in kept] + new.fields)
    names = schema.names
    from pyspark.sql.pandas.types import to_arrow_type

    kinds = [to_arrow_type(f.dataType) for f in new.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, b.num_rows, SLICE_ROWS)):
            made = compute(*(batch.column(i) for i in read))
            arrays = [x.cast(k) if isinstance(x, pa.Array) else pa.array(x, k) for x, k in zip(made, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + arrays, names)

    return df.mapInArrow(run, schema)
