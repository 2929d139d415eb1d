"""Columns that Python works out from a few columns, beside others that it never converts.

The other columns stay in their Arrow batches, so ids, dates and nested values
come back as they were, NULLs beside them or not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def work_out(
    rows: DataFrame, columns: Sequence[str], new: str, begin: Callable[[], Callable[..., Sequence[Sequence]]], drop: bool = False
) -> DataFrame:
    """``rows`` with the columns ``new``, a schema, in place of those with the same names.

    In each task ``begin`` makes a function that takes a list of the values of
    each of ``columns`` in a batch and returns the values of each new column.
    With ``drop``, ``columns`` don't come back.
    """
    added = StructType.fromDDL(new)
    names = [name.lower() for name in rows.columns]
    gone = {name.lower() for name in [*added.names, *(columns if drop else ())]}
    kept = [i for i, name in enumerate(names) if name not in gone]
    sources = [names.index(name.lower()) for name in columns]
    types = to_arrow_schema(added).types
    schema = StructType([*(rows.schema[i] for i in kept), *added])

    def worked_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = begin()
        for batch in filter(len, batches):
            found = [pa.array(values, kind) for values, kind in zip(work(*(batch.column(i).to_pylist() for i in sources)), types)]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *found], names=schema.names)

    return rows.mapInArrow(worked_out, schema)
