"""Columns computed from whole texts, added to the rows they belong to."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .text_arrays import text_slices


def add_text_columns(
    docs: DataFrame, text: str, keep: dict[str, Column], added: dict[str, T.DataType], compute: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` and those that ``compute`` makes from its text.

    Only the text and the columns in ``keep`` are read, so other columns may have any name."""
    ship_package(docs.sparkSession)
    names = [*keep, *added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0):
            values = [*batch.columns[1:], *compute(batch.column(0))]
            yield pa.RecordBatch.from_arrays(values, names)

    rows = docs.select(F.col(text), *[c.alias(name) for name, c in keep.items()])
    schema = T.StructType([*rows.schema.fields[1:], *(T.StructField(name, kind) for name, kind in added.items())])
    return rows.mapInArrow(run, schema)


def filter_by_text(docs: DataFrame, text: str, keep: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """The rows of ``docs``, unchanged, for whose text ``keep`` is true.

    Only the texts go to Python and only the answers come back."""
    ship_package(docs.sparkSession)

    def decide(texts: pa.Array) -> pa.Array:
        parts = text_slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]))
        return pa.concat_arrays([pa.array([], pa.bool_()), *(keep(part.column(0)) for part in parts)])

    return docs.where(F.arrow_udf(decide, T.BooleanType())(F.col(text)))
