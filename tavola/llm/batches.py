"""New columns beside a table's own ones, which pass through Arrow untouched.

Pandas would turn whole numbers beside nulls into floating ones and so change large ids.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def with_columns(batch: pa.RecordBatch, kept: list[str], new: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*[batch[c] for c in kept], *new.values()], [*kept, *new])


def schema_with(docs: DataFrame, kept: list[str], new: str) -> StructType:
    """Schema of the ``kept`` columns of ``docs`` and then of ``new`` ones."""
    return StructType(docs.select(*kept).schema.fields + StructType.fromDDL(new).fields)
