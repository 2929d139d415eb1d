"""Bring a table written under an older schema up to a current one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def evolve_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the schema's missing columns as NULL; keep every existing column as is.

    Existing columns keep their position, name, type and values, extra ones
    included; added columns follow in the schema's order.  Names match
    exactly, so a renamed column is not taken for its new name.
    """
    present = set(df.columns)
    added = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in present]
    return df.select(*df.columns, *added)
