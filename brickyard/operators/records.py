"""Typed records: conform a DataFrame to a declared schema, and map records with pandas.

``conform`` is the DataFrame form of a typed record class: every column is
cast to its declared type, required fields fail the job when NULL, and
optional fields take defaults.  ``map_records`` runs a user function over
Arrow batches (``mapInPandas``) for logic the built-in expressions cannot
express; prefer column expressions whenever they can.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: str | StructType, required: Sequence[str] = (),
            defaults: dict | None = None) -> DataFrame:
    """Columns of ``schema`` in order, cast, with required fields enforced and defaults filled."""
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    defaults = defaults or {}
    cols = []
    for field in target.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.name in required:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"required field {field.name} is NULL"))).otherwise(c)
        elif field.name in defaults:
            c = F.coalesce(c, F.lit(defaults[field.name]).cast(field.dataType))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def map_records(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to each Arrow batch as a pandas DataFrame; the result must match ``schema``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)
