"""Dataset catalog: what each column of the inputs and outputs holds.

Each dataset is profiled by one aggregate (its row count and a NULL count per column),
and that single row is unpivoted into one row per column together with the schema's
type and nullability, so no data moves to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_COLUMNS = ["dataset", "column_name", "data_type", "nullable", "row_count", "null_count", "description"]


def describe_dataset(
    name: str, df: DataFrame, descriptions: dict[str, str] | None = None, by: tuple[str, ...] = ()
) -> DataFrame:
    descriptions = descriptions or {}
    fields = [f for f in df.schema.fields if f.name not in by]
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(f.nullable).alias("nullable"),
                F.col(f"_n{i}").alias("null_count"),
                F.lit(descriptions.get(f.name)).cast("string").alias("description"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(*by, F.lit(name).alias("dataset"), F.col("_rows").alias("row_count"), F.inline(entries)).select(
        *CATALOG_COLUMNS, *by
    )


def column_catalog(
    datasets: dict[str, DataFrame], descriptions: dict[str, dict[str, str]] | None = None, by: tuple[str, ...] = ()
) -> DataFrame:
    """One row per dataset and column (and value of ``by``): type, nullability, row and NULL counts, meaning."""
    descriptions = descriptions or {}
    parts = [describe_dataset(name, df, descriptions.get(name), by) for name, df in datasets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
