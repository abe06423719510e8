"""Versioned schema contracts stored as a table.

A contract row is ``(contract_id, version, fields array<struct<name, type, nullable>>)``.
Contracts are metadata: a handful of rows, read whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_contract(contracts: DataFrame, contract_id: int | None = None, version: str | None = None) -> DataFrame:
    """The contract row with this id, or with this version (lowest id if repeated)."""
    if contract_id is not None:
        return contracts.where(F.col("contract_id") == F.lit(contract_id))
    first = contracts.where(F.col("version") == F.lit(version)).agg(F.min("contract_id").alias("cid"))
    return contracts.join(first, contracts["contract_id"] == first["cid"], "left_semi")


def _spark_type(name: str | None) -> T.DataType:
    if name is None:
        return T.StringType()
    try:
        return T.DataType.fromDDL(name)
    except Exception:
        return T.StringType()


def contract_schema(contracts: DataFrame, contract_id: int | None = None, version: str | None = None) -> T.StructType:
    """The contract's fields as a nullable StructType, in contract order.

    A JSON reader cannot enforce NOT NULL, so every field is declared nullable; the
    contract's own nullability is checked separately against the data's schema.
    """
    row = select_contract(contracts, contract_id, version).select("fields").first()
    if row is None:
        raise ValueError(f"no contract with id={contract_id} version={version}")
    fields = row["fields"] or []
    return T.StructType([T.StructField(f["name"], _spark_type(f["type"]), True) for f in fields])


def contract_version(contracts: DataFrame, contract_id: int) -> str:
    row = select_contract(contracts, contract_id).select("version").first()
    if row is None:
        raise ValueError(f"no contract with id={contract_id}")
    return row["version"] if row["version"] is not None else "unknown"
