"""Comparing a table's schema with versioned schema contracts.

Both sides are data: the contracts are rows of ``(contract_id, version, fields)`` and
the table's schema is one array of ``(name, type, nullable)``.  The schema is attached to
every contract row and compared with higher-order array functions, so the check is a
projection over the contracts table with no join between findings.

Rules: names match case-sensitively and order is ignored; types are compared as text,
so ``long`` is not ``bigint`` and a NULL contract type never matches; nullability must
be equal in both directions; extra columns are reported but do not fail the check; a
contract without fields lists every column as extra; a NULL version reads ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.schemas import LOG_FIELD_ORDER

FIELD_TYPE = "struct<name:string,type:string,nullable:boolean>"
FIELDS_TYPE = f"array<{FIELD_TYPE}>"


def schema_fields_literal(schema: T.StructType) -> Column:
    """A StructType as an array of (name, Spark simple type name, nullable)."""
    items = [
        F.struct(
            F.lit(f.name).alias("name"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.lit(f.nullable).alias("nullable"),
        )
        for f in schema.fields
    ]
    return F.array(*items).cast(FIELDS_TYPE)


def schema_fields_from_table(schema_table: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row (for each value of ``by``) holding ``table_fields`` from a (field, data_type, nullable) table.

    Fields are ordered as log columns usually are: known log fields first, then the rest
    by name.  The array is as long as the schema is wide.
    """
    known = F.array(*[F.lit(n) for n in LOG_FIELD_ORDER])
    pos = F.array_position(known, F.col("field"))
    rank = F.when(pos > 0, pos).otherwise(F.lit(len(LOG_FIELD_ORDER) + 1))
    entry = F.struct(
        rank.alias("rank"),
        F.col("field").alias("name"),
        F.col("data_type").alias("type"),
        F.col("nullable").alias("nullable"),
    )
    ordered = F.array_sort(F.collect_list(entry))
    return schema_table.groupBy(*by).agg(
        F.transform(ordered, lambda e: F.struct(e["name"].alias("name"), e["type"].alias("type"), e["nullable"].alias("nullable")))
        .cast(FIELDS_TYPE)
        .alias("table_fields")
    )


def _with_table_fields(contracts: DataFrame, table_fields: Column | DataFrame) -> DataFrame:
    if isinstance(table_fields, DataFrame):
        # A one-row frame holding the schema: broadcast it next to the contracts.
        return contracts.join(F.broadcast(table_fields), how="inner")
    return contracts.withColumn("table_fields", table_fields)


def _match(fields: Column, name: Column) -> Column:
    return F.filter(fields, lambda t: t["name"] == name)


def _compared(contracts: DataFrame, table_fields: Column | DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    base = _with_table_fields(contracts, table_fields)
    cf = F.coalesce(F.col("fields"), F.array().cast(FIELDS_TYPE))
    tf = F.col("table_fields")

    def in_table(c: Column) -> Column:
        return F.exists(tf, lambda t: t["name"] == c["name"])

    def in_contract(t: Column) -> Column:
        return F.exists(cf, lambda c: c["name"] == t["name"])

    def table_field(c: Column) -> Column:
        return F.element_at(_match(tf, c["name"]), 1)

    return base.select(
        *keep,
        "contract_id",
        F.coalesce(F.col("version"), F.lit("unknown")).alias("version"),
        F.filter(cf, lambda c: ~in_table(c)).alias("_missing"),
        F.filter(tf, lambda t: ~in_contract(t)).alias("_extra"),
        F.filter(cf, lambda c: in_table(c) & ~table_field(c)["type"].eqNullSafe(c["type"])).alias("_type_mm"),
        F.filter(cf, lambda c: in_table(c) & ~table_field(c)["nullable"].eqNullSafe(c["nullable"])).alias("_null_mm"),
        tf.alias("_tf"),
    )


def _finding(field: Column, issue: str, expected: Column, actual: Column) -> Column:
    return F.struct(
        field.alias("field"),
        F.lit(issue).alias("issue"),
        expected.cast("string").alias("expected"),
        actual.cast("string").alias("actual"),
    )


def schema_contract_diff(contracts: DataFrame, table_fields: Column | DataFrame) -> DataFrame:
    """One row per finding per contract: missing, extra, type_mismatch, nullable_mismatch.

    ``table_fields`` is :func:`schema_fields_literal` of a DataFrame's schema, or the
    one-row frame of :func:`schema_fields_from_table`.  Contracts without findings give
    no rows.
    """
    cmp = _compared(contracts, table_fields)
    null_str = F.lit(None).cast("string")

    def tfield(c: Column) -> Column:
        return F.element_at(_match(F.col("_tf"), c["name"]), 1)

    findings = F.concat(
        F.transform("_missing", lambda c: _finding(c["name"], "missing", c["type"], null_str)),
        F.transform("_extra", lambda t: _finding(t["name"], "extra", null_str, t["type"])),
        F.transform("_type_mm", lambda c: _finding(c["name"], "type_mismatch", c["type"], tfield(c)["type"])),
        F.transform(
            "_null_mm", lambda c: _finding(c["name"], "nullable_mismatch", c["nullable"], tfield(c)["nullable"])
        ),
    )
    return cmp.select("contract_id", "version", F.inline(findings))


def schema_summary(contracts: DataFrame, table_fields: Column | DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per contract: version, schema_ok and the field names of each kind of finding.

    ``schema_ok`` fails on missing, mistyped or wrongly nullable fields; extra fields
    pass.  Missing and mismatched names are in contract order, extra names in table
    column order.  The columns ``keep`` of ``contracts`` are carried through.
    """
    cmp = _compared(contracts, table_fields, keep)

    def names(c: str) -> Column:
        return F.transform(c, lambda f: f["name"])

    return cmp.select(
        *keep,
        "contract_id",
        F.col("version").alias("schema_version"),
        ((F.size("_missing") == 0) & (F.size("_type_mm") == 0) & (F.size("_null_mm") == 0)).alias("schema_ok"),
        names("_missing").alias("missing_fields"),
        names("_extra").alias("extra_fields"),
        names("_type_mm").alias("type_mismatch_fields"),
        names("_null_mm").alias("nullable_mismatch_fields"),
    )
