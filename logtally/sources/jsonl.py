"""Landed JSON-lines logs: schema inference, parsing and corrupt-line handling.

Each line is parsed once into a VARIANT map (``try_parse_json``), which keeps the JSON
type of every value.  That gives exact control over the rules a log reader needs:

* blank lines produce no row;
* a line that is not one complete JSON object keeps its text in ``corrupt_line`` and
  has every field NULL, so bad input stays visible instead of failing the read; text
  after the object, a second object and an object that repeats a key are such lines;
* an absent key and a JSON ``null`` both read as NULL;
* with an inferred schema a key is ``bigint`` when all its non-null values are integers
  and ``string`` otherwise (non-string values keep their JSON text);
* with a declared schema a value of another JSON type reads as NULL.

Inference is one distributed aggregate over the keys of all lines; only the per-key
summary, whose size is the width of the schema, reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.logtime import valid_log_time_text
from logtally.schemas import LOG_FIELD_ORDER

_BLANK_LINE = r"^\s*$"


# Stands after a line's only value when it is parsed; the parser itself ignores what follows a value.
_LINE_END = "end of line 5f0c2d6e"


def parse_document(line: str | Column = "line") -> Column:
    """The line parsed once into a VARIANT: an array of its value and a mark for its end."""
    line = F.col(line) if isinstance(line, str) else line
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{_LINE_END}"]')))


def object_of(doc: str | Column) -> Column:
    """The object of a parsed line as ``map<string, variant>``; NULL if the line is not just one."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    whole = F.try_variant_get(doc, "$[1]", "string") == F.lit(_LINE_END)
    return F.when(whole, F.try_variant_get(doc, "$[0]", "map<string,variant>"))


def with_objects(lines: DataFrame, keep: tuple[str, ...] = (), line_col: str = "line", obj_col: str = "_obj") -> DataFrame:
    """The columns ``keep`` and each line's top-level JSON object (see :func:`object_of`).

    The parsed line has a projection of its own, as it is used twice: Spark would otherwise
    parse each line again for each use.
    """
    parsed = lines.select(*keep, parse_document(line_col).alias("_doc"))
    return parsed.select(*keep, object_of("_doc").alias(obj_col))


def non_blank_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Drop NULL, empty and whitespace-only lines, which carry no record."""
    return lines.where(F.col(line_col).isNotNull() & ~F.col(line_col).rlike(_BLANK_LINE))


def _field_entries(objects: DataFrame, obj_col: str) -> DataFrame:
    """One row per key of each parsed object, plus one marker row (field NULL) per object."""
    marker = F.array(
        F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value"))
    )
    return (
        objects.select(F.col(obj_col).alias("obj"))
        .where(F.col("obj").isNotNull())
        .select(F.inline(F.concat(marker, F.map_entries("obj"))))
    )


def infer_schema_table(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Schema implied by the parsed lines: one row per distinct key.

    Columns: field, data_type (bigint or string), nullable (always true), present_lines
    (lines holding the key, even as null) and null_values (lines where it is absent or
    null).  Lines that do not parse add no keys.
    """
    return schema_table_of_objects(with_objects(non_blank_lines(lines, line_col), line_col=line_col))


def schema_table_of_objects(objects: DataFrame, obj_col: str = "_obj") -> DataFrame:
    """:func:`infer_schema_table` of already parsed objects."""
    entries = _field_entries(objects, obj_col)
    non_null = ~F.is_variant_null("value")
    per_key = entries.groupBy(F.col("key").alias("field")).agg(
        F.count(F.lit(1)).alias("present_lines"),
        F.count_if(non_null).alias("non_null"),
        F.count_if(non_null & (F.schema_of_variant("value") != F.lit("BIGINT"))).alias("non_integer"),
    )
    # The aggregate has one row per key plus the marker row, so this window is as small
    # as the schema.
    everything = Window.partitionBy()
    object_lines = F.max(F.when(F.col("field").isNull(), F.col("present_lines"))).over(everything)
    return (
        per_key.withColumn("object_lines", F.coalesce(object_lines, F.lit(0)))
        .where(F.col("field").isNotNull())
        .select(
            "field",
            F.when((F.col("non_null") > 0) & (F.col("non_integer") == 0), F.lit("bigint"))
            .otherwise(F.lit("string"))
            .alias("data_type"),
            F.lit(True).alias("nullable"),
            "present_lines",
            (F.col("object_lines") - F.col("non_null")).alias("null_values"),
        )
    )


FILE_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("present_lines", T.LongType(), True),
        T.StructField("non_null", T.LongType(), True),
        T.StructField("non_integer", T.LongType(), True),
        T.StructField("latest_time", T.StringType(), True),
    ]
)


SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        *[T.StructField(name, T.StringType(), True) for name in LOG_FIELD_ORDER],
        T.StructField(
            "keys",
            T.ArrayType(T.StructType([T.StructField("key", T.StringType(), True), T.StructField("integer", T.BooleanType(), True)])),
            True,
        ),
    ]
)


def snapshot_of_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Each landed line parsed once, in columns that do not depend on what the lines hold.

    The known log fields are text.  ``keys`` lists every key of the line's object and whether
    its value is an integer (NULL for a null value); it is NULL if the line is not an object.
    Blank lines are kept too, so that every file with a line is known to have been read.
    """
    obj = F.col("_obj")

    def entry(e: Column) -> Column:
        integer = F.when(~F.is_variant_null(e["value"]), F.schema_of_variant(e["value"]) == F.lit("BIGINT"))
        return F.struct(e["key"].alias("key"), integer.alias("integer"))

    return (
        with_objects(lines, ("file_name", "line_no", "arrived_at"), line_col)
        .select(
            "file_name",
            "line_no",
            "arrived_at",
            *[F.try_variant_get(obj[name], "$", "string").alias(name) for name in LOG_FIELD_ORDER],
            F.transform(F.map_entries(obj), entry).alias("keys"),
        )
    )


def summarize_files(snapshot: DataFrame) -> DataFrame:
    """Per landed file, what schema inference and batch selection need to know.

    One row per (file, key) with the lines holding the key, its non-null values and its
    non-integer values, plus one row per file with key NULL holding the parsed lines and
    the file's latest valid log time.  Summaries of different files add up, so the schema
    of any set of files is an aggregate of their summaries, and a file whose latest time is
    not after a watermark holds no row of that batch.
    """
    marker = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("boolean").alias("integer")))
    keys = F.coalesce(F.concat(marker, F.col("keys")), marker)
    entries = snapshot.select(
        "file_name", F.col("keys").isNotNull().alias("parsed"), valid_log_time_text("timestamp").alias("time"), F.inline(keys)
    )
    return entries.groupBy("file_name", "key").agg(
        F.count_if("parsed").alias("present_lines"),
        F.count("integer").alias("non_null"),
        F.count_if(~F.col("integer")).alias("non_integer"),
        F.max(F.when(F.col("key").isNull(), F.col("time"))).alias("latest_time"),
    )


def schema_table_of_summaries(summaries: DataFrame) -> DataFrame:
    """The schema all summarized files imply, by the same rules as :func:`infer_schema_table`:
    one row per key with field, data_type and nullable."""
    integers = (F.sum("non_null") > 0) & (F.sum("non_integer") == 0)
    return (
        summaries.where(F.col("key").isNotNull())
        .groupBy(F.col("key").alias("field"))
        .agg(F.when(integers, F.lit("bigint")).otherwise(F.lit("string")).alias("data_type"))
        .withColumn("nullable", F.lit(True))
    )


def order_fields(names: list[str]) -> list[str]:
    """Known log fields in their usual order, then any other keys ascending."""
    known = [n for n in LOG_FIELD_ORDER if n in names]
    return known + sorted(n for n in names if n not in LOG_FIELD_ORDER)


def infer_log_schema(lines: DataFrame, line_col: str = "line") -> T.StructType:
    """Infer a nullable StructType from all lines (one aggregate, schema-sized result)."""
    return schema_of_table(infer_schema_table(lines, line_col))


def schema_of_table(schema_table: DataFrame) -> T.StructType:
    """The StructType of an inferred schema table, fields in the usual log order."""
    rows = schema_table.select("field", "data_type").collect()
    types = {r["field"]: r["data_type"] for r in rows}
    return T.StructType(
        [
            T.StructField(name, T.LongType() if types[name] == "bigint" else T.StringType(), True)
            for name in order_fields(list(types))
        ]
    )


def with_standard_fields(schema: T.StructType) -> T.StructType:
    """The standard log fields with the types they have in ``schema``, text where it lacks them.

    Every report over parsed lines so has the same columns, whatever keys the lines happened
    to hold.  The time is always text.
    """
    types = {f.name: f.dataType for f in schema.fields if f.name != "timestamp"}
    return T.StructType([T.StructField(n, types.get(n, T.StringType()), True) for n in LOG_FIELD_ORDER])


def _field_value(obj: Column, field: T.StructField, strict: bool) -> Column:
    value = obj[field.name]
    dtype = field.dataType
    if isinstance(dtype, T.StringType):
        read = F.try_variant_get(value, "$", "string")
        if strict:
            return F.when(F.schema_of_variant(value) == F.lit("STRING"), read)
        return read
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        read = F.try_variant_get(value, "$", dtype.simpleString())
        if strict:
            return F.when(F.schema_of_variant(value) == F.lit("BIGINT"), read)
        return read
    return F.try_variant_get(value, "$", dtype.simpleString())


def fields_from_objects(
    objects: DataFrame,
    schema: T.StructType,
    keep: tuple[str, ...] = ("file_name", "line_no"),
    strict: bool = False,
    corrupt_col: str | None = "corrupt_line",
    obj_col: str = "_obj",
    line_col: str = "line",
) -> DataFrame:
    """Typed log columns from already parsed objects (see :func:`parse_log_lines`)."""
    obj = F.col(obj_col)
    carried = [c for c in keep if c in objects.columns]
    fields = [_field_value(obj, f, strict).cast(f.dataType).alias(f.name) for f in schema.fields]
    extra = [F.when(obj.isNull(), F.col(line_col)).alias(corrupt_col)] if corrupt_col else []
    return objects.select(*carried, *fields, *extra)


def parse_log_lines(
    lines: DataFrame,
    schema: T.StructType | None = None,
    line_col: str = "line",
    keep: tuple[str, ...] = ("file_name", "line_no"),
    strict: bool = False,
    corrupt_col: str | None = "corrupt_line",
) -> DataFrame:
    """Parse landed lines into log columns.

    ``schema`` None infers it from all lines first (one extra aggregate).  ``strict``
    reads a value of another JSON type than declared as NULL, as a declared contract
    requires; otherwise non-string values of string fields keep their JSON text.
    ``keep`` names input columns carried through (file name, line number, arrival).
    """
    if schema is None:
        schema = infer_log_schema(lines, line_col)
    carried = [c for c in keep if c in lines.columns]
    objects = with_objects(non_blank_lines(lines, line_col), (*carried, line_col), line_col)
    return fields_from_objects(objects, schema, tuple(carried), strict, corrupt_col, "_obj", line_col)


def corrupt_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-blank lines that are not one complete JSON object, with all input columns."""
    return with_objects(non_blank_lines(lines, line_col), tuple(lines.columns), line_col).where("_obj IS NULL").drop("_obj")


def file_key_sets(
    lines: DataFrame, file_cols: tuple[str, ...] = ("file_name", "arrived_at"), line_col: str = "line"
) -> DataFrame:
    """Per file, the distinct keys present (even as null) in its parsed lines.

    ``file_cols`` identify a file (every line of a file shares them).  Keys are made
    distinct per file before they are collected, so the collected set is bounded by the
    schema width however many lines a file has.
    """
    cols = [c for c in file_cols if c in lines.columns]
    keyed = (
        with_objects(non_blank_lines(lines, line_col), tuple(cols), line_col)
        .select(*cols, F.map_keys("_obj").alias("keys"))
        .where(F.col("keys").isNotNull())
    )
    per_file = keyed.select(*cols, F.explode_outer("keys").alias("key")).distinct()
    return per_file.groupBy(*cols).agg(F.collect_set("key").alias("keys"))


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files below a folder, as the table that the log jobs take.

    ``file_name`` is the file's path below ``path``; folder names such as ``dt=2026-03-02`` are only
    part of it. ``line_no`` counts from 1, empty lines included, ``arrived_at`` is the file's
    modification time, and ``line`` the text up to the line feed, unchanged.

    Spark reads a large file in several splits, and none of them knows how many lines come
    before it. So the lines of each split are counted first, and a running sum over the splits
    of a file gives each its first number. Files are so read twice, but their text isn't moved.
    As for all of Spark's readers, files whose names begin with ``_`` or ``.`` are not data: jobs
    use such names for markers and for files that they are still writing.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toUri().getPath()
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    # Lines of one split have consecutive ids, whatever else its task reads.
    lines = files.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("_file", "_split").agg(F.count("*").alias("_lines"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_file", "_split", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    # A path is reported as a URI; the folder's own part of it has a known length.
    decoded = F.url_decode(F.replace(F.regexp_replace("_file", "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    below = F.substring(decoded, len(folder.rstrip("/")) + 2, 1 << 30)
    # One row for each split, so for every 128 MB of text by default.
    return lines.join(F.broadcast(splits), ["_file", "_split"]).select(
        below.alias("file_name"), (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "arrived_at", "line"
    )


def scan_jsonl_files(
    spark: SparkSession, path: str, schema: T.StructType | None = None, corrupt_col: str = "corrupt_line"
) -> DataFrame:
    """Read JSON-lines files with Spark's JSON reader in permissive mode.

    With ``schema`` None Spark infers it from all lines; malformed lines keep their text
    in ``corrupt_col``.  Use :func:`parse_log_lines` on a table of lines for the exact
    typing rules above.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_col)
    if schema is not None:
        if corrupt_col not in schema.fieldNames():
            schema = T.StructType(schema.fields + [T.StructField(corrupt_col, T.StringType(), True)])
        reader = reader.schema(schema)
    return reader.json(path)
