"""Templates behind log messages, where the variable parts are words of any form.

The words that a message shares with others of its kind are more frequent than those that vary. So the
words of each message are put in order of how often they stand at that place, and messages of equal
length form a tree of these orders. Where a branch goes on with many different words, what follows
varies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.plans.workspace import fresh_output_dir

VARIABLE = "<*>"
#: Different words from which a place counts as variable.
LEAST_VALUES = 20


def message_templates(spark: SparkSession, messages: DataFrame, least_values: int = LEAST_VALUES) -> DataFrame:
    """Each different ``text`` of ``messages`` with its ``log_count`` and its one ``template``.

    Words are what stands between spaces. A template has as many words as its texts and equals them in all
    but the variable ones, ``<*>``. Words that vary between fewer than ``least_values`` values keep a
    template each. NULL texts are left out; a text without words has an empty template.
    """
    at = fresh_output_dir(spark, "message_templates")
    words = F.filter(F.split("text", " "), lambda w: w != "")
    counted = messages.where("text IS NOT NULL").groupBy("text").agg(F.count("*").alias("log_count"))
    counted.select("text", "log_count", F.md5("text").alias("id"), words.alias("words")).write.parquet(f"{at}/texts")
    texts = spark.read.parquet(f"{at}/texts")

    place = ["size", "place", "word"]
    cells = texts.select("id", "log_count", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    seen = cells.groupBy(*place).agg(F.sum("log_count").alias("seen"))
    step = F.struct((-F.col("seen")).alias("order"), "place", "word")
    cells.join(seen, place).groupBy("id").agg(F.array_sort(F.collect_list(step)).alias("path")).write.parquet(f"{at}/paths")
    paths = spark.read.parquet(f"{at}/paths")

    # A node of the tree is known by a hash of the words on the way to it; the first holds all texts of one length.
    below = lambda nodes, s: F.concat(nodes, F.array(F.xxhash64(F.element_at(nodes, -1), s.place, s.word)))
    nodes = F.aggregate("path", F.array(F.xxhash64(F.size("path"))), below)
    steps = paths.select("id", F.posexplode(F.arrays_zip(F.slice(nodes, 1, F.size("path")).alias("node"), F.col("path").alias("next"))).alias("depth", "step"))
    # Kinds of message differ in their first word, so there only rare words can be variable.
    steps = steps.select("id", "depth", "step.node", "step.next.*").where((F.col("depth") > 0) | (-F.col("order") < least_values))
    wide = steps.select("node", "place", "word").distinct().groupBy("node").count().where(F.col("count") >= least_values).select("node")
    constant = steps.join(wide, "node", "left_semi").groupBy("id").agg(F.min("depth").alias("n_constant"))

    places = F.transform(F.slice("path", 1, F.coalesce("n_constant", F.size("path"))), lambda s: s.place)
    word = lambda w, i: F.when(F.array_contains("places", i), w).otherwise(F.lit(VARIABLE))
    found = texts.join(paths, "id", "left").join(constant, "id", "left").withColumn("places", places)
    return found.select("text", "log_count", F.array_join(F.transform("words", word), " ").alias("template"))


def with_templates(rows: DataFrame, templates: DataFrame) -> DataFrame:
    """``rows`` with the ``template`` of their ``text``, as :func:`message_templates` found it."""
    return rows.join(templates.select("text", "template"), "text", "left")
