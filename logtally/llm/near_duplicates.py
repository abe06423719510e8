"""Near-duplicate documents: a similarity join of shingle sets along chosen paths.

Documents descend random trees. At the root, and at every node that holds too many
documents, a few of a document's minwise tokens are chosen; the children are the groups of
documents that agree on one. Similar documents agree often, so that they meet in a small
node, where all are compared. Several independent trees bring the share of pairs that meet
to the wanted recall.

Comparisons in the nodes use short sketches and only propose groups. Each proposed group is
then compared on the full shingle sets of its texts, and only links that hold there count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.batches import bounded_slices, group_bounds, text_bytes, whole_groups
from logtally.llm.components import connected_components
from logtally.llm.groups import comparison_tasks, spanning_links
from logtally.llm.shingles import mixed, shingle_sets
from logtally.llm.storage import stored

#: Minwise tokens of a document. An estimate of similarity from them is off by 0.04 (one sigma).
TOKENS = 128
#: Documents in a node that is compared exhaustively.
NODE_ROWS = 2_000
#: Levels of a tree; what is still together after so many agreements is compared as one group.
LEVELS = 6
#: Shingles that one task compares at a time; a larger group is compared in pairs of blocks.
BLOCK_SHINGLES = 6_000_000

_MULTIPLY = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_duplicates(
    spark: SparkSession, documents: DataFrame, words: int = 5, similarity: float = 0.75, recall: float = 0.9999
) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Two documents are
    linked if the sets of their ``words``-word shingles have at least ``similarity`` of their
    union in common. Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (the smallest id that can be reached over links, its own included)
    and ``kept`` (whether that is its own).

    Documents with NULL, empty or blank text have no shingles and are linked with nothing. A
    text with fewer than ``words`` words is one shingle. Rows that share an id are one node of
    the graph, linked by what either text is linked with; rows with a NULL id are returned
    with a NULL group and not kept. An empty table gives an empty table.

    There are as many trees as ``recall`` needs for a pair at the threshold, even if all its
    nodes are crowded down to the last level.
    """
    roots = _chosen_tokens(np.arange(_trees(similarity, recall), dtype=np.uint64), similarity)
    sets = stored(
        spark,
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            lambda batches: _described(batches, words, roots),
            "doc_id long, n_shingles long, set_a long, set_b long, tokens binary, nodes array<long>",
        ),
        "near-duplicates",
    )
    # Equal sets are one member of the join, named by their smallest document.
    classes = stored(
        spark,
        sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("leader")),
        "near-duplicates",
    )
    leaders = stored(
        spark,
        sets.join(classes, (sets.set_a == classes.set_a) & (sets.set_b == classes.set_b) & (sets.doc_id == classes.leader), "left_semi")
        .select("doc_id", "n_shingles", "tokens", "nodes")
        .dropDuplicates(["doc_id", "nodes"]),
        "near-duplicates",
    )
    groups = connected_components(spark, _proposed_links(spark, leaders, similarity))
    links = _confirmed_links(spark, documents, leaders, groups, words, similarity)
    found = connected_components(spark, links.unionByName(_links_of_repeated_ids(sets, classes)))
    named = classes.join(found, classes.leader == found.node, "left").select(
        "set_a", "set_b", F.coalesce("component", "leader").alias("component_id")
    )
    return (
        sets.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(named, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def _links_of_repeated_ids(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """What joins the sets of rows that share an id."""
    repeated = sets.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1")
    return sets.join(repeated, "doc_id").join(classes, ["set_a", "set_b"]).select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))


def _trees(similarity: float, recall: float) -> int:
    """How many trees bring together the share ``recall`` of the pairs at the threshold.

    At each level a pair must agree on the token chosen, or on one of two.
    """
    second, together = min(1.0, 1 / similarity - 1), 1.0
    for _ in range(LEVELS):
        agree = similarity * together
        together = (1 - second) * agree + second * (1 - (1 - agree) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def _chosen_tokens(nodes: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For each node, one token, and a second one as often as keeps pairs at the threshold alive.

    Returns the nodes, some of them twice, and the number of the token chosen there.
    """
    draw = mixed(nodes, seed=11)
    share = (draw >> np.uint64(11)).astype(np.float64) / 2.0**53
    first = (mixed(draw, seed=12) % np.uint64(TOKENS)).astype(np.int64)
    second = (first + 1 + (mixed(draw, seed=13) % np.uint64(TOKENS - 1)).astype(np.int64)) % TOKENS
    more = share < 1 / similarity - 1
    return np.r_[nodes, nodes[more]], np.r_[first, second[more]]


def _min_tokens(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each of the hash functions."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[None, k : k + 4096] * _MULTIPLY[:, None]).min(axis=1), out=least)
    return least


def _described(batches: Iterator[pa.RecordBatch], words: int, roots: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches, "text"):
        sets = shingle_sets(*text_bytes(batch.column("text")), words)
        tokens, nodes = [], []
        for s in sets:
            least = _min_tokens(s) if len(s) else None
            tokens.append(None if least is None else (mixed(least) & np.uint64(0xFFFF)).astype(np.uint16).tobytes())
            nodes.append(None if least is None else mixed(least[roots[1]] ^ mixed(roots[0] * np.uint64(TOKENS) + roots[1].astype(np.uint64))).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.array(np.array([mixed(s, seed=3).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.array(tokens, pa.binary()),
                pa.array(nodes, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "set_a", "set_b", "tokens", "nodes"],
        )


def _proposed_links(spark: SparkSession, leaders: DataFrame, similarity: float) -> DataFrame:
    """Links that join all documents that meet in a node and look similar there."""
    least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / TOKENS)
    tokens = leaders.select("doc_id", "tokens")
    rows = leaders.select("doc_id", F.explode("nodes").alias("node"))
    links = None
    for level in range(1, LEVELS + 1):
        sizes = rows.groupBy("node").agg(F.count("*").alias("members"), F.min("doc_id").alias("first")).where("members > 1")
        met = stored(spark, rows.join(sizes, "node"), "near-duplicates")
        small = (
            met.where(F.col("members") <= NODE_ROWS)
            .select("node", "doc_id")
            .join(tokens, "doc_id")
            .repartition("node")
            .sortWithinPartitions("node", "doc_id")
            .mapInArrow(lambda batches: _similar_in_nodes(batches, least), "a long, b long")
        )
        links = small if links is None else links.unionByName(small)
        large = met.where(F.col("members") > NODE_ROWS)
        if large.isEmpty():
            break
        if level == LEVELS:
            links = links.unionByName(large.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
            break
        rows = large.select("node", "doc_id").join(tokens, "doc_id").mapInArrow(lambda batches: _branched(batches, similarity), "doc_id long, node long")
    return links


def _branched(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Each document's next nodes below those that it is in."""
    for batch in batches:
        if not batch.num_rows:
            continue
        nodes = batch.column("node").to_numpy().view(np.uint64)
        values = _token_matrix(batch.column("tokens"))
        at = np.arange(len(nodes), dtype=np.int64)
        parents, choice = _chosen_tokens(nodes, similarity)
        more = len(parents) - len(nodes)
        draw = (mixed(nodes, seed=11) >> np.uint64(11)).astype(np.float64) / 2.0**53
        at = np.r_[at, at[draw < 1 / similarity - 1]] if more else at
        child = mixed(parents ^ mixed(choice.astype(np.uint64) * np.uint64(1 << 16) + values[at, choice]), seed=17)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(at)), pa.array(child.view(np.int64))], ["doc_id", "node"])


def _token_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, TOKENS)


def _similar_in_nodes(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "node"):
        ids = table["doc_id"].to_numpy()
        tokens = _token_matrix(table["tokens"])
        bounds = group_bounds(table["node"].to_numpy())
        pairs = [
            a + links
            for a, b in zip(bounds[:-1], bounds[1:])
            if len(links := spanning_links(b - a, lambda i, rest: np.count_nonzero(tokens[a + rest] == tokens[a + i], axis=1) >= least * TOKENS))
        ]
        pairs = np.concatenate(pairs) if pairs else np.zeros((0, 2), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])


def _confirmed_links(spark: SparkSession, documents: DataFrame, leaders: DataFrame, groups: DataFrame, words: int, similarity: float) -> DataFrame:
    """The links within the proposed groups that hold on the full sets."""
    members = leaders.select("doc_id", "n_shingles", "tokens").join(groups, leaders.doc_id == groups.node)
    dealt = comparison_tasks(members, "n_shingles", BLOCK_SHINGLES).select("doc_id", "tokens", "task")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    return (
        texts.join(dealt, "doc_id")
        .repartition("task")
        .sortWithinPartitions("task", "doc_id")
        .mapInArrow(lambda batches: _linked(batches, words, similarity), "a long, b long")
    )


def _linked(batches: Iterator[pa.RecordBatch], words: int, similarity: float) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(_with_sets(batches, words), "task", rows=1_000):
        ids, tokens = table["doc_id"].to_numpy(), _token_matrix(table["tokens"])
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        bounds = group_bounds(table["task"].to_numpy())
        least = (similarity - 4 * math.sqrt(similarity * (1 - similarity) / TOKENS)) * TOKENS

        def similar(i: int, rest: np.ndarray, at: int) -> np.ndarray:
            hit = np.count_nonzero(tokens[at + rest] == tokens[at + i], axis=1) >= least
            for k in np.flatnonzero(hit):
                x, y = sets[at + i], sets[at + rest[k]]
                place = np.searchsorted(x, y)
                both = np.count_nonzero(x[np.minimum(place, len(x) - 1)] == y)
                hit[k] = both >= similarity * (len(x) + len(y) - both) - 1e-9
            return hit

        pairs = [a + found for a, b in zip(bounds[:-1], bounds[1:]) if len(found := spanning_links(b - a, lambda i, rest, at=a: similar(i, rest, at)))]
        pairs = np.concatenate(pairs) if pairs else np.zeros((0, 2), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])


def _with_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches, "text"):
        sets = shingle_sets(*text_bytes(batch.column("text")), words)
        yield pa.RecordBatch.from_arrays(
            [batch.column("task"), batch.column("doc_id"), batch.column("tokens"), pa.array([s.tobytes() for s in sets], pa.binary())],
            ["task", "doc_id", "tokens", "shingles"],
        )
