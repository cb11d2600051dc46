"""Merkle manifest of a dataset: one hash for all of it, and a short proof for every row."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratalog.llm.tables import work_table

#: Nodes that are hashed together into one node of the next level.
FANOUT = 16

#: Levels that one part of a tree climbs by itself: a part has up to FANOUT ** PART_LEVELS rows.
PART_LEVELS = 3

PROOF = "array<struct<left:string,right:string>>"

_HEX = 64


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_hash(*columns: Column | str) -> Column:
    """SHA-256 of a row's values, each with its length in front, so that no two rows read the same (null: ``-``)."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                             for x in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a row's hash and its proof lead to; another row gives another root."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_text(proof: Column) -> Column:
    """All hashes of a proof, level by level and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add every row's ``_place`` in its group (from 0) and the group's number of ``_rows``.

    Rows are sorted by range over all tasks. Only how many rows of a group each task has is
    summed up, so a group may be as large as the whole table.
    """
    in_order = work_table(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                          .withColumn("_number", F.monotonically_increasing_id()), "manifest-order")
    # The number's high bits are the task's.
    in_order = in_order.withColumn("_task", F.shiftright("_number", 33))
    counts = in_order.groupBy(group, "_task").agg(F.min("_number").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                            F.sum("_n").over(whole).alias("_rows"))
    return (in_order.join(offsets, [group, "_task"]).withColumn("_place", F.col("_number") + F.col("_shift"))
            .drop("_number", "_task", "_shift"))


def _levels(leaves: list[str], is_whole: bool, height: int) -> list[list[str]]:
    """The nodes of every level of a part, from its leaves up to its single top node.

    A part of a larger tree always climbs ``height`` levels, a whole tree only to its root.
    """
    levels = [leaves]
    while len(levels[-1]) > 1 if is_whole else len(levels) <= height:
        nodes = levels[-1]
        levels.append([_hash("".join(nodes[i:i + FANOUT])) for i in range(0, len(nodes), FANOUT)])
    return levels


def _in_order(part: pa.Table, height: int) -> tuple[pa.Table, list[list[str]]]:
    part = part.sort_by("_place")
    return part, _levels(part.column("_leaf").to_pylist(), part.column("_rows")[0].as_py() <= FANOUT**height, height)


def _exchange(parts: DataFrame) -> DataFrame:
    """One round of the exchange: every part learns its node's siblings and hashes their parent itself.

    The parts below one node are its members. Members in the same seat of up to ``FANOUT``
    sibling nodes meet; where a node has fewer members than another, they take several seats.
    So no group has more than ``FANOUT`` rows, and nothing has to be sent back down.
    """
    parts = parts.withColumn("run", F.floor(F.col("node") / FANOUT))
    seats = parts.groupBy("tree", "run").agg(F.max("members").alias("seats"))
    own = F.struct("source_key", "part", "member", "subroot", "proof")
    met = (parts.join(seats, ["tree", "run"])
           .withColumn("seat", F.explode(F.expr("sequence(member, seats - 1, members)")))
           .groupBy("tree", "run", "seat", "nodes")
           .agg(F.array_sort(F.collect_list(F.struct("node", "members", "hash", F.when(F.col("seat") == F.col("member"), own)
                                                     .alias("own")))).alias("met")))
    join = lambda nodes: F.array_join(F.transform(nodes, lambda x: x["hash"]), "")
    is_root = F.col("nodes") == 1
    one = F.col("one")
    earlier = F.filter("met", lambda x: x["node"] < one["node"])
    step = F.struct(join(earlier).alias("left"), join(F.filter("met", lambda x: x["node"] > one["node"])).alias("right"))
    count = lambda nodes: F.aggregate(nodes, F.lit(0).cast("long"), lambda total, x: total + x["members"])
    return (met.withColumn("parent", F.when(is_root, F.col("met")[0]["hash"]).otherwise(F.sha2(join(F.col("met")), 256)))
            .withColumn("one", F.explode(F.filter("met", lambda x: x["own"].isNotNull())))
            .select("one.own.source_key", "one.own.part", "tree", F.col("run").alias("node"),
                    F.ceil(F.col("nodes") / FANOUT).alias("nodes"), (count(earlier) + one["own"]["member"]).alias("member"),
                    count(F.col("met")).alias("members"), F.col("parent").alias("hash"), "one.own.subroot",
                    F.when(is_root, one["own"]["proof"]).otherwise(F.concat(one["own"]["proof"], F.array(step))).alias("proof")))


def _climbed(parts: DataFrame) -> DataFrame:
    """Exchange until every tree has only its root; each round makes the trees ``FANOUT`` times smaller."""
    parts = work_table(parts, "manifest-parts")
    while (parts.agg(F.max("nodes")).first()[0] or 1) > 1:
        parts = work_table(_exchange(parts), "manifest-parts")
    return parts


def merkle_proofs(leaves: DataFrame, source: str = "source", order: Sequence[str] = ("doc_id",),
                  part_levels: int = PART_LEVELS) -> DataFrame:
    """Build the hash tree of a dataset and give every row its proof.

    ``leaves`` has a column ``leaf``, the hash of each row (see :func:`row_hash`). The leaves
    of one ``source`` stand by ``order``, then by their hash, nulls first. Every ``FANOUT``
    neighbours are hashed into one node, level by level, until one is left: the source's
    ``subroot``. The subroots, by source (null first, then by UTF-8 bytes), form one more
    tree with the ``root`` of the dataset.

    A source is cut into aligned parts of ``FANOUT ** part_levels`` rows, each of which builds its own subtree. The
    parts then exchange their top nodes in rounds, a butterfly: in each one, 16 aligned groups
    of parts swap nodes, and all hash the common parent, so every part gathers the upper
    steps of its rows' proofs on the way up.

    Returns all columns of ``leaves`` with ``subroot``, ``root`` and ``proof`` added or
    replaced. The proof has the hashes ``left`` and ``right`` of the node at each level; a
    lone row has none. Repeated rows are leaves of their own, in any order among themselves.
    Null sources are one source. An empty table gives an empty result.
    """
    kept = leaves.drop("subroot", "root", "proof")
    keys = [f"_key{i}" for i in range(len(order))]
    rows = work_table(leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("_source"),
        *[F.col(name).alias(key) for name, key in zip(order, keys, strict=True)], F.col("leaf").alias("_leaf"),
        F.monotonically_increasing_id().alias("_tie"), F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("_row")),
        "manifest-leaves")
    placed = (numbered(rows, "_source", *keys, "_leaf", "_tie")
              .select("_source", F.floor(F.col("_place") / FANOUT**part_levels).alias("_part"), "_place", "_rows", "_leaf", "_row"))

    def top_node(part: pa.Table) -> pa.Table:
        part, levels = _in_order(part, part_levels)
        return pa.table({"source_key": part.column("_source")[:1], "part": part.column("_part")[:1],
                         "rows": part.column("_rows")[:1], "hash": pa.array(levels[-1])})

    tops = work_table(placed.groupBy("_source", "_part").applyInArrow(
        top_node, "source_key string, part long, rows long, hash string"), "manifest-tops")
    n_parts = F.ceil(F.col("rows") / FANOUT**part_levels)
    parts = _climbed(tops.select("source_key", "part", F.col("source_key").alias("tree"), F.col("part").alias("node"),
                                 n_parts.alias("nodes"), F.lit(0).cast("long").alias("member"),
                                 F.lit(1).cast("long").alias("members"), "hash", F.lit(None).cast("string").alias("subroot"),
                                 F.array().cast(PROOF).alias("proof")))
    sources = numbered(parts.select(F.lit("").alias("tree"), "source_key").distinct(), "tree", "source_key")
    parts = _climbed(parts.drop("tree", "node", "nodes").join(sources, "source_key").select(
        "source_key", "part", "tree", F.col("_place").alias("node"), F.col("_rows").alias("nodes"), "member", "members",
        "hash", F.col("hash").alias("subroot"), "proof"))

    def prove(part: pa.Table, upper: pa.Table) -> pa.Table:
        part, levels = _in_order(part, part_levels)
        runs = [["".join(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)] for nodes in levels[:-1]]
        above = upper.column("proof")[0].as_py()
        left, right = [], []
        for at in range(part.num_rows):
            for run in runs:
                at, place = divmod(at, FANOUT)
                left.append(run[at][:place * _HEX])
                right.append(run[at][(place + 1) * _HEX:])
            left += [step["left"] for step in above]
            right += [step["right"] for step in above]
        steps = len(runs) + len(above)
        proof = pa.ListArray.from_arrays(pa.array(range(0, steps * part.num_rows + 1, steps) if steps else [0] * (part.num_rows + 1),
                                                  pa.int32()),
                                         pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())],
                                                                    names=["left", "right"]))
        same = lambda name: pa.array([upper.column(name)[0].as_py()] * part.num_rows, pa.string())
        return pa.table({"_row": part.column("_row"), "subroot": same("subroot"), "root": same("hash"), "proof": proof})

    schema = T.StructType([T.StructField("_row", kept.schema), *T.StructType.fromDDL(
        f"subroot string, root string, proof {PROOF}").fields])
    upper = parts.select("source_key", "part", "subroot", "hash", "proof")
    return (placed.groupBy("_source", "_part").cogroup(upper.groupBy("source_key", "part")).applyInArrow(prove, schema)
            .select("_row.*", "subroot", "root", "proof"))
