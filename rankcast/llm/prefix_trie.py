"""Shared beginnings of conversations, as a trie with one node for each distinct run of first turns.

Conversations are compared in blocks of turns. A block is known by the digest
of everything up to its start and that of everything up to its end. Where all
conversations that share a start also share the end, one row stands for all
turns of the block. Only blocks in which they part are taken apart turn by turn.

A node belongs to its smallest member. Along a conversation's path its own
nodes are the deepest ones, so what a subtree holds can be added up from its
members alone: a member's own last node is a leaf or not, and the turns that it
doesn't own are the ones that others could have saved it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankcast.llm.workers import prepare

#: Turns compared at once.
BLOCK_TURNS = 4
#: Width of the ranges of conv_id whose text is put together in one row.
ID_RANGE = 50_000
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_chars long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix trie of all conversations, one row for each node.

    turns has conv_id, turn, role and text; other columns are ignored. Turns are
    in order of turn, null first; equal numbers are in order of their content.
    A null role or text counts as empty, a null conv_id as no conversation.
    conversations (conv_id) may name more, which have no turns. Returns nothing
    if there is no conversation at all, else:

    conv_id, depth: the node's smallest member, and its number of turns (0: root)
    parent_conv_id: the parent's conv_id, null for the root
    n_convs, n_children, n_leaves: members, children, childless nodes in its subtree
    saved_chars: characters that are stored once rather than once for each member, in its subtree
    ends_sha256: of the conv_ids that end here, as rising decimal numbers joined by commas
    """
    prepare(turns.sparkSession)
    turns = turns.where("conv_id is not null")
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where("conv_id is not null"))
    blocks = _blocks(turns).checkpoint()
    units = _with_owners(_units(blocks)).checkpoint()
    paths = _along_paths(units).checkpoint()
    root = _root(ids.distinct(), blocks, paths)
    top = root.first()
    owner = F.lit(top and top.conv_id).cast("long")
    return _nodes(paths).withColumn("parent_conv_id", F.coalesce("parent_conv_id", owner)).unionByName(root)


def _blocks(turns: DataFrame) -> DataFrame:
    """conv_id, turns (depth, digest and length of each), the digests s and e at the block's start and end, and last."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    read = turns.select("conv_id", "turn", content.alias("content"), F.length(text).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "content")
    read = read.withColumn("depth", F.row_number().over(order))
    lane = [F.xxhash64(F.lit(k), "depth", "content").alias(f"h{k}") for k in (1, 2)]
    read = read.select("conv_id", "depth", "chars", *lane, F.expr(f"(depth - 1) div {BLOCK_TURNS}").alias("block"))
    blocks = read.groupBy("conv_id", "block").agg(
        F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"),
        F.array_sort(F.collect_list(F.struct("depth", "h1", "h2", "chars"))).alias("turns"))
    order = Window.partitionBy("conv_id").orderBy("block")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for k in (1, 2):
        blocks = blocks.withColumn(f"e{k}", F.bit_xor(f"x{k}").over(so_far))
    return blocks.select("conv_id", "block", "turns", F.lead("block").over(order).isNull().alias("last"),
                         *[F.col(f"e{k}").bitwiseXOR(F.col(f"x{k}")).alias(f"s{k}") for k in (1, 2)], "e1", "e2")


def _units(blocks: DataFrame) -> DataFrame:
    """Whole blocks, and single turns of the blocks in which conversations with one start part."""
    parting = (blocks.where("block > 0").groupBy("s1", "s2")
               .agg(*[f(f"e{k}").alias(f"{n}{k}") for k in (1, 2) for n, f in (("low", F.min), ("high", F.max))])
               .where("low1 != high1 or low2 != high2").select("s1", "s2", F.lit(True).alias("part")))
    later = blocks.where("block > 0").join(parting, ["s1", "s2"], "left")
    # All conversations share the first start, so it is no key to join on.
    both = later.unionByName(blocks.where("block = 0").withColumn("part", F.lit(True)))

    def digest(k: int, count: Column) -> Column:
        return F.aggregate(F.slice("turns", 1, count), F.col(f"s{k}"), lambda a, t: a.bitwiseXOR(t[f"h{k}"]))

    chars = F.transform("turns", lambda t: t.chars)
    whole = F.array(F.struct(F.col("e1"), F.col("e2"), F.element_at("turns", 1).depth.alias("first"), chars.alias("chars"), F.col("last")))
    single = F.transform("turns", lambda t, i: F.struct(
        digest(1, i + 1).alias("e1"), digest(2, i + 1).alias("e2"), t.depth.alias("first"), F.array(t.chars).alias("chars"),
        (F.col("last") & (i + 1 == F.size("turns"))).alias("last")))
    return both.select("conv_id", F.inline(F.when(F.col("part"), single).otherwise(whole)))


def _with_owners(units: DataFrame) -> DataFrame:
    """Add n (members), owner (the smallest one) and more (whether any goes on) to each unit."""
    shared = (units.groupBy("e1", "e2").agg(F.count("*").alias("n"), F.min("conv_id").alias("owner"), F.max(~F.col("last")).alias("more"))
              .where("n > 1"))
    return units.join(shared, ["e1", "e2"], "left").withColumns({
        "n": F.coalesce("n", F.lit(1)).cast("long"), "owner": F.coalesce("owner", "conv_id"), "more": F.coalesce("more", ~F.col("last"))})


def _along_paths(units: DataFrame) -> DataFrame:
    """What each conversation adds to the nodes on its path, from the deepest up."""
    up = Window.partitionBy("conv_id").orderBy(F.col("first").desc())
    own = F.col("owner") == F.col("conv_id")
    total = F.aggregate("chars", F.lit(0).cast("long"), lambda a, c: a + c)
    return units.withColumns({
        "own": own,
        "shared_chars": F.when(own, 0).otherwise(total),
        "leaf": F.max((own & F.col("last") & ~F.col("more")).cast("long")).over(up.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "child": F.coalesce(F.lag(own.cast("long")).over(up), F.lit(0).cast("long")),
        "parent_conv_id": F.lead("owner").over(up),
    }).withColumn("below", F.coalesce(F.sum("shared_chars").over(up.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long"))


def _nodes(paths: DataFrame) -> DataFrame:
    shared = paths.where("n > 1")
    sums = shared.groupBy("e1", "e2").agg(F.sum("leaf").alias("leaves"), F.sum("child").alias("children"), F.sum("below").alias("saved"))
    ends = end_digests(shared.where("last").select("e1", "e2", "conv_id"))
    columns = ["conv_id", "first", "chars", "parent_conv_id", "n", "leaves", "children", "saved", "ends"]
    nothing = F.sha2(F.lit(""), 256)
    alone = paths.where("n = 1").withColumns({
        "leaves": F.col("leaf"), "children": F.col("child"), "saved": F.lit(0).cast("long"),
        "ends": F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing)})
    joint = (shared.where("own").join(sums, ["e1", "e2"]).join(ends, ["e1", "e2"], "left").withColumn("ends", F.coalesce("ends", nothing)))
    units = alone.select(*columns).unionByName(joint.select(*columns))
    at_end = F.col("i") == F.size("chars") - 1
    rest = F.aggregate(F.slice("chars", F.col("i") + 1, F.size("chars")), F.lit(0).cast("long"), lambda a, c: a + c)
    return units.select("*", F.posexplode("chars").alias("i", "own_chars")).select(
        "conv_id", (F.col("first") + F.col("i")).cast("long").alias("depth"),
        F.when(F.col("i") > 0, F.col("conv_id")).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.when(at_end, F.col("children")).otherwise(1).alias("n_children"),
        F.col("leaves").alias("n_leaves"), (F.col("saved") + (F.col("n") - 1) * rest).alias("saved_chars"),
        F.when(at_end, F.col("ends")).otherwise(nothing).alias("ends_sha256"))


def _root(ids: DataFrame, blocks: DataFrame, paths: DataFrame) -> DataFrame:
    """The root's row; none if there is no conversation."""
    count = ids.agg(F.min("conv_id"), F.count("*")).first()
    sums = paths.where("first = 1").agg(
        F.count_if("own"), F.coalesce(F.sum("leaf"), F.lit(1)), F.coalesce(F.sum(F.col("below") + F.col("shared_chars")), F.lit(0))).first()
    silent = ids.join(blocks.where("block = 0").select("conv_id"), "conv_id", "left_anti")
    zero = F.lit(0).cast("long")
    ends = end_digests(silent.select(zero.alias("e1"), zero.alias("e2"), "conv_id")).first()
    row = (count[0], 0, None, count[1], *sums, ends.ends if ends else hashlib.sha256().hexdigest())
    return ids.sparkSession.createDataFrame([row] if count[1] else [], NODE)


def end_digests(members: DataFrame) -> DataFrame:
    """e1, e2 and the SHA-256 of the node's conv_ids in rising order, joined by commas.

    Ranges of ids become text first, in many tasks. Only that text passes in
    order through the one hash that a node with many members needs.
    """
    pieces = (members.groupBy("e1", "e2", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("piece")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, found, state = None, [], None
        for batch in batches:
            for e1, e2, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (e1, e2) == node:
                    state.update(b",")
                else:
                    if node:
                        found.append((*node, state.hexdigest()))
                    node, state = (e1, e2), hashlib.sha256()
                state.update(piece.encode())
            yield _rows(found)
            found = []
        if node:
            yield _rows([(*node, state.hexdigest())])

    return (pieces.repartition("e1", "e2").sortWithinPartitions("e1", "e2", "range").select("e1", "e2", "piece")
            .mapInArrow(digest, "e1 long, e2 long, ends string"))


def _rows(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in found], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
                                      ["e1", "e2", "ends"])
