"""N-gram Jaccard self-join of texts by signature trees.

Documents are compared as sets of word shingles. The join is exact:

1. Documents with equal sets form a class; one member stands for all.
2. A document can only link if at most (1 - t) of its shingles occur nowhere
   else. A census of hashes, dealt out by hash range, leaves the rest out.
3. Two linked documents differ in a bounded number of shingles. If shingles are
   dealt into more parts than that, some parts are the same in both, also one
   that is not among the most frequent parts of either. Documents joined by such
   parts form blocks, which never link with each other. Neither a few shingles
   that two texts share by chance nor a passage that many quote joins them.
4. In each block, signature trees find the links. A node holds the OR of its
   members' token bitmaps and the range of their set sizes; two trees are
   descended together, and a pair of nodes is dropped once the largest overlap
   that its bitmaps and sizes allow is too small, or once all of its members
   are known to be connected. Leaf pairs are counted exactly.

A block too large for one task is dealt into chunks, and each pair of chunks is
joined on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankcast.llm.census import repeated_hashes
from rankcast.llm.components import connected_components
from rankcast.llm.hashing import mix, shingle_hashes
from rankcast.llm.workers import prepare

#: The census looks at this share of all hashes; a document's own share varies little around it.
CENSUS_SHARE = 1 / 3
#: Bits of the filter that keeps most documents that cannot link from being dealt out again. Its size is fixed.
SLOTS = 1 << 25
#: Shingles that one task of the tree join holds on either side.
CHUNK_TOKENS = 4_000_000
#: Shingles of small blocks that are joined in one task.
GROUP_TOKENS = 250_000
#: Shingles that are dealt into parts at once.
SLICE_TOKENS = 1_000_000
LEAF = 32


def jaccard_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of percent / 100 or more.

    docs has doc_id and text; other columns are ignored. Returns doc_id,
    n_shingles and component_id, the smallest doc_id reachable by links, one
    row for each input row. Words are separated by ASCII white space and ASCII
    letters are folded. A text with fewer words than a shingle is one shingle;
    a null, empty or blank text has none and links with nothing. Rows that
    share a doc_id count as one document with several texts; a null doc_id is
    kept with a null component and links with nothing.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = _profiles(docs, shingle_words, percent).checkpoint()
    classes = (profiles.where("may_link and doc_id is not null").groupBy("set_hash")
               .agg(F.min("doc_id").alias("representative")))
    sets = _sets(docs, classes, shingle_words).checkpoint()
    blocks = connected_components(_shared_parts(sets, percent))
    links = _tree_links(sets.join(blocks.withColumnRenamed("component", "block"), sets.doc_id == F.col("node")), percent)
    copies = (profiles.where("may_link and doc_id is not null").join(classes, "set_hash")
              .select(F.col("doc_id").alias("a"), F.col("representative").alias("b")))
    groups = connected_components(links.union(copies))
    return (profiles.join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _profiles(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_hash and may_link: false if too many of its shingles are its own."""
    below = int(CENSUS_SHARE * 2**64)

    def read(batch: pa.RecordBatch) -> tuple[list[np.ndarray], pa.RecordBatch]:
        own = [np.unique(found) for found in shingle_hashes(batch.column(1), shingle_words)]
        counted = [tokens[: np.searchsorted(tokens, np.uint64(below))] for tokens in own]
        return counted, pa.RecordBatch.from_pydict({
            "doc_id": batch.column(0), "n_shingles": pa.array(map(len, own), pa.int64()),
            "set_hash": pa.array(map(set_hash, own), pa.int64()), "counted": pa.array(map(len, counted), pa.int64())})

    alone = F.expr("counted - octet_length(repeated) div 8")
    return (repeated_hashes(docs, read, "doc_id long, n_shingles long, set_hash long, counted long", below)
            .select("doc_id", "n_shingles", "set_hash",
                    ((F.col("n_shingles") > 0) & (100 * alone <= (100 - percent) * F.col("n_shingles"))).alias("may_link")))


def set_hash(tokens: np.ndarray) -> int:
    return int(mix(tokens + np.uint64(len(tokens))).sum().view(np.int64))


def _sets(docs: DataFrame, classes: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and the sorted shingle hashes of one document of each class."""
    slot = F.expr(f"cast(pmod(xxhash64(doc_id), {SLOTS}) as int)")
    taken = np.zeros(SLOTS // 8, np.uint8)
    for row in (classes.select(F.col("representative").alias("doc_id")).select(slot.alias("slot"))
                .groupBy(F.expr("slot div 32768").alias("page")).agg(F.expr("bitmap_construct_agg(slot % 32768)").alias("bits")).collect()):
        taken[row.page * 4096: (row.page + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    taken = docs.sparkSession.sparkContext.broadcast(taken)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(2).fill_null(0).to_numpy()
            batch = batch.filter(pa.array((taken.value[slots >> 3] >> (slots & 7) & 1).astype(bool)))
            own = [np.unique(found) for found in shingle_hashes(batch.column(1), shingle_words)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "set_hash": pa.array(map(set_hash, own), pa.int64()),
                "tokens": pa.array([tokens.view(np.int64) for tokens in own], pa.list_(pa.int64()))})

    sets = docs.select("doc_id", "text", slot.alias("slot")).mapInArrow(read, "doc_id long, set_hash long, tokens array<long>")
    return (sets.join(classes.withColumnRenamed("representative", "doc_id"), ["doc_id", "set_hash"])
            .dropDuplicates(["doc_id", "set_hash"]).select("doc_id", "tokens"))


def _shared_parts(sets: DataFrame, percent: int) -> DataFrame:
    """Edges a, b between documents and the first holder of each part that several hold.

    Linked sets have many parts in common, so the rarest of these is left if
    each set gives up its most frequent parts, one fewer than that. A passage
    that many documents quote therefore joins none of them.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes, tokens = lists.value_lengths().to_numpy(), lists.flatten().to_numpy().view(np.uint64)
            ends = np.cumsum(sizes, dtype=np.int64)
            row = 0
            while row < len(sizes):
                before = int(ends[row] - sizes[row])
                end = max(row + 1, int(np.searchsorted(ends, before + SLICE_TOKENS, "right")))
                own = tokens[before: ends[end - 1]]
                # Documents may share an id, so their sets are told apart by their tokens too.
                name = np.add.reduceat(mix(own), ends[row:end] - sizes[row:end] - before) >> np.uint64(34) << np.uint64(1)
                for later in (0, 1):
                    owner, part, spare = part_hashes(sizes[row:end], own, percent, later)
                    yield pa.RecordBatch.from_pydict({
                        "a": batch.column(0).take(pa.array(owner + row)), "dealt": (name.astype(np.int32) + np.int32(later))[owner],
                        "spare": spare[owner].astype(np.int32), "part": part.view(np.int64)})
                row = end

    parts = sets.select("doc_id", "tokens").mapInArrow(read, "a long, dealt int, spare int, part long")
    held = parts.groupBy("part").agg(F.count("*").alias("holders")).where("holders > 1")
    frequent_first = Window.partitionBy("a", "dealt").orderBy(F.desc("holders"), F.desc("part"))
    rare = (parts.join(held, "part").withColumn("place", F.row_number().over(frequent_first)).where("place > spare")
            .select("a", "part").checkpoint())
    shared = rare.groupBy("part").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last")
    return rare.join(shared, "part").where("a != b").select("a", "b").distinct()


def part_hashes(sizes: np.ndarray, tokens: np.ndarray, percent: int, later: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deal each set's tokens into parts; return the set's index and a hash for each part, and how many each set can spare.

    Sets are of one or more tokens and lie in tokens one after the other. Sizes
    fall into classes so wide that linked sets are of one class or of
    neighbouring ones. All sets of a class are dealt into the same number of
    parts, and again (later = 1) as those of the next class are. In any one
    order of all parts, two linked sets still have a hash in common when each
    gives up the last ones that it can spare.
    """
    bounds = [1]
    while len(bounds) < 3 or bounds[-3] <= sizes.max():
        bounds.append(bounds[-1] * 100 // percent + 1)
    own = np.searchsorted(bounds, sizes, "right") - 1 + later
    differ = 2 * (np.array(bounds)[own + 1] - 1) * (100 - percent) // (100 + percent)
    # Linked sets have at least `equal` parts in common.
    equal = np.where(differ, 3 + differ // 2, 1)
    count = differ + equal
    start = np.cumsum(count) - count
    at = np.repeat(start, sizes) + (mix(tokens) % np.repeat(count, sizes).astype(np.uint64)).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), count)
    sums = np.zeros(len(owner), np.uint64)
    np.add.at(sums, at, mix(tokens + np.uint64(1)))
    empty = np.bincount(at, minlength=len(owner)) == 0
    # Parts without tokens say nothing. They come last in the order, by their number, and are given up first.
    before = np.cumsum(empty) - empty
    empties = np.add.reduceat(empty, start, dtype=np.int64)
    needed = ~empty | (before - before[start][owner] <= (empties - equal)[owner])
    name = mix((np.arange(len(owner)) - start[owner] + (own[owner] << 40)).astype(np.uint64))
    return owner[needed], mix(sums + name)[needed], np.maximum(equal - 1 - empties, 0)


def _tree_links(members: DataFrame, percent: int) -> DataFrame:
    """Edges a, b that connect the documents of each block as their links do."""
    sizes = members.groupBy("block").agg(F.sum(F.size("tokens")).alias("size")).checkpoint()
    # Most blocks are a few documents; many of them go to a task at once.
    groups = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // GROUP_TOKENS
    chunks = sizes.select("block", F.ceil(F.col("size") / CHUNK_TOKENS).cast("int").alias("chunks"),
                          F.when(F.col("size") < GROUP_TOKENS, F.pmod(F.xxhash64("block"), F.lit(groups))).otherwise(-1).alias("group"))
    dealt = (members.join(chunks, "block").withColumn("own", F.expr("cast(pmod(xxhash64(doc_id), chunks) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
             .select("group", F.when(F.col("group") < 0, F.col("block")).alias("large"), F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j"), "block", "doc_id", "tokens"))

    def join(cell: pd.DataFrame) -> pd.DataFrame:
        found = [SignatureTree.links(block.doc_id.to_numpy(), block.tokens.tolist(), percent) for _, block in cell.groupby("block")]
        return pd.DataFrame({"a": [x for a, _ in found for x in a], "b": [x for _, b in found for x in b]}, dtype="int64")

    return dealt.groupBy("group", "large", "i", "j").applyInPandas(join, "a long, b long")


class SignatureTree:
    """Sets in size order, in a binary tree of OR-combined bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray], order: np.ndarray, bits: int):
        self.sets, self.order = sets, order
        self.levels = []
        maps, low, high, spare = [], [], [], []
        for start in range(0, len(order), LEAF):
            own = [sets[k] for k in order[start: start + LEAF]]
            flags = np.zeros((len(own), bits), bool)
            for row, tokens in zip(flags, own, strict=True):
                row[(tokens.view(np.uint64) % np.uint64(bits)).astype(np.int64)] = True
            maps.append(np.packbits(flags.any(axis=0)))
            low.append(len(own[0]))
            high.append(len(own[-1]))
            spare.append(max(len(t) - int(f.sum()) for t, f in zip(own, flags, strict=True)))
        level = tuple(map(np.array, (maps, low, high, spare)))
        while True:
            self.levels.append(level)
            if len(level[0]) == 1:
                break
            left = np.arange(0, len(level[0]), 2)
            right = np.minimum(left + 1, len(level[0]) - 1)
            level = (level[0][left] | level[0][right], level[1][left], level[2][right], np.maximum(level[3][left], level[3][right]))

    def may_hold_links(self, depth: int, i: int, j: int, percent: int) -> bool:
        """Whether sets below nodes i <= j of a level can be similar enough, by the largest overlap they allow."""
        maps, low, high, spare = self.levels[depth]
        if 100 * high[i] < percent * low[j]:
            return False
        shared = int(np.bitwise_count(maps[i] & maps[j]).sum()) + int(min(spare[i], spare[j]))
        overlap = min(shared, high[i], high[j])
        return (100 + percent) * overlap >= percent * int(low[i] + low[j])

    def leaf(self, k: int) -> np.ndarray:
        return self.order[k * LEAF: (k + 1) * LEAF]

    @classmethod
    def links(cls, ids: np.ndarray, tokens: list[np.ndarray], percent: int) -> tuple[list[int], list[int]]:
        """Edges that connect ids as all links among their token sets do."""
        sizes = np.array([len(t) for t in tokens])
        order = np.argsort(sizes, kind="stable")
        tree = cls(tokens, order, max(1024, 1 << int(4 * sizes.max()).bit_length()))
        group = np.arange(len(ids))
        pairs = [(len(tree.levels) - 1, 0, 0)]
        while pairs:
            depth, i, j = pairs.pop()
            if not tree.may_hold_links(depth, i, j, percent):
                continue
            if depth:
                width = len(tree.levels[depth - 1][0])
                pairs += [(depth - 1, a, b) for a in (2 * i, 2 * i + 1) for b in (2 * j, 2 * j + 1) if a <= b < width]
                continue
            left, right = tree.leaf(i), tree.leaf(j)
            if len(left) + len(right) > 2 and (group[left] == group[left[0]]).all() and (group[right] == group[left[0]]).all():
                continue
            common = _overlaps([tokens[k] for k in left], [tokens[k] for k in right])
            linked = (100 + percent) * common >= percent * (sizes[left][:, None] + sizes[right][None, :])
            for x, y in zip(*np.nonzero(linked), strict=True):
                a, b = group[left[x]], group[right[y]]
                if a != b:
                    group[group == max(a, b)] = min(a, b)
        roots = {}
        for k, g in enumerate(group.tolist()):
            roots.setdefault(g, int(ids[k]))
        edges = [(int(ids[k]), roots[g]) for k, g in enumerate(group.tolist()) if int(ids[k]) != roots[g]]
        return [a for a, _ in edges], [b for _, b in edges]


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many tokens each set on the left shares with each on the right."""
    known = np.unique(np.concatenate(left))

    def incidence(sets: list[np.ndarray]) -> np.ndarray:
        tokens, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
        hit = known[at] == tokens
        out = np.zeros((len(sets), len(known)), np.float32)
        out[rows[hit], at[hit]] = 1
        return out

    return (incidence(left) @ incidence(right).T).round().astype(np.int64)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by near copies: four-word shingles, similarity of 0.85 or more."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4, percent=85)
