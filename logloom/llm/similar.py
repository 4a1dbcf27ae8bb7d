"""Join documents whose word shingles overlap: Jaccard similarity by count vectors.

A document's set holds its distinct runs of ``size`` words, A-Z in lower
case. Two documents link when 100 * |intersection| >= 100 * threshold *
|union|. The result names each document's group of linked documents.

1. Documents with the same set become one node, so exact copies cost one
   comparison. Nodes that can link share at least one of each other's rarest
   shingles (the prefix filter), and those shared shingles form blocks. Only
   the order of shingles depends on which are frequent, never the result.
2. Shingles are hashed into groups, and a node's count per group is its point.
   Each block names one member as its hub; members' points meet at the hub in
   an R-tree. The summed minima of two points, or of a point and a tree node's
   upper corner, bound the overlap from above. Nodes without a partner within
   the bound drop out; points are small, so few shingle sets travel at all.
3. The remaining nodes bring their sets to their hub, in cells of bounded size.
   There the tree is searched again, and surviving pairs are verified on the
   exact sets, except pairs that other links have already joined.
4. Members of a split hub that did not join the hub's own group are its guests.
   They and all members are dealt into blocks, and every block of guests meets
   every block of members: first as points, then those with a possible partner in
   another group with their sets. So no link between groups is lost, and no task
   holds more than two blocks.

Odd input: a NULL text, or one without words, has an empty set and links with
nothing; a text with fewer words than ``size`` has its whole word sequence as
its one shingle; each row that repeats an id is judged by its own text; a row
with a NULL id is compared with nothing and has a NULL component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import Words, bucket_count, grouped, mix, shingle_sets, slices, stored, text_bytes
from logloom.llm.components import components

#: Frequent shingles put last in the order of shingles; more only makes blocks smaller.
FREQUENT = 100_000
#: Members of a hub whose sets, or whose points, are compared in one cell.
CELL = 64
POINTS_CELL = 4096
#: Members of a split hub, and guests, whose sets meet at once.
BLOCK = 512
_LEAF = 16
_SKETCH = "doc_id bigint, n_shingles bigint, node bigint, check bigint, counts binary, shingle bigint, times bigint"


def _sets(batch: pa.RecordBatch, column: str, size: int) -> list[np.ndarray]:
    return shingle_sets(Words(*text_bytes(batch[column], lower=True)), size)


def _node(shingles: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int(mix(mix(shingles).sum(keepdims=True, dtype=np.uint64))[0].astype(np.int64)) if len(shingles) else 0


def _groups(size: int) -> int:
    """Groups for a set of ``size`` shingles: about eight in each, so that sets by chance alike stay below the bound."""
    return max(16, 1 << (size // 8).bit_length())


def _counts(shingles: np.ndarray, groups: int) -> np.ndarray:
    return np.bincount((shingles >> np.uint64(65 - groups.bit_length())).astype(np.int64), minlength=groups)


def _sketch(column: str, size: int):
    """A row for each document, and a row for each shingle that is frequent within its batch."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column, 8 << 20):
            sets = _sets(batch, column, size)
            found, times = np.unique(np.concatenate(sets), return_counts=True)
            often = times >= 4
            n, more = len(sets), int(often.sum())
            check = [int(np.bitwise_xor.reduce(mix(s ^ np.uint64(77)), initial=0).astype(np.int64)) for s in sets]
            counts = [_counts(s, _groups(len(s))).astype(np.uint16).tobytes() for s in sets]
            gap, blank = pa.nulls(more, pa.int64()), pa.nulls(n, pa.int64())
            columns = [
                (batch["doc_id"], gap), (pa.array([len(s) for s in sets], pa.int64()), gap),
                (pa.array([_node(s) for s in sets], pa.int64()), gap), (pa.array(check, pa.int64()), gap),
                (pa.array(counts, pa.binary()), pa.nulls(more, pa.binary())),
                (blank, pa.array(found[often].astype(np.int64))), (blank, pa.array(times[often].astype(np.int64))),
            ]
            names = ["doc_id", "n_shingles", "node", "check", "counts", "shingle", "times"]
            yield pa.record_batch([pa.concat_arrays(list(c)) for c in columns], names)

    return sketch


def _prefixes(column: str, size: int, percent: int, frequent: np.ndarray, buckets: int):
    """Each set's rarest shingles, packed by bucket."""
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column, 8 << 20):
            keys, nodes, sizes, seen = [], [], [], set()
            for s in _sets(batch, column, size):
                node = _node(s)
                if not len(s) or node in seen:
                    continue
                seen.add(node)
                if len(frequent):
                    common = frequent[np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)] == s
                    s = np.concatenate([s[~common], s[common]])
                keys.append(s[: len(s) - -(-percent * len(s) // 100) + 1])
                nodes.append(node)
                sizes.append(len(s))
            if not keys:
                continue
            counts = [len(k) for k in keys]
            flat = np.concatenate(keys)
            owner = np.repeat(np.arange(len(keys)), counts)
            target = (mix(flat) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(target, kind="stable")
            cuts = np.searchsorted(target[order], np.arange(buckets + 1))
            nodes, sizes, rows = np.array(nodes, np.int64), np.array(sizes, np.int32), []
            for bucket in np.flatnonzero(np.diff(cuts)).tolist():
                own = order[cuts[bucket] : cuts[bucket + 1]]
                who, many = np.unique(owner[own], return_counts=True)
                rows.append((bucket, flat[own].tobytes(), nodes[who].tobytes(), sizes[who].tobytes(), many.astype(np.int32).tobytes()))
            types = [pa.int32()] + [pa.binary()] * 4
            names = ["bucket", "keys", "nodes", "sizes", "many"]
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return prefixes


def _blocks(percent: int):
    """(block, node) for shingles that several nodes of similar size share."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            for row in batch.to_pylist():
                many = np.frombuffer(row["many"], np.int32)
                part = np.empty(many.sum(), [("key", "<u8"), ("size", "<i4"), ("node", "<i8")])
                part["key"] = np.frombuffer(row["keys"], np.uint64)
                part["node"] = np.repeat(np.frombuffer(row["nodes"], np.int64), many)
                part["size"] = np.repeat(np.frombuffer(row["sizes"], np.int32), many)
                parts.append(part)
        if not parts:
            return
        rows = np.concatenate(parts)
        del parts
        order = np.argsort(rows["key"])
        key = rows["key"][order]
        same = key[1:] == key[:-1]
        rows = rows[order[np.append(same, False) | np.append(False, same)]]
        rows = rows[np.lexsort((rows["node"], rows["size"], rows["key"]))]
        if not len(rows):
            return
        again = (rows["key"][1:] == rows["key"][:-1]) & (rows["node"][1:] == rows["node"][:-1])
        rows = rows[np.append(True, ~again)]
        size = rows["size"].astype(np.int64)
        # Sets whose sizes differ too much cannot link, so a gap in the sizes splits a block.
        joined = (rows["key"][1:] == rows["key"][:-1]) & (100 * size[:-1] >= percent * size[1:])
        kept = np.append(joined, False) | np.append(False, joined)
        block = np.cumsum(np.append(True, ~joined)).astype(np.uint64)
        block = mix(rows["key"] + block)[kept].astype(np.int64)
        first = np.append(True, block[1:] != block[:-1]) if len(block) else np.zeros(0, bool)
        block = block[np.flatnonzero(first)][np.cumsum(first) - 1]
        node = rows["node"][kept]
        for low in range(0, len(node), 50_000):
            yield pa.record_batch([pa.array(block[low : low + 50_000]), pa.array(node[low : low + 50_000])], ["block", "node"])

    return blocks


def _encode(column: str, size: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column):
            sets = _sets(batch, column, size)
            nodes = [_node(s) for s in sets]
            yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    return encode


class CountTree:
    """An R-tree over points of non-negative counts, searched by the bound on overlap."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.levels = [points]
        while len(self.levels[-1]) > _LEAF:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), _LEAF)))

    def search(self, point: np.ndarray, needed: np.ndarray) -> np.ndarray:
        """Points whose summed minima with ``point`` reach their own ``needed`` overlap."""
        least, at = needed.min(initial=0), np.arange(len(self.levels[-1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            level = self.levels[depth]
            bound = np.minimum(level[at], point).sum(1)
            at = at[bound >= (least if depth else needed[at])]
            if depth:
                at = (at[:, None] * _LEAF + np.arange(_LEAF)).ravel()
                at = at[at < len(self.levels[depth - 1])]
        return at


def _needed(percent: int, sizes: np.ndarray, size: int) -> np.ndarray:
    """The least overlap with which sets of these sizes link."""
    return -(-percent * (sizes + size) // (100 + percent))


def linked(sets: list[np.ndarray], percent: int, guests: np.ndarray, label: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the sets into their groups, as pairs of positions in ``sets``.

    Sets of one ``label`` are known to belong together. If any set is a guest,
    only pairs with a guest are compared.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    groups = _groups(int(np.median(sizes)))
    order = np.argsort(sizes, kind="stable")
    points = np.stack([_counts(sets[i], groups) for i in order]).astype(np.int32)
    tree, group, found = CountTree(points), label.copy(), []
    turns = np.flatnonzero(guests) if guests.any() else np.arange(len(sets))
    place = np.empty(len(sets), np.int64)
    place[order] = np.arange(len(sets))
    for i in turns.tolist():
        if (group == group[i]).all():
            continue
        for j in order[tree.search(points[place[i]], _needed(percent, sizes[order], sizes[i]))].tolist():
            if group[i] != group[j]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    found.append((i, j))
                    group[group == group[j]] = group[i]
    return found


def partners(counts: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """For each point, the others whose summed minima with it allow a link."""
    sizes = np.array([c.sum() for c in counts], np.int64)
    order = np.argsort(sizes, kind="stable")
    found: list[np.ndarray] = [order[:0]] * len(counts)
    low = 0
    # Sets that can link have about the same size, so each run of sizes has a tree with fitting groups.
    while low < len(order):
        high = int(np.searchsorted(sizes[order], 2 * sizes[order[low]], "right"))
        reach = int(np.searchsorted(sizes[order], 2 * sizes[order[low]] * 100 // percent + 1, "right"))
        some = order[low:reach]
        groups = min(len(counts[i]) for i in some)
        points = np.stack([counts[i].reshape(groups, -1).sum(1, dtype=np.int32) for i in some])
        tree = CountTree(points)
        for k in range(high - low):
            near = some[tree.search(points[k], _needed(percent, sizes[some], sizes[some[k]]))]
            near = near[near != some[k]]
            found[some[k]] = np.union1d(found[some[k]], near)
            for j in near[sizes[near] >= sizes[order[high]]].tolist() if high < len(order) else []:
                found[j] = np.union1d(found[j], some[k : k + 1])
        low = high
    return found


def _prune(percent: int):
    """Members with a possible partner; a hub in one cell is replaced by the hubs of the groups that partners form."""
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hubs, nodes = [], []
        for table in grouped(batches, ["hub", "cell"]):
            hub, node, cells = table["hub"][0].as_py(), table["node"].to_numpy(), table["cells"][0].as_py()
            if cells > 1:
                hubs += [hub] * len(node)
                nodes += node.tolist()
                continue
            near = partners([np.frombuffer(c, np.uint16) for c in table["counts"].to_pylist()], percent)
            group = np.full(len(node), -1)
            for i in sorted(range(len(node)), key=lambda i: (-len(near[i]), node[i])):
                if group[i] < 0 and len(near[i]):
                    # All that partners reach from here; the start has the most partners and becomes the hub.
                    group[i], ahead = i, [i]
                    while ahead:
                        new = near[ahead.pop()]
                        new = new[group[new] < 0]
                        group[new] = i
                        ahead += new.tolist()
            kept = np.flatnonzero(group >= 0)
            hubs += node[group[kept]].tolist()
            nodes += node[kept].tolist()
        yield pa.record_batch([pa.array(hubs, pa.int64()), pa.array(nodes, pa.int64())], ["hub", "node"])

    return prune


def _compare(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = [], []
        for table in grouped(batches, ["hub", "cell"]):
            node = table["node"].to_numpy()
            once = np.unique(node, return_index=True)[1]
            # The hub comes first: it links to most members at once.
            once = once[np.argsort(node[once] != table["hub"][0].as_py(), kind="stable")]
            sets = [np.frombuffer(table["shingles"][i].as_py(), np.uint64) for i in once.tolist()]
            node = node[once]
            for i, j in linked(sets, percent, table["guest"].to_numpy()[once], table["label"].to_numpy()[once]):
                left.append(int(node[i]))
                right.append(int(node[j]))
        yield pa.record_batch([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return compare


def _possible(percent: int):
    """Guests whose points allow a link to another group, and the members they may link to."""
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, ["hub", "cell"]):
            once = np.unique(table["node"].to_numpy(), return_index=True)[1]
            table = table.take(once)
            label, kept = table["label"].to_numpy(), np.zeros(len(once), bool)
            near = partners([np.frombuffer(c, np.uint16) for c in table["counts"].to_pylist()], percent)
            for i in np.flatnonzero(table["guest"].to_numpy()).tolist():
                others = near[i][label[near[i]] != label[i]]
                kept[others] = True
                kept[i] |= len(others) > 0
            yield from table.select(["hub", "node", "guest", "label"]).filter(pa.array(kept)).combine_chunks().to_batches()

    return possible


def meetings(members: DataFrame, each: int) -> DataFrame:
    """Cells in which every guest of a hub meets every member, with about ``each`` guests and ``each`` members at most."""
    sizes = members.groupBy("hub").agg(
        F.ceil(F.count("*") / each).alias("blocks"), F.ceil(F.count_if("guest") / each).alias("guest_blocks")
    )
    dealt = members.join(sizes.where("guest_blocks > 0"), "hub")
    block, guest_block = (F.pmod(F.xxhash64("node"), name) for name in ("blocks", "guest_blocks"))
    hosts = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("guest_blocks") - 1), lambda other: block * F.col("guest_blocks") + other)
    guests = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda other: other * F.col("guest_blocks") + guest_block)
    columns = ["hub", "node", "guest", "label"]
    return dealt.select(*columns, F.explode(hosts).alias("cell")).unionByName(dealt.where("guest").select(*columns, F.explode(guests).alias("cell")))


def _links(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    dealt = cells.join(sets, "node").repartition(int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")), "hub", "cell")
    return dealt.sortWithinPartitions("hub", "cell").mapInArrow(_compare(percent), "a bigint, b bigint")


def similar_documents(docs: DataFrame, key: str = "doc_id", column: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id) for every row; ``component_id`` is the smallest id of its group."""
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(column).alias("text"))
    buckets = bucket_count(spark, rows)
    sketch = stored(rows.mapInArrow(_sketch("text", size), _SKETCH), "sketch")
    often = sketch.where("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times"))
    top = often.orderBy(F.desc("times"), "shingle").limit(FREQUENT).toPandas()["shingle"].to_numpy(np.int64)
    frequent = np.sort(top.astype(np.uint64))

    sketch = sketch.where("shingle is null").drop("shingle", "times")
    full = sketch.where("n_shingles > 0 and doc_id is not null")
    named = stored(full.groupBy("node", "check", "n_shingles").agg(F.min("doc_id").alias("first_id"), F.first("counts").alias("counts")), "sets")

    packed = rows.where("doc_id is not null").mapInArrow(
        _prefixes("text", size, percent, frequent, buckets), "bucket int, keys binary, nodes binary, sizes binary, many binary"
    )
    shared = stored(packed.repartitionById(buckets, "bucket").mapInArrow(_blocks(percent), "block bigint, node bigint"), "blocks")
    weight = shared.groupBy("node").agg(F.count("*").alias("weight"))
    hubs = shared.join(weight, "node").groupBy("block").agg(F.max(F.struct("weight", "node")).alias("hub"))
    members = stored(shared.join(hubs, "block").select(F.col("hub.node").alias("hub"), "node").distinct(), "members")
    cells = members.groupBy("hub").agg(F.ceil(F.count("*") / POINTS_CELL).cast("int").alias("cells"))
    points = members.join(cells, "hub").join(named.select("node", "counts"), "node")
    points = points.withColumn("cell", F.pmod(F.xxhash64("node"), "cells").cast("int"))
    met = points.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "hub", "cell").sortWithinPartitions("hub", "cell")
    members = stored(met.mapInArrow(_prune(percent), "hub bigint, node bigint").distinct(), "near")

    needed = named.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("first_id").alias("doc_id"))
    texts = rows.join(needed.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = stored(texts.mapInArrow(_encode("text", size), "node bigint, shingles binary"), "shingles")

    cells = members.groupBy("hub").agg(F.ceil(F.count("*") / CELL).cast("int").alias("cells"))
    placed = members.join(cells, "hub").withColumn("own", F.pmod(F.xxhash64("node"), "cells").cast("int"))
    everywhere = F.sequence(F.lit(0), F.col("cells") - 1)
    alone = F.array("own")
    first = placed.select(
        "hub", "node", F.explode(F.when(F.col("hub") == F.col("node"), everywhere).otherwise(alone)).alias("cell"),
        F.lit(False).alias("guest"), F.col("node").alias("label"),
    )
    links = stored(_links(first, sets, percent), "links")
    groups = components(links)

    # Members of split hubs that are not in their hub's group also meet the hub's other members.
    split = placed.where("cells > 1").join(groups, "node", "left").withColumn("label", F.coalesce("component", "node"))
    split = stored(split.select("hub", "node", "label"), "split")
    centre = split.where("hub = node").select("hub", F.col("label").alias("centre"))
    split = split.join(centre, "hub").withColumn("guest", F.col("label") != F.col("centre"))
    if not split.where("guest").isEmpty():
        points = meetings(split, POINTS_CELL).join(named.select("node", "counts"), "node")
        met = points.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "hub", "cell").sortWithinPartitions("hub", "cell")
        possible = met.mapInArrow(_possible(percent), "hub bigint, node bigint, guest boolean, label bigint").distinct()
        groups = components(links.unionByName(_links(meetings(stored(possible, "possible"), BLOCK), sets, percent)))

    of_set = named.join(groups, "node", "left").select(
        "node", "check", "n_shingles", F.coalesce("component", "node").alias("component"), "first_id"
    )
    of_set = stored(of_set, "of_set")
    smallest = stored(of_set.groupBy("component").agg(F.min("first_id").alias("component_id")), "smallest")
    final = stored(of_set.join(smallest, "component").select("node", "check", "n_shingles", "component_id"), "final")
    named_by = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketch.join(final, ["node", "check", "n_shingles"], "left").select(
        F.col("doc_id").alias(key), "n_shingles", named_by.alias("component_id")
    )
