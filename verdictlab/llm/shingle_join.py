"""Jaccard join of word shingle sets by trees of count vectors.

A text's shingles are hashed into groups, and its point is the number in each group. Two sets
can share no more shingles than the sum, over the groups, of the smaller count. Boxes around
points bound that sum for whole leaves, so only leaves, and then only pairs of points, that can
reach the threshold are verified on the shingles themselves.

The trees are kept small by what any linked pair must share. At the threshold, two sets differ
in so few shingles that some groups hold the same shingles in both. Each text names its
rarest groups, one more than can differ, and texts that share a named group fall into one
tree if their points allow a link. Equal sets are one point, however many texts have them. Large trees are cut into
leaves, and each pair of leaves is a task of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictlab.functions.ranking import positions
from verdictlab.llm.components import connected_components
from verdictlab.llm.tables import stored
from verdictlab.llm.words import coded_slices

#: Coordinates of a point, and points in a leaf.
GROUPS, LEAF = 64, 256
#: Sets with fewer shingles name single shingles instead of groups.
SMALL = 64
#: Slots in which groups are counted (as a power of two), and slots that one task adds up.
SLOT_BITS, BLOCK = 22, 1 << 16
#: Bytes of text that are cut into shingles at once, and texts whose results are held at once.
SLICE_BYTES, ROWS_AT_ONCE = 2 << 20, 1000
#: Bytes of a named group's hash that are kept. Groups that agree in them cost a comparison at most.
NAME_BYTES = 5
#: Small trees that are verified in one call.
TREES_AT_ONCE = 200

_MIX, _MORE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts, so that a task holds the results of few texts."""
    return (batch.slice(start, ROWS_AT_ONCE) for batch in batches for start in range(0, batch.num_rows, ROWS_AT_ONCE))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of so many words (A to Z lower-cased).

    A text of fewer words has one shingle, all of them; one without words has none.
    """
    for coded in coded_slices(texts, lower=True, size=SLICE_BYTES):
        hashes = pd.util.hash_array(np.array(coded.words, dtype=object), categorize=False)
        filled = coded.filled[coded.codes]
        tokens = hashes[coded.codes][filled]
        bounds = np.concatenate([[0], np.cumsum(filled)])[coded.bounds]
        rolled = np.zeros(max(0, len(tokens) - words + 1), np.uint64)
        for k in range(words):
            rolled = _mix(rolled + tokens[k : k + len(rolled)] + np.uint64(k))
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            if end - start >= words:
                yield np.unique(rolled[start : end - words + 1])
            else:
                short = np.zeros(min(1, end - start), np.uint64)
                for k in range(start, end):
                    short = _mix(short * _MORE + tokens[k] + np.uint64(k - start + 1))
                yield short


def _groups(shingles: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash and size of each group of a set's shingles, once for each size class that linked sets can share."""
    n = len(shingles)
    for level in range(n.bit_length() - 1, (100 * n // percent).bit_length()) if n else ():
        if 1 << level < SMALL:
            yield _mix(shingles + np.uint64(level)), np.ones(n, np.int64)
        else:
            count = (1 << level) >> (percent >= 84)
            part = (shingles >> np.uint64(20)) % np.uint64(count)
            order = np.argsort(part, kind="stable")
            part, own = part[order], _mix(shingles[order])
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            yield _mix(np.add.reduceat(own, first) + part[first] * _MORE + np.uint64(level)), np.diff(np.append(first, n))


def _slots(groups: np.ndarray) -> np.ndarray:
    return (groups >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _count_groups(words: int, percent: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.uint32)
        for batch in _slices(batches):
            found = [_slots(g) for shingles in shingle_sets(batch.column(0), words) for g, _ in _groups(shingles, percent)]
            if found:
                slots, often = np.unique(np.concatenate(found), return_counts=True)
                counts[slots] += often.astype(np.uint32)
        blocks = [zlib.compress(b.tobytes(), 1) for b in counts.reshape(-1, BLOCK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())], ["block", "counts"])

    return count


def _rank_block(blocks: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(BLOCK)
    for counts in blocks.counts:
        total += np.frombuffer(zlib.decompress(counts), np.uint32)
    ranks = np.log2(np.maximum(1, total / (2 * total.mean() + 4))).astype(np.uint8)
    return pd.DataFrame({"block": [blocks.block.iloc[0]], "ranks": [ranks.tobytes()]})


def group_ranks(texts: DataFrame, words: int, percent: int) -> np.ndarray:
    """How common the groups of each hash slot are: 0, or doublings beyond what chance puts there.

    The table has a fixed size. It only sets the order in which groups are named, so groups
    that share a slot cost time at most.
    """
    counts = texts.mapInArrow(_count_groups(words, percent), "block int, counts binary")
    ranks = np.zeros(((1 << SLOT_BITS) // BLOCK, BLOCK), np.uint8)
    for row in counts.groupBy("block").applyInPandas(_rank_block, "block int, ranks binary").collect():
        ranks[row.block] = np.frombuffer(row.ranks, np.uint8)
    return ranks.ravel()


def named_groups(shingles: np.ndarray, percent: int, ranks: np.ndarray) -> np.ndarray:
    """Hashes of the groups that a set names, of which any linked set names one too.

    A set linked to one of n shingles differs from it in at most ``(100 - percent) * n / percent``;
    that many groups and one more, in an order that all sets share, cannot all differ. Sets of
    like sizes use the same number of groups; one near the next size class names groups in both.
    Rare groups come first, so that a passage in many texts brings few of them together.
    """
    most = (100 - percent) * len(shingles) // percent
    named = [group[np.lexsort((group, -size, ranks[_slots(group)]))[: most + 1]] for group, size in _groups(shingles, percent)]
    return np.unique(np.concatenate(named)) if named else shingles


def _counts(shingles: np.ndarray) -> np.ndarray:
    return np.bincount((shingles >> np.uint64(7)).astype(np.int64) % GROUPS, minlength=GROUPS)


def _packed(groups: np.ndarray) -> bytes:
    """The highest bytes of each group's hash."""
    return groups.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - NAME_BYTES :].tobytes()


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each named group of each set."""
    for batch in _slices(batches):
        names = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(-1, NAME_BYTES)
        groups = np.zeros((len(names), 8), np.uint8)
        groups[:, :NAME_BYTES] = names
        often = pc.binary_length(batch.column(0)).to_numpy() // NAME_BYTES
        sets = np.repeat(batch.column(1).to_numpy(), often)
        yield pa.RecordBatch.from_arrays([pa.array(groups.view("<i8").ravel()), pa.array(sets)], ["group", "shingle_set"])


def _describe(words: int, percent: int, ranks: np.ndarray):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows, groups, counts = [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                whole = int(np.bitwise_xor.reduce(_mix(shingles)).astype(np.int64)) if len(shingles) else 0
                rows.append((len(shingles), whole))
                groups.append(_packed(named_groups(shingles, percent, ranks)))
                counts.append(np.minimum(_counts(shingles), 255).astype(np.uint8).tobytes())
            n, whole = np.array(rows, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(n), pa.array(whole), pa.array(groups, pa.binary()), pa.array(counts, pa.binary())], ["key", "text_hash", "n", "shingle_set", "named", "counts"])

    return describe


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by group and set: the different sets of each group that more than one names."""
    group, head, last = None, 0, 0
    for batch in batches:
        groups, sets = (c.to_numpy() for c in batch.columns)
        if not len(groups):
            continue
        new = np.append(groups[0] != group, groups[1:] != groups[:-1])
        starts, run = np.flatnonzero(new), np.cumsum(new) - 1
        heads = np.where(run >= 0, sets[starts[np.maximum(run, 0)]] if len(starts) else 0, head)
        before = np.append(last, sets[:-1])
        other = (sets != heads) & (sets != before)
        second = other & (before == heads)
        group, head, last = groups[-1], heads[-1], sets[-1]
        yield pa.RecordBatch.from_arrays([pa.array(np.append(groups[other], groups[second])), pa.array(np.append(sets[other], heads[second]))], ["group", "shingle_set"])


def _in_reach(n: np.ndarray, counts: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the counts of the sets a and b allow a link; full counters allow any."""
    reach = np.minimum(counts[a], counts[b]).sum(axis=-1, dtype=np.int64)
    reach = np.where((counts[a] == 255).any(axis=-1) & (counts[b] == 255).any(axis=-1), np.minimum(n[a], n[b]), reach)
    return 100 * reach >= percent * (n[a] + n[b] - reach)


def _components(linked: np.ndarray) -> np.ndarray:
    """The least index that each index of a symmetric link matrix reaches."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(axis=1))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _tree_links(percent: int):
    """From points sorted by group: links that hold together the sets of a group that may be linked.

    A group of more points than a leaf takes stays together as it is.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, wide = None, None
        for batch in chain((x for x in batches if x.num_rows), [None]):
            if batch is not None:
                columns = [c.to_numpy() for c in batch.columns[:3]]
                columns.append(np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, GROUPS))
                rest = columns if rest is None else [np.concatenate(x) for x in zip(rest, columns)]
            if rest is None:
                return
            group, sets, n, counts = rest
            starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            sizes = np.diff(np.append(starts, len(group)))
            done = len(starts) - (batch is not None)
            twos = starts[:done][sizes[:done] == 2]
            twos = twos[(group[twos] == wide) | _in_reach(n, counts, twos, twos + 1, percent)]
            a, b = [sets[twos + 1]], [sets[twos]]
            for start, size in zip(starts.tolist(), sizes.tolist()):
                own = np.arange(start, start + size)
                if size > LEAF or size > 2 and group[start] == wide:
                    heads = np.full(size, start)
                elif size > 2 and start < (starts[done] if done < len(starts) else len(group)):
                    heads = start + _components(_in_reach(n, counts, own[:, None], own[None, :], percent))
                else:
                    continue
                a.append(sets[own])
                b.append(sets[heads])
            if done < len(starts):
                last = slice(starts[-1], None)
                if sizes[-1] > LEAF:
                    wide, last = group[-1], slice(starts[-1], starts[-1] + 1)
                rest = [x[last] for x in rest]
            found = np.stack([np.concatenate(a), np.concatenate(b)], axis=1)
            found = np.unique(found[found[:, 0] != found[:, 1]], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return links


def _points(words: int):
    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = list(shingle_sets(batch.column(1), words))
            counts = [_counts(s).astype(np.int32) for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.astype(np.int64) for s in sets], pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int32()))], ["shingle_set", "shingles", "counts"])

    return points


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of shingles that each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, same, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often[same] > 1
    column = np.cumsum(often > 1)[same[shared]] - 1
    owner = owner[shared]
    overlaps = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 8192):
        part = (column >= start) & (column < start + 8192)
        incidence = np.zeros((len(sets), 8192), np.float32)
        incidence[owner[part], column[part] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _verified(points: pd.DataFrame, percent: int) -> Iterator[tuple[int, int, int]]:
    """Each set of one pair of leaves with a set of its component there and its number of links."""
    side = points.leaf.to_numpy()
    n, counts = points.n.to_numpy(), np.stack(points.counts.to_numpy())
    reach = np.zeros((len(n), len(n)), np.int32)
    for g in range(GROUPS):
        reach += np.minimum.outer(counts[:, g], counts[:, g])
    total = np.add.outer(n, n)
    open_ = 100 * reach.astype(np.int64) >= percent * (total - reach)
    if points["first"].iloc[0] != points["second"].iloc[0]:
        open_ &= side[:, None] != side[None, :]
    np.fill_diagonal(open_, False)
    some = np.flatnonzero(open_.any(axis=1))
    if not len(some):
        return
    shared = _overlaps([points.shingles.iloc[i] for i in some]).astype(np.int64)
    linked = open_[np.ix_(some, some)] & (100 * shared >= percent * (total[np.ix_(some, some)] - shared))
    names = points.shingle_set.to_numpy()[some]
    label = _components(linked)
    for i in np.flatnonzero(linked.any(axis=1)):
        yield int(names[i]), int(names[label[i]]), int(linked[i].sum())


def _verify(percent: int):
    def verify(points: pd.DataFrame) -> pd.DataFrame:
        found = [x for _, tree in points.groupby("tree") for x in _verified(tree, percent)]
        return pd.DataFrame(found, columns=["a", "b", "links"], dtype="int64")

    return verify


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, n_shingles, component_id and links.

    Two texts are linked if their shingle sets have a Jaccard similarity of ``percent`` or more.
    ``component_id`` is the smallest key that links reach, ``links`` the number of different sets
    linked to the text's own. Texts without words (null, empty, blank) are linked with nothing.
    """
    typed = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    ranks = group_ranks(typed.select("text"), words, percent)
    described = typed.mapInArrow(_describe(words, percent, ranks), f"key {typed.schema['key'].dataType.simpleString()}, text_hash long, n long, shingle_set long, named binary, counts binary")
    described = stored(described, "shingle_sets")

    named = described.select("named", "shingle_set").mapInArrow(_unpacked, "group long, shingle_set long").repartition("group").sortWithinPartitions("group", "shingle_set")
    shared = stored(named.mapInArrow(_shared, "group long, shingle_set long"), "shared_groups")
    sets = described.select("shingle_set", "n", "counts").dropDuplicates(["shingle_set"])
    members = shared.join(sets, "shingle_set").select("group", "shingle_set", "n", "counts").repartition("group").sortWithinPartitions("group", "n", "shingle_set")
    trees = stored(connected_components(members.mapInArrow(_tree_links(percent), "a long, b long")), "trees")

    texts = described.join(trees, F.col("shingle_set") == F.col("node")).groupBy("shingle_set").agg(F.min("text_hash").alias("text_hash"), F.first("n").alias("n"), F.first("component").alias("tree"))
    placed = positions(texts, [F.col("n"), F.col("shingle_set")], ["tree"], "place")
    placed = stored(placed.withColumn("leaf", F.floor(F.col("place") / LEAF)).drop("place"), "leaves")
    own = typed.select("text_hash", "text").join(placed.select("text_hash", "shingle_set"), "text_hash").select("shingle_set", "text", "text_hash").dropDuplicates(["shingle_set"])
    points = own.select("shingle_set", "text").mapInArrow(_points(words), "shingle_set long, shingles array<long>, counts array<int>")
    points = stored(points.join(placed, "shingle_set").drop("text_hash"), "points")

    most = F.array(*(F.max(F.col("counts")[g]) for g in range(GROUPS)))
    boxes = stored(points.groupBy("tree", "leaf").agg(most.alias("most"), F.min("n").alias("least_n")), "boxes")
    others = boxes.select("tree", F.col("leaf").alias("second"), F.col("most").alias("most_b"), F.col("least_n").alias("least_b"))
    reach = F.aggregate(F.zip_with("most", "most_b", lambda a, b: F.least(a, b)), F.lit(0), lambda a, b: a + b)
    pairs = boxes.join(others, "tree").where((F.col("leaf") <= F.col("second")) & (100 * reach >= percent * (F.col("least_n") + F.col("least_b") - reach)))
    pairs = pairs.select("tree", F.col("leaf").alias("first"), "second")
    sides = pairs.withColumn("leaf", F.explode(F.array_distinct(F.array("first", "second"))))
    trees_at_once = max(1, boxes.where("leaf = 0").count() // TREES_AT_ONCE)
    task = F.when(F.col("second") == 0, F.pmod(F.xxhash64("tree"), F.lit(trees_at_once))).otherwise(F.xxhash64("tree", "first", "second"))
    verified = points.join(sides, ["tree", "leaf"]).groupBy(task.alias("task"), "second").applyInPandas(_verify(percent), "a long, b long, links long")
    verified = stored(verified, "verified")

    classes = connected_components(verified.select("a", "b"))
    links = verified.groupBy(F.col("a").alias("shingle_set")).agg(F.sum("links").alias("links"))
    rows = described.select("key", "n", "shingle_set").join(classes.withColumnRenamed("node", "shingle_set"), "shingle_set", "left").join(links, "shingle_set", "left")
    rows = rows.withColumn("class", F.coalesce("component", "shingle_set"))
    least = rows.where("n > 0").groupBy("class").agg(F.min("key").alias("least"))
    return rows.join(least, "class", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("key")).alias("component_id"), F.coalesce("links", F.lit(0)).alias("links")
    )
