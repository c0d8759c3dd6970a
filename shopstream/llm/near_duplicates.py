"""Near-duplicate documents by HyperMinHash signatures, banding and verified links.

A document's word shingles give 160 minimum hashes, each kept as its count of
leading zeros with the six bits that follow. Bands of five registers bring similar
documents together; a collision-corrected estimate of the Jaccard similarity drops
most chance pairs, and the full shingle sets decide about the rest. Linked
documents form components.

Documents with equal sets are one node of this graph. A bucket links its members
to a leader, never each to each. The leader is the member that meets most others,
as the source of many edited copies does. Members that their leader doesn't link
are compared with its others by the shingles in which each differs from the leader:
few, so that thousands of documents meet within one task, which returns no more
links than it takes to connect them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.components import connected_components
from shopstream.llm.texts import as_bytes, mixed, packed, prefix_sums, slices, span_prints, split_words, stored

#: A register has six bits for the leading zeros and six of what follows; a band's five fill one key.
REGISTERS, BAND_REGISTERS, MANTISSA_BITS, REGISTER_BITS = 160, 5, 6, 12
FACTORS = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
#: Standard errors by which an estimate may miss the least similarity.
SLACK = 5.0
#: Bytes of differences on the two sides of one task's comparison.
BLOCK_BYTES, SLICE_BYTES = 4 << 20, 16 << 20
#: Numbers in one matrix of comparisons.
CELLS = 1 << 20


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and the bounds of each text's set.

    A text of fewer words, but not none, has its whole sequence as its one shingle.
    """
    words = split_words(texts, lower=True)
    counts = words.counts
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text_of = np.repeat(np.arange(len(counts)), made)
    starts = np.arange(len(text_of)) - np.repeat(np.cumsum(made) - made, made) + np.repeat(words.firsts[:-1], made)
    ends = np.minimum(starts + size, words.firsts[1:][text_of])
    prints = span_prints(prefix_sums(words.prints), starts, ends)
    order = np.lexsort((prints, text_of))
    prints, text_of = prints[order], text_of[order]
    new = np.ones(len(prints), bool)
    new[1:] = (prints[1:] != prints[:-1]) | (text_of[1:] != text_of[:-1])
    return prints[new], np.searchsorted(text_of[new], np.arange(len(counts) + 1))


def signatures(prints: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Per non-empty set (its first index given): its registers, packed into one 64-bit key per band."""
    bands = np.zeros((len(firsts), REGISTERS // BAND_REGISTERS), np.int64)
    for i, factor in enumerate(FACTORS):
        fraction, exponent = np.frexp(np.minimum.reduceat(prints * factor, firsts).astype(np.float64))
        zeros = np.clip(64 - exponent, 0, 63).astype(np.int64)
        bits = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64).clip(0)
        place = REGISTER_BITS * (i % BAND_REGISTERS)
        bands[:, i // BAND_REGISTERS] |= (zeros << MANTISSA_BITS | bits) << place
    return bands


def sign(rows: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands) of each document; set_a and set_b identify the set."""

    def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints, bounds = shingle_sets(batch["text"], size)
            sizes = np.diff(bounds)
            some = np.flatnonzero(sizes)
            firsts = bounds[:-1][some]
            marks = np.zeros((2, len(sizes)), np.uint64)
            bands = np.zeros((0, REGISTERS // BAND_REGISTERS), np.int64)
            if len(some):
                marks[0, some] = np.add.reduceat(mixed(prints), firsts)
                marks[1, some] = np.bitwise_xor.reduceat(mixed(prints + np.uint64(1)), firsts)
                bands = signatures(prints, firsts)
            ends = np.concatenate([[0], np.cumsum(sizes > 0)]) * bands.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(bands.ravel()))
            columns = [batch["doc_id"], pa.array(sizes), *map(pa.array, marks.view(np.int64)), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    texts = rows.select(F.col("doc_id").cast("long"), as_bytes().alias("text"))
    return texts.mapInArrow(make, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def likely(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """The pairs (leader, node) whose estimated similarity may reach the least one.

    Different hashes share a register once in about 3 * 2**MANTISSA_BITS cases; the
    estimate is corrected for that.
    """
    chance = 1 / (3 << MANTISSA_BITS)
    least = similarity - SLACK * (similarity * (1 - similarity) / REGISTERS) ** 0.5

    def estimate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch[c].flatten().to_numpy().reshape(len(batch), -1) for c in ("left", "right"))
            differing, matches = left ^ right, 0
            for i in range(BAND_REGISTERS):
                matches += (differing >> REGISTER_BITS * i & (1 << REGISTER_BITS) - 1 == 0).sum(axis=1)
            kept = (matches / REGISTERS - chance) / (1 - chance) >= least
            yield batch.select(["leader", "node"]).filter(pa.array(kept))

    left = nodes.select(F.col("node").alias("leader"), F.col("bands").alias("left"))
    right = nodes.select("node", F.col("bands").alias("right"))
    both = pairs.join(right, "node").join(left, "leader").select("leader", "node", "left", "right")
    return both.mapInArrow(estimate, "leader long, node long")


def differences(pairs: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """The pairs (leader, node, ..) with both set sizes and the shingles that only one of the two has."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints, bounds = shingle_sets(batch["text"], size)
            sets = [prints[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(sets, pa.binary())], ["node", "shingles"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "right"):
            sizes, apart = [], []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                sizes.append(len(right))
                apart.append(np.setxor1d(left, right, assume_unique=True).tobytes())
            lefts = np.diff(packed(batch["left"])[1]) // 8
            columns = [*map(batch.column, names), pa.array(lefts), pa.array(sizes, pa.int64()), pa.array(apart, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_leader", "n_node", "apart"])

    names = pairs.columns
    wanted = pairs.select(F.explode(F.array("leader", "node")).alias("node")).distinct()
    texts = rows.select(F.col("doc_id").cast("long").alias("node"), as_bytes().alias("text")).join(wanted, "node", "left_semi")
    sets = stored(texts.mapInArrow(gather, "node long, shingles binary"), "shingles")
    left = sets.select(F.col("node").alias("leader"), F.col("shingles").alias("left"))
    both = pairs.join(sets.withColumnRenamed("shingles", "right"), "node").join(left, "leader").select(*names, "left", "right")
    given = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pairs.schema)
    return both.mapInArrow(compare, f"{given}, n_leader long, n_node long, apart binary")


def unsettled(stars: DataFrame, links: DataFrame) -> DataFrame:
    """(leader, node, component, outside) of members that share a bucket, but not yet a component, with another than its leader.

    ``outside`` marks those that aren't in the largest of the leader's components:
    every pair still to be compared has one of them.
    """
    placed = stars.where("node <> leader").join(connected_components(links), "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    buckets = placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    members = placed.join(buckets.where("low < high"), ["band", "key"], "left_semi").select("leader", "node", "component").distinct()
    members = stored(members, "unsettled")
    sizes = members.groupBy("leader", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("leader").agg(F.max_by("component", F.struct("size", "component")).alias("largest"))
    return members.join(largest, "leader").select("leader", "node", "component", (F.col("component") != F.col("largest")).alias("outside"))


def connecting(group: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) that join the components of one group's members as all its links would.

    Two sets differ in what one of them has apart from the leader and the other
    hasn't, so counting common entries of ``apart`` gives their exact similarity.
    """
    group = group.combine_chunks()
    sides = [group.filter(group["asking"]), group.filter(pc.invert(group["asking"]))]
    asking, others = (side.to_batches()[0] if len(side) else None for side in sides)
    links: list[tuple[int, int]] = []
    parents: dict[int, int] = {}

    def root(component: int) -> int:
        while component in parents:
            component = parents[component]
        return component

    def entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, bounds = packed(batch["apart"])
        counts = np.diff(bounds) // 8
        return np.frombuffer(data.tobytes(), np.uint64), np.repeat(np.arange(len(batch)), counts), counts

    if asking is not None and others is not None:
        known, owners, known_counts = entries(asking)
        order = np.argsort(known, kind="stable")
        known, owners = known[order], owners[order]
        components, width = asking["component"].to_pylist(), len(asking)
        step = max(1, CELLS // max(len(known), width))
        for start in range(0, len(others), step):
            part = others.slice(start, step)
            met, met_by, counts = entries(part)
            lows = np.searchsorted(known, met)
            found = np.searchsorted(known, met, side="right") - lows
            places = np.arange(found.sum()) + np.repeat(lows - np.cumsum(found) + found, found)
            both = np.bincount(np.repeat(met_by, found) * width + owners[places], minlength=len(part) * width).reshape(-1, width)
            apart = counts[:, None] + known_counts - 2 * both
            sizes = part["n_node"].to_numpy()[:, None] + asking["n_node"].to_numpy()
            here = part["component"].to_pylist()
            new = np.array([*map(root, here)])[:, None] != np.array([*map(root, components)])
            for i, j in np.argwhere(new & (100 * (sizes - apart) >= percent * (sizes + apart))).tolist():
                low, high = sorted((root(here[i]), root(components[j])))
                if low < high:
                    parents[high] = low
                    links.append((part["node"][i].as_py(), asking["node"][j].as_py()))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def links_between_members(members: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect what is linked among each leader's members.

    Those outside the largest component, in blocks, meet all members, in slices.
    Both are cut by their bytes, so that a leader of any number of members makes
    more tasks, not larger ones.
    """
    apart = stored(differences(members, rows, size), "differences")
    weight = F.length("apart") + 100
    totals = apart.groupBy("leader").agg(F.sum(F.when(F.col("outside"), weight)).alias("asking"), F.sum(weight).alias("all"))
    cuts = totals.select("leader", F.ceil(F.col("asking") / BLOCK_BYTES).alias("blocks"), F.ceil(F.col("all") / SLICE_BYTES).alias("slices"))
    cut = apart.join(cuts, "leader")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    one = lambda count: F.pmod(F.xxhash64("node"), F.col(count))
    columns = ["leader", "node", "component", "n_node", "apart"]
    asking = cut.where("outside").select(*columns, F.lit(True).alias("asking"), one("blocks").alias("block"), every("slices").alias("slice"))
    others = cut.select(*columns, F.lit(False).alias("asking"), every("blocks").alias("block"), one("slices").alias("slice"))
    groups = asking.union(others).groupBy("leader", "block", "slice")
    return groups.applyInArrow(lambda group: connecting(group, percent), "a long, b long")


def near_duplicates(rows: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each document with a doc_id.

    Documents are linked if their sets of ``size``-word shingles have at least this
    Jaccard similarity; component_id is the smallest doc_id reachable. A pair at
    the least similarity of 0.8 shares no band once in 300,000 cases. Null and
    empty texts have no shingles and are linked with nothing; equal texts are
    always linked. Rows that repeat a doc_id each get a row, and texts under one
    doc_id may be linked with whatever any of them resembles.
    """
    percent = round(100 * similarity)
    rows = rows.where("doc_id is not null")
    signed = stored(sign(rows, size), "signatures")
    sets = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    nodes = stored(sets.select("set_a", "set_b", F.col("first.doc_id").alias("node"), "first.bands"), "sets")

    members = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    buckets = members.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(buckets, ["band", "key"]), "buckets")
    meetings = shared.groupBy("node").agg(F.sum("size").alias("met"))
    leaders = shared.join(meetings, "node").groupBy("band", "key").agg(F.max_by("node", F.struct("met", "node")).alias("leader"))
    stars = stored(shared.join(leaders, ["band", "key"]).select("band", "key", "node", "leader"), "stars")

    tried = likely(stars.where("node <> leader").select("leader", "node").distinct(), nodes, similarity)
    sizes, apart = F.col("n_leader") + F.col("n_node"), F.length("apart") / 8
    similar = 100 * (sizes - apart) >= percent * (sizes + apart)
    links = stored(differences(stored(tried, "pairs"), rows, size).where(similar).select(F.col("leader").alias("a"), F.col("node").alias("b")), "links")
    more = links_between_members(unsettled(stars, links), rows, size, percent)
    links = links.union(stored(more, "links"))

    labels = connected_components(links)
    labelled = nodes.join(labels, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    found = signed.join(labelled, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"))
