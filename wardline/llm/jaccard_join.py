"""Near-duplicate documents: all groups linked by a Jaccard similarity of word shingles, found exactly.

Sets that are similar enough differ in a bounded number of elements. The hashed
universe of shingles is therefore cut into more segments than that bound, so two
similar sets agree in at least one segment. Sets are indexed by their subset in each
segment; the number of segments depends on the set's size band, and a set is indexed
in its own band and, where smaller partners may lie below it, in the next lower one.

An empty segment tells nothing. The allocation therefore follows the cost: a set
with enough non-empty segments is indexed by its plain subsets only; a set with too
few also by the subsets with one element left out, each of which covers two
differences; the very few sets for which even that is not enough meet under one key
per band. A pair is missed only if neither set had enough, so the index loses nothing.

A passage that many documents share brings them all together under the keys of the
segments that hold nothing else. A set that has enough segments without these crowded
keys meets all its partners there, and leaves the crowded ones.

Sets sharing a key are not paired with each other but with the smallest of them.
These pairs are verified exactly and joined into components. Only where the sets
around one centre remain in several components are the rest of their pairs compared,
through sketches that bound the difference from below, and then verified.

Equal sets count as one node throughout, so copies cost one row each. Nodes and
shingles are 64-bit hashes.

Defined results: null texts and texts without words have an empty set and link with
nothing. Texts shorter than a shingle are one shingle. Rows that repeat an id are
each placed by their own text. Rows with a null id keep their count and have a null component. Extra
columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import vectors
from wardline.llm.common import read, stored, tidy
from wardline.llm.components import components

SHINGLE_WORDS = 5
#: Two sets link when ``LEAST_PERCENT * union <= 100 * intersection``.
LEAST_PERCENT = 75

#: Segments beyond the largest difference, as a factor: room for empty segments.
SLACK = 1.12
#: Bits of a sketch per element, at least, and the least and most bits of all, as powers of two.
BITS_EACH = 1.4
BITS = (9, 17)
#: A key of more sets than this is crowded.
CROWD = 50
#: Sets compared with each other in one task around a centre.
BLOCK = 2000
FILTER_BITS = 1 << 24


def _band_limits(ratio: float = 1.8, largest: int = 1 << 40) -> np.ndarray:
    """Smallest set size of each band. Similar sets lie in one band or in neighbouring ones."""
    limits = [1]
    while limits[-1] < largest:
        limits.append(int(np.ceil(limits[-1] * ratio)))
    return np.array(limits)


LIMITS = _band_limits()


def most_different(small: np.ndarray, large: np.ndarray) -> np.ndarray:
    """How many elements two linked sets of these sizes have, at most, that are in one set only."""
    p = LEAST_PERCENT
    return (small + large) * (100 - p) // (100 + p)


def segments_of(band: np.ndarray) -> np.ndarray:
    largest = LIMITS[band + 1] - 1
    return np.ceil((most_different(largest, largest * 100 // LEAST_PERCENT) + 1) * SLACK).astype(np.int64) + 1


class ShingleSets:
    """The shingle sets of some texts: sorted distinct hashes, ``bounds[i]:bounds[i + 1]`` for text ``i``."""

    def __init__(self, texts: vectors.Texts, width: int = SHINGLE_WORDS):
        words, _, at = texts.words()
        n_words = np.diff(at)
        doc = np.repeat(np.arange(len(texts)), n_words)
        factors = vectors.mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
        rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for i in range(width if len(rolled) else 0):
            rolled += words[i:i + len(rolled)] * factors[i]
        whole = doc[: len(rolled)] == doc[width - 1:] if len(rolled) else np.zeros(0, bool)
        elements, owner = [rolled[whole]], [doc[: len(rolled)][whole]]
        for size in range(1, width):  # texts shorter than a shingle
            short = np.flatnonzero(n_words == size)
            elements.append(sum(words[at[short] + i] * factors[i] for i in range(size)) + np.uint64(size))
            owner.append(short)
        owner = np.concatenate(owner)
        order = np.argsort(owner, kind="stable")
        elements, owner = vectors.mix(np.concatenate(elements).astype(np.uint64))[order], owner[order]
        starts = np.searchsorted(owner, np.arange(len(texts) + 1))
        for i in range(len(texts)):
            elements[starts[i]:starts[i + 1]].sort()
        new = np.ones(len(elements), bool)
        new[1:] = (elements[1:] != elements[:-1]) | (owner[1:] != owner[:-1])
        self.elements, self.owner = elements[new], owner[new]
        self.bounds = np.searchsorted(self.owner, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.bounds)

    def nodes(self) -> np.ndarray:
        """A hash of each whole set; 0 for the empty set."""
        total = vectors.spans_sum(vectors.mix(self.elements + np.uint64(1)), self.bounds[:-1], self.bounds[1:])
        return np.where(self.sizes > 0, vectors.mix(total + self.sizes.astype(np.uint64)), 0).view(np.int64)

    def _bands(self, chosen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The two ways in which ``chosen`` sets are indexed: which of them, in which band, and their largest difference there."""
        band = np.searchsorted(LIMITS, np.maximum(self.sizes, 1), side="right") - 1
        own = chosen & (self.sizes > 0)
        yield own, band, most_different(self.sizes, self.sizes * 100 // LEAST_PERCENT)
        below = LIMITS[band] - 1  # the largest partner in the lower band
        yield own & (band > 0) & (100 * below >= LEAST_PERCENT * self.sizes), band - 1, most_different(below, self.sizes)

    def _segments(self, chosen: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Elements of the ``chosen`` sets, the set and segment of each, and where each set's segments start."""
        here = chosen[self.owner]
        elements, owner = self.elements[here], self.owner[here]
        count = segments_of(np.maximum(band, 0)).astype(np.uint64)
        segment = ((elements >> np.uint64(32)) * count[owner]) >> np.uint64(32)
        new = np.ones(len(elements), bool)
        new[1:] = (segment[1:] != segment[:-1]) | (owner[1:] != owner[:-1])
        return elements, owner, segment, np.flatnonzero(new)

    def spare(self) -> np.ndarray:
        """How many non-empty segments each set has beyond its largest difference, in the even and the odd band it is indexed in."""
        out = np.full((len(self.sizes), 2), np.iinfo(np.int32).max, np.int64)
        for chosen, band, need in self._bands(self.sizes > 0):
            _, owner, _, starts = self._segments(chosen, band)
            covered = np.bincount(owner[starts], minlength=len(self.sizes))
            out[chosen, band[chosen] & 1] = (covered - need)[chosen]
        return out

    def keys(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index keys of the ``chosen`` sets, and the set that each key belongs to. Keys of odd bands are odd."""
        found = [self._band_keys(*way) for way in self._bands(chosen)]
        return np.concatenate([k for k, _ in found]), np.concatenate([d for _, d in found])

    def _band_keys(self, chosen: np.ndarray, band: np.ndarray, need: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        elements, owner, segment, starts = self._segments(chosen, band)
        if not len(elements):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        inner = vectors.mix(elements ^ np.uint64(0x9E3779B97F4A7C15))
        subsets = np.add.reduceat(inner, starts)
        size = np.diff(np.append(starts, len(elements)))
        doc = owner[starts]
        place = vectors.mix((band[doc].astype(np.uint64) << np.uint64(44)) + segment[starts])

        covered = np.bincount(doc, minlength=len(self.sizes))
        thin = covered <= need
        left_out = np.repeat((size > 1) & thin[doc], size)
        at = np.repeat(np.arange(len(starts)), size)[left_out]
        partial = (subsets[at] - inner[left_out]) + place[at]

        covered = covered + np.bincount(doc[size > 1], minlength=len(self.sizes))
        last = np.flatnonzero(chosen & (covered <= need))
        together = vectors.mix(band[last].astype(np.uint64) + np.uint64(1 << 60))
        keys = np.concatenate([vectors.mix(subsets + place), vectors.mix(partial), together]).view(np.int64)
        sets = np.concatenate([doc, doc[at], last])
        return (keys & ~1) | (band[sets] & 1), sets

    def sketches(self) -> list[bytes]:
        """For each set, a bitmap in which every element flips the bit named by the end of its hash.

        Two bitmaps differ in no more bits than the sets in elements. Their length
        follows the set's size, so that they tell long texts apart as well.
        """
        bits = np.ceil(np.log2(np.maximum(self.sizes, 1) * BITS_EACH)).astype(np.int64).clip(*BITS)
        out: list[bytes] = [b""] * len(bits)
        for b in np.unique(bits):
            rows = np.flatnonzero(bits == b)
            place = np.zeros(len(bits), np.int64)
            place[rows] = np.arange(len(rows))
            own = bits[self.owner] == b
            slot = (self.elements[own] & np.uint64((1 << b) - 1)).astype(np.int64)
            counts = np.bincount((place[self.owner[own]] << b) + slot, minlength=len(rows) << b)
            for i, row in zip(rows, np.packbits(counts & 1).reshape(len(rows), -1)):
                out[i] = row.tobytes()
        return out


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, ShingleSets]]:
    for batch in batches:
        for at, to, texts in vectors.chunks(batch.column("text")):
            yield batch.slice(at, to - at), ShingleSets(texts)


def members(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``node`` (the hash of its set, 0 if empty), ``sketch`` and spare segments of every row."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches):
            sketches = pa.array(sets.sketches(), pa.binary())
            columns = [part.column("doc_id"), part.column("text_key"), pa.array(sets.sizes.astype(np.int64)), pa.array(sets.nodes()), sketches]
            columns += [pa.array(spare) for spare in sets.spare().T]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "node", "sketch", "spare_even", "spare_odd"])

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return keyed.mapInArrow(tidy(summarise), "doc_id long, text_key long, n_shingles long, node long, sketch binary, spare_even long, spare_odd long")


def centred_pairs(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of ``centre`` and ``node``: each node with the smallest node it shares an index key with.

    Crowded keys count only for nodes that have no more spare segments (in ``known``)
    than crowded keys.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # equal sets are indexed once per task
        for _, sets in _sets(batches):
            nodes = sets.nodes()
            first = np.zeros(len(nodes), bool)
            first[np.unique(nodes, return_index=True)[1]] = True
            first &= np.array([n not in done for n in nodes.tolist()], bool)
            done.update(nodes[first].tolist())
            keys, doc = sets.keys(first)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(nodes[doc])], ["key", "node"])

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = node = np.zeros(0, np.int64)
        crowded_key = crowded_centre = None  # a crowded group may run over many batches
        for batch in chain(batches, [None]):  # None: the end
            if batch is not None:
                key, node = (np.concatenate([kept, np.array(batch.column(c))]) for kept, c in ((key, "key"), (node, "node")))
            if not len(key):
                continue
            new = np.append(True, (key[1:] != key[:-1]) | (node[1:] != node[:-1]))
            key, node = key[new], node[new]
            starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            size = np.diff(np.append(starts, len(key)))
            first, many = node[starts], size > CROWD
            if key[0] == crowded_key:
                first[0], many[0] = crowded_centre, True
            if many[-1]:
                crowded_key, crowded_centre = key[-1], first[-1]
            end = len(key) if many[-1] or batch is None else starts[-1]  # a small last group may go on
            first, many = np.repeat(first, size)[:end], np.repeat(many, size)[:end]
            told = np.flatnonzero(many | (first != node[:end]))
            odd = key[told] & 1
            columns = [first[told], node[told], many[told] * (1 - odd), many[told] * odd]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["centre", "node", "even", "odd"])
            key, node = key[end:], node[end:]

    keyed = docs.where("doc_id is not null").select("text").mapInArrow(tidy(index), "key long, node long")
    grouped = keyed.repartition("key").sortWithinPartitions("key", "node")
    met = grouped.mapInArrow(tidy(centre), "centre long, node long, even long, odd long").groupBy("centre", "node").agg(
        F.sum("even").alias("even"), F.sum("odd").alias("odd"), F.min(F.col("even") + F.col("odd")).alias("crowded")
    )
    met = stored(met, "jaccard-met")
    counts = met.groupBy(F.col("node").alias("of")).agg(F.sum("even").alias("even"), F.sum("odd").alias("odd")).where("even + odd > 0")
    bound = counts.join(known, F.col("of") == F.col("node")).where("even >= spare_even or odd >= spare_odd").select("of")
    pairs = met.where("centre != node")
    return pairs.where("crowded = 0").select("centre", "node").union(
        pairs.where("crowded = 1").join(bound, F.col("node") == F.col("of"), "left_semi").select("centre", "node")
    )


def may_hold(ids: DataFrame) -> Column:
    """A condition on ``doc_id`` that is true for all ``ids`` and false for most others.

    It is a bitmap of fixed size, whatever the number of ids, so that a join with
    few ids need not shuffle every text.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            bits[np.array(batch.column("place"))] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()], pa.binary())], ["bits"])

    marked = ids.select(place.alias("place")).coalesce(64).mapInArrow(tidy(mark), "bits binary").rdd
    bits = marked.map(lambda r: np.frombuffer(r["bits"], np.uint8)).treeReduce(np.bitwise_or)

    @F.pandas_udf("boolean")
    def held(at: pd.Series) -> pd.Series:
        at = at.to_numpy()
        return pd.Series((bits[at >> 3] >> (7 - (at & 7))) & 1 == 1)

    return held(place)


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` and ``elements`` of the ``wanted`` sets (``doc_id`` of one text and its ``node``)."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches):
            nodes = sets.nodes()
            same = np.flatnonzero(nodes == np.array(part.column("node")))
            elements = [sets.elements[sets.bounds[i]:sets.bounds[i + 1]].tobytes() for i in same]
            yield pa.RecordBatch.from_arrays([pa.array(nodes[same]), pa.array(elements, pa.binary())], ["node", "elements"])

    found = docs.select("doc_id", "text").where(may_hold(wanted)).join(wanted, "doc_id").select("text", "node")
    return found.mapInArrow(tidy(spell), "node long, elements binary")


def beside_centre(pairs: DataFrame, sets: DataFrame, column: str, alike: Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """The pairs (``centre``, ``node``) that ``alike`` accepts, given ``column`` of both sets.

    Rows are sorted so that each centre comes first and is held while the rows
    around it pass by. ``alike`` gets the column and, for each pair, the places of the
    node and of its centre in it.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            rows = batch if held is None else pa.concat_batches([held, batch])
            centre, node = (np.array(rows.column(c)) for c in ("centre", "node"))
            start = np.append(True, centre[1:] != centre[:-1])
            first = np.maximum.accumulate(np.where(start, np.arange(len(rows)), 0))
            held = rows.slice(int(first[-1]), 1)
            pairs = np.flatnonzero((node[first] == centre) & (node != centre))
            pairs = pairs[alike(rows.column(column), pairs, first[pairs])]
            yield pa.RecordBatch.from_arrays([pa.array(centre[pairs]), pa.array(node[pairs])], ["centre", "node"])

    around = pairs.union(pairs.select("centre", "centre").distinct())
    joined = around.join(sets.select(F.col("node").alias("of"), column), F.col("node") == F.col("of")).drop("of")
    return joined.repartition("centre").sortWithinPartitions("centre", "node").mapInArrow(tidy(scan), "centre long, node long")


def folded(sketches: list[np.ndarray]) -> np.ndarray:
    """Sketches of the length that the shortest of them has."""
    width = min(map(len, sketches))
    return np.array([np.bitwise_xor.reduce(s.reshape(-1, width)) for s in sketches])


def plausible(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """The pairs that sizes and sketches do not rule out."""

    def alike(summary: pa.Array, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        sketch, size = unpacked(summary)
        near = 100 * np.minimum(size[a], size[b]) >= LEAST_PERCENT * np.maximum(size[a], size[b])
        most = most_different(size[a], size[b])
        for k in np.flatnonzero(near):
            one, two = folded([sketch[a[k]], sketch[b[k]]])
            near[k] = np.bitwise_count(one ^ two).sum() <= most[k]
        return near

    return beside_centre(pairs, known, "summary", alike)


def unpacked(summary: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Sketches and sizes."""
    return [np.frombuffer(s.as_buffer(), np.uint8) for s in summary.field("sketch")], np.array(summary.field("n_shingles"))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar enough, by exact comparison."""

    def alike(elements: pa.Array, nodes: np.ndarray, centres: np.ndarray) -> np.ndarray:
        keep = []
        for places in zip(nodes.tolist(), centres.tolist()):
            both = np.concatenate([np.frombuffer(elements[i].as_buffer(), np.uint64) for i in places])
            both.sort()
            common = np.count_nonzero(both[1:] == both[:-1])
            keep.append(100 * common >= LEAST_PERCENT * (len(both) - common))
        return np.array(keep, bool)

    return beside_centre(pairs, sets, "elements", alike)


def open_pairs(pairs: DataFrame, groups: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs around one centre that are in different components of ``groups`` but may be similar."""
    around = pairs.union(pairs.select("centre", "centre").distinct())
    placed = around.join(groups.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left").select(
        "centre", "node", F.coalesce("component", "node").alias("component")
    )
    split = placed.groupBy("centre").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    split = split.where("low < high and n > 2").select(F.col("centre").alias("of"), F.ceil(F.col("n") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = (
        placed.join(split, F.col("centre") == F.col("of")).select("centre", "node", "component", block.alias("block"), other.alias("other"))
        .join(known.select(F.col("node").alias("of"), "summary"), F.col("node") == F.col("of"))
        .select("centre", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                "node", "component", "block", "summary")
    )
    keys = ["centre", "one", "two"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in whole_groups(batches, keys):
            node, component, block, one, two = (np.array(batch.column(c)) for c in ("node", "component", "block", "one", "two"))
            sketch, size = unpacked(batch.column("summary"))
            found = [np.zeros((0, 2), np.int64)]
            for start, end in zip(bounds[:-1], bounds[1:]):
                own = slice(start, end)
                i, j = close_pairs(component[own], size[own], folded(sketch[own]), block[own] if one[start] != two[start] else None)
                found.append(np.column_stack([node[own][i], node[own][j]]))
            low_high = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(low_high[:, 0]), pa.array(low_high[:, 1])], ["centre", "node"])

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(tidy(compare), "centre long, node long").distinct()


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Cut sorted batches anew so that no group of equal ``keys`` is split, with the bounds of the groups."""
    rest = None
    for batch in chain(batches, [None]):  # None: the end
        rows = pa.concat_batches([b for b in (rest, batch) if b is not None]) if rest or batch else None
        if not rows:
            continue
        values = np.column_stack([np.array(rows.column(k)) for k in keys])
        starts = np.flatnonzero(np.append(True, (values[1:] != values[:-1]).any(axis=1)))
        if batch is None:
            yield rows, np.append(starts, len(rows))
        else:
            rest = rows.slice(int(starts[-1]))
            if len(starts) > 1:
                yield rows.slice(0, int(starts[-1])), starts


def close_pairs(component: np.ndarray, size: np.ndarray, sketch: np.ndarray, block: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows in different components (and different blocks, if given) that sizes and sketches do not rule out."""
    order = np.argsort(size, kind="stable")
    size, component, sketch = size[order], component[order], sketch[order]
    values, counts = np.unique(component, return_counts=True)
    common = component == values[counts.argmax()]  # most rows, often; pairs among them need no look
    ones, twos = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in np.flatnonzero(~common):
        low, high = np.searchsorted(size, [-(-LEAST_PERCENT * size[i] // 100), 100 * size[i] // LEAST_PERCENT + 1])
        near = np.arange(low, high)
        near = near[(component[near] != component[i]) & (common[near] | (near > i))]
        if block is not None:
            near = near[block[order[near]] != block[order[i]]]
        near = near[np.bitwise_count(sketch[near] ^ sketch[i]).sum(axis=1, dtype=np.int64) <= most_different(size[near], size[i])]
        ones.append(np.full(len(near), i))
        twos.append(near)
    return order[np.concatenate(ones)], order[np.concatenate(twos)]


def placed_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``node`` and ``component`` (of nodes) of every row."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(members(docs), "jaccard-members")
    known = rows.where("node != 0 and doc_id is not null").select(
        "node", "doc_id", F.struct("n_shingles", "sketch").alias("summary"), "spare_even", "spare_odd"
    ).dropDuplicates(["node"])
    known = stored(known, "jaccard-nodes")
    pairs = stored(centred_pairs(docs, known), "jaccard-pairs")

    def confirmed(candidates: DataFrame, name: str) -> DataFrame:
        candidates = stored(candidates, f"{name}-candidates")
        involved = candidates.select("centre").union(candidates.select("node")).distinct().toDF("of")
        wanted = stored(known.join(involved, F.col("node") == F.col("of"), "left_semi").select("doc_id", "node"), f"{name}-wanted")
        return stored(verified(candidates, stored(shingle_sets(docs, wanted), f"{name}-sets")), f"{name}-links")

    links = confirmed(plausible(pairs, known), "jaccard-first")
    groups = stored(components(links), "jaccard-groups")
    more = confirmed(open_pairs(pairs, groups, known), "jaccard-open")
    groups = components(links.union(more))

    placed = rows.select("doc_id", "text_key", "n_shingles", "node").join(
        groups.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left"
    ).select("doc_id", "text_key", "n_shingles", "node", F.coalesce("component", "node").alias("component"))
    return stored(placed, "jaccard-placed")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable by links, itself included) of every row."""
    placed = placed_rows(docs)
    smallest = placed.where("node != 0").groupBy(F.col("component").alias("of")).agg(F.min("doc_id").alias("first_id"))
    named = placed.join(smallest, (F.col("component") == F.col("of")) & (F.col("node") != 0), "left")
    return named.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("first_id", "doc_id")).alias("component_id"))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one row of each group, with all columns; rows without words all stay.

    The row with the smallest id stays, a row without an id only where no other has
    one. Rows are told apart by id and text, so an id that repeats with another text
    loses nothing. Of rows that agree in both, any one stays.
    """
    text_key = F.xxhash64(F.col("text").cast("string"))
    row_id = F.coalesce(F.col("doc_id").cast("long"), text_key)  # a row without an id goes by its text
    rows = placed_rows(docs.select(row_id.alias("doc_id"), "text")).where("node != 0")
    rank = F.struct((F.col("doc_id") == F.col("text_key")).alias("no_id"), "doc_id", "text_key")
    kinds = rows.groupBy("component", rank.alias("rank")).agg(F.count("*").alias("n"))
    first = kinds.groupBy(F.col("component").alias("of")).agg(F.min("rank").alias("first"))
    judged = kinds.join(first, F.col("component") == F.col("of")).select(
        F.col("rank.doc_id").alias("other_id"), F.col("rank.text_key").alias("other_key"), (F.col("rank") == F.col("first")).alias("stays"), "n"
    )
    judged = stored(judged.where("not stays or n > 1"), "jaccard-judged")
    same = (F.col("id") == F.col("other_id")) & (F.col("key") == F.col("other_key"))
    # Rows travel whole, so that their columns may have any names.
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("whole")
    wrapped = docs.select(whole, row_id.alias("id"), text_key.alias("key"))
    kept = wrapped.join(judged, same, "left_anti").select("whole.*")
    repeated = judged.where("stays")
    if repeated.isEmpty():
        return kept
    return kept.union(wrapped.join(repeated, same, "left_semi").dropDuplicates(["id", "key"]).select("whole.*"))


def jaccard_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups over every document in ``documents``."""
    return near_duplicates(read(spark, source_dir, "documents"))
