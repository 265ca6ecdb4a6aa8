"""Near-duplicate documents by a Hamming join of b-bit MinHash signatures.

A signature has 60 symbols of 11 bits, in 12 chunks of 5. Two texts whose sets of word shingles
have a similarity of s differ in a symbol with a chance of 1 - s. The wanted similarity gives the
distance in symbols within which all but 5 in 10,000 of the pairs at that similarity are: 23 at
0.80. By the pigeonhole principle such a pair differs in one symbol at most in some chunk, so keys that
leave out each symbol of a chunk in turn bring all pairs within the distance together.

Texts with equal shingle sets are one class from the start. Classes that share keys form clusters.
In a cluster, each class is first held against the class that most others share keys with. Those that are
similar to it are joined, and need no comparison among each other; only the rest meet
the cluster, in blocks. There each pair within the signature distance is held against the full shingle sets
unless the two are already linked. So neither copies nor near copies expand into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.shared import Workspace, connected_components
from skein.llm.words import SPACED, chunks, hashed_words, mix, shingles, text_bytes
from skein.operators.joins import fits_broadcast, lookup_join

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 85
CHUNKS, SYMBOLS, SYMBOL_BITS = 12, 5, 11
# Share of the pairs at the wanted similarity that the distance may miss.
MISSED = 0.0005
# Shingles of the classes that one block of a cluster holds, about.
BLOCK_SHINGLES = 1 << 15

_LANE = SYMBOL_BITS + 1  # a free bit above each symbol, for counting the symbols that differ
_FULL = sum(((1 << SYMBOL_BITS) - 1) << (_LANE * i) for i in range(SYMBOLS))
_FLAGS = sum(1 << (_LANE * i + SYMBOL_BITS) for i in range(SYMBOLS))
_MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, CHUNKS * SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_similarity_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Returns the id column, ``n_shingles``, ``component_id`` (smallest id of the group) and ``kept``
    (true for that document). Null, empty and wordless texts have no shingles and stand alone;
    a text of fewer than ``shingle_words`` words is one shingle. Ids are taken as unique long values;
    rows repeated in full are returned as often as given. Other columns are ignored.
    """
    spark = docs.sparkSession
    workspace = Workspace(spark, "near_duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = workspace.save(
        texts.mapInArrow(
            lambda batches: _signatures(batches, shingle_words),
            "id long, n_shingles long, set_a long, set_b long, chunks array<long>",
        )
    )
    # One class for each different shingle set, named after its smallest document.
    classes = workspace.save(
        signed.where("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min("id").alias("rep"), F.first("n_shingles").alias("n"), F.first("chunks").alias("chunks"))
    )
    links = _similar_classes(texts, classes, workspace, shingle_words, min_similarity_percent)
    joined = connected_components(links, workspace)
    grouped = workspace.save(
        classes.join(joined, classes["rep"] == joined["node"], "left").select(
            "set_a", "set_b", F.coalesce("component", "rep").alias("component_id")
        )
    )
    return signed.join(grouped, ["set_a", "set_b"], "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def _distance(symbols: int, percent: int, missed: float) -> int:
    """In how many of its symbols a pair at the similarity differs at most, but for a share ``missed`` of such pairs."""
    same = percent / 100
    found = 0.0
    for differ in range(symbols):
        found += comb(symbols, differ) * (1 - same) ** differ * same ** (symbols - differ)
        if 1 - found <= missed:
            return differ
    return symbols


def _left_out(percent: int) -> int:
    """Symbols of a chunk that keys leave out: some chunk of any pair within the distance differs in no more."""
    return _distance(CHUNKS * SYMBOLS, percent, MISSED) // CHUNKS


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for first, last in chunks(offsets):
            words, bounds = hashed_words(data, offsets[first : last + 1], SPACED)
            found, at = shingles(words, bounds, size)
            n = np.diff(at)
            some = np.flatnonzero(n)
            sums = np.zeros((2, last - first), dtype=np.uint64)
            packed = np.zeros((last - first, CHUNKS), dtype=np.uint64)
            if len(some):
                starts = at[:-1][some]
                sums[0, some] = np.add.reduceat(mix(found), starts)
                sums[1, some] = np.add.reduceat(mix(found + np.uint64(0x1234567)), starts)
                for i, multiplier in enumerate(_MULTIPLIERS):
                    least = np.minimum.reduceat(found * multiplier, starts)
                    symbol = mix(least) >> np.uint64(64 - SYMBOL_BITS)
                    packed[some, i // SYMBOLS] |= symbol << np.uint64(_LANE * (i % SYMBOLS))
            lists = pa.ListArray.from_arrays(
                np.arange(0, packed.size + 1, CHUNKS, dtype=np.int32), pa.array(packed.view(np.int64).ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.array(n), *map(pa.array, sums.view(np.int64)), lists],
                ["id", "n_shingles", "set_a", "set_b", "chunks"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for first, last in chunks(offsets):
            words, bounds = hashed_words(data, offsets[first : last + 1], SPACED)
            found, at = shingles(words, bounds, size)
            sets = pa.ListArray.from_arrays(at.astype(np.int32), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), sets], ["rep", "shingles"])


def _similar_classes(
    texts: DataFrame, classes: DataFrame, workspace: Workspace, size: int, percent: int
) -> DataFrame:
    """Links (a, b) between classes that join all classes whose shingle sets are similar."""
    n_left_out = _left_out(percent)
    left_out = [
        _FULL ^ sum(((1 << SYMBOL_BITS) - 1) << (_LANE * i) for i in places) for places in combinations(range(SYMBOLS), n_left_out)
    ]
    keys = classes.select(
        "rep",
        F.explode(
            F.array(
                *(
                    F.xxhash64(F.lit(c * len(left_out) + i), F.col("chunks")[c].bitwiseAND(F.lit(mask)))
                    for c in range(CHUNKS)
                    for i, mask in enumerate(left_out)
                )
            )
        ).alias("key"),
    )
    shared = workspace.save(
        keys.groupBy("key").agg(F.min("rep").alias("hub"), F.max("rep").alias("other")).where("hub < other").select("key", "hub")
    )
    near = keys.join(shared, "key").where("rep > hub").select(F.col("hub").alias("a"), F.col("rep").alias("b"))
    clusters = connected_components(near, workspace)
    members = workspace.save(
        clusters.join(classes, clusters["node"] == classes["rep"]).select("component", "rep", "n", "chunks")
    )
    def sets_of(ids: DataFrame) -> DataFrame:
        wanted = ids.select(F.col("rep").alias("id"))
        held = texts.join(F.broadcast(wanted) if fits_broadcast(wanted) else wanted, "id", "left_semi")
        return held.mapInArrow(lambda batches: _shingle_sets(batches, size), "rep long, shingles array<long>")

    shares = near.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("shares"))
    hubs = workspace.save(clusters.join(shares, "node").groupBy("component").agg(F.max_by("node", F.struct("shares", -F.col("node"))).alias("rep")))
    hub_sets = hubs.join(sets_of(hubs), "rep").select("component", F.col("rep").alias("hub"), F.col("shingles").alias("hub_shingles"))
    lookups: list[DataFrame] = []
    beside_hub = lookup_join(members.join(sets_of(members), "rep"), hub_sets, "component", held=lookups)
    judged = workspace.save(
        beside_hub.select("component", "rep", "n", "chunks", "shingles", "hub", "hub_shingles").mapInArrow(
            lambda batches: _beside_hub(batches, percent),
            "component long, rep long, n long, chunks array<long>, shingles array<long>, hub long, joined boolean",
        )
    )
    for lookup in lookups:
        lookup.unpersist()
    # Joined classes and the others are dealt to blocks apart. Blocks of the others meet all blocks, but each pair once.
    blocks = workspace.save(
        judged.groupBy("component")
        .agg(
            F.ceil(F.sum(F.when(F.col("joined"), 0).otherwise(F.col("n"))) / BLOCK_SHINGLES).cast("int").alias("others"),
            F.ceil(F.sum(F.when(F.col("joined"), F.col("n")).otherwise(0)) / BLOCK_SHINGLES).cast("int").alias("linked"),
        )
        .where("others > 0")
    )
    packs = workspace.save(
        judged.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("rep"), F.when(F.col("joined"), F.col("linked")).otherwise(F.col("others"))).cast("int"))
        .groupBy("component", "others", "linked", "joined", "block")
        .agg(F.collect_list(F.struct("rep", "chunks", "shingles")).alias("classes"))
    )

    def numbered(joined: bool, first: Column, last: str) -> Column:
        met = F.when(F.col(last) > first, F.sequence(first, F.col(last) - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(met, lambda i: F.struct(F.lit(joined).alias("joined"), i.alias("other")))

    meets = F.concat(numbered(False, F.col("block"), "others"), numbered(True, F.lit(0), "linked"))
    ours = packs.where("not joined").select("component", "block", F.inline(meets), F.col("classes").alias("left"))
    theirs = packs.select("component", "joined", F.col("block").alias("other"), F.col("classes").alias("right"))
    pairs = ours.join(theirs, ["component", "joined", "other"]).select(
        (~F.col("joined") & (F.col("block") == F.col("other"))).alias("same"), "joined", "left", "right"
    )
    found = workspace.save(pairs.mapInArrow(lambda batches: _block_links(batches, percent), "a long, b long"))
    return judged.where("joined and rep != hub").select(F.col("hub").alias("a"), F.col("rep").alias("b")).unionByName(found)


def _beside_hub(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Whether each class is similar to its cluster's hub; the hub is to itself."""
    for batch in batches:
        joined = []
        for own, hub in zip(batch.column(4), batch.column(6)):
            own, hub = own.values.to_numpy().view(np.uint64), hub.values.to_numpy().view(np.uint64)
            common = int((hub[np.minimum(np.searchsorted(hub, own), len(hub) - 1)] == own).sum())
            joined.append(100 * common >= percent * (len(own) + len(hub) - common))
        yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(joined, pa.bool_())], [*batch.schema.names[:6], "joined"])


class _Block:
    def __init__(self, classes: pa.StructArray):
        self.ids = classes.field("rep").to_numpy()
        self.signatures = classes.field("chunks").flatten().to_numpy().view(np.uint64).reshape(len(self.ids), CHUNKS)
        sets = classes.field("shingles")
        self.at = np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())])
        self.shingles = sets.flatten().to_numpy().view(np.uint64)

    def set(self, i: int) -> np.ndarray:
        return self.shingles[self.at[i] : self.at[i + 1]]


def _block_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            left = _Block(batch.column(2).slice(i, 1).flatten())
            same, joined = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
            right = left if same else _Block(batch.column(3).slice(i, 1).flatten())
            links = _links(left, right, same, joined, percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in links], pa.int64()), pa.array([x[1] for x in links], pa.int64())], ["a", "b"]
            )


def _links(left: _Block, right: _Block, same: bool, joined: bool, percent: int) -> list[tuple[int, int]]:
    """Links between classes of two blocks that join what no earlier link has joined; all on the right may be already."""
    group = np.arange(len(right.ids)) * (not joined) + len(left.ids)  # of the right block's classes, then of the left one's
    own = group.copy() if same else np.arange(len(left.ids))
    max_distance = _distance(CHUNKS * SYMBOLS, percent, MISSED)
    links = []
    for i in range(len(left.ids)):
        differ = ((right.signatures ^ left.signatures[i]) + np.uint64(_FULL)) & np.uint64(_FLAGS)
        distance = np.bitwise_count(differ).sum(axis=1)
        near = np.flatnonzero(distance <= max_distance)
        near = near[near > i] if same else near
        near = near[np.argsort(distance[near], kind="stable")]
        take = 4
        while len(near := near[group[near] != own[i]]):
            for j in _similar(left.set(i), right, near[:take], percent):
                if group[j] != own[i]:
                    links.append((int(left.ids[i]), int(right.ids[j])))
                    old, new = group[j], own[i]
                    group[group == old] = new
                    own = group if same else np.where(own == old, new, own)
            near, take = near[take:], take * 4
    return links


def _similar(one: np.ndarray, block: _Block, others: np.ndarray, percent: int) -> np.ndarray:
    sizes = block.at[others + 1] - block.at[others]
    all_of_them = np.concatenate([block.set(j) for j in others])
    place = np.minimum(np.searchsorted(one, all_of_them), len(one) - 1)
    common = np.add.reduceat((one[place] == all_of_them).astype(np.int64), np.cumsum(sizes) - sizes)
    return others[100 * common >= percent * (len(one) + sizes - common)]
