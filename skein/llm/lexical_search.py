"""Ranks all documents for many search items at once, sharing the work that items have in common.

Items that hold the same terms need the same sums. Neighbouring terms of the items, in one common
order, that occur together in several items become one node; nodes pair up again until nothing is
shared. A document's accumulators are then filled along this graph: once for each term, once for
each shared node, and once for each item from what is left of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.words import ALPHANUMERIC, Lookup, chunks, hashed_words, text_bytes

K = 10
# Item text that tasks hold at a time; more items are searched for in several blocks.
BLOCK_BYTES = 4 << 20
# Accumulators that a task fills at a time.
_ACCUMULATORS = 1 << 21


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = K,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The ``k`` documents that match each item best, by a score of term frequency and rarity in integers.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z as a-z. Returns ``item_id``,
    ``rank`` from 1, the id column and ``score``; equal scores go by the smaller id, and documents
    without a common term are never listed. Null and empty texts have no terms and don't count as
    documents. Rows of an equal item id are one item with the terms of all. A document given in
    several rows counts as often, and is listed once, by its best row. Rows without an id are left out.
    """
    own = items.select(F.col(item_id_column).cast("long").alias("item"), F.col(item_text_column).alias("text")).dropna()
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).dropna()
    size = own.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES) or 1
    found = None
    for block in range(blocks):
        part = own.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()  # about BLOCK_BYTES
        search = _Search(part.combine_chunks(), k)
        search.weigh(texts.select("text").mapInArrow(search.count, "term long, docs long, words long"))
        best = texts.mapInArrow(search.best, "item_id long, doc_id long, score long")
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (
        found.groupBy("item_id", "doc_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("item_id", "rank", F.col("doc_id").alias(id_column), "score")
    )


class SharedSums:
    """Sums over several lists of different numbers, with common parts added up once.

    ``values`` are the lists one after the other, each in the same order of its numbers; ``owners``
    says whose each value is. Numbers are below ``n``.
    """

    def __init__(self, values: np.ndarray, owners: np.ndarray, n: int):
        self.steps = []
        while len(values) > 1:
            pair = values[:-1] * n + values[1:]
            together = np.flatnonzero(owners[:-1] == owners[1:])
            _, which, count = np.unique(pair[together], return_inverse=True, return_counts=True)
            # A pair is taken where it is more common than the pairs it overlaps with.
            weight = np.zeros(len(pair) + 2, dtype=np.int64)
            weight[together + 1] = np.where(count > 1, count * len(count) + np.arange(len(count)), 0)[which]
            at = np.flatnonzero((weight[1:-1] > weight[:-2]) & (weight[1:-1] > weight[2:]))
            shared, which, count = np.unique(pair[at], return_inverse=True, return_counts=True)
            if not (count > 1).any():
                break
            at, number = at[count[which] > 1], (np.cumsum(count > 1) - 1)[which[count[which] > 1]]
            shared = shared[count > 1]
            self.steps.append((shared // n, shared % n))
            values = values.copy()
            values[at] = n + number
            values, owners, n = np.delete(values, at + 1), np.delete(owners, at + 1), n + len(shared)
        self.values, self.nodes = values, n
        self.starts = np.flatnonzero(np.diff(owners, prepend=-1))

    @property
    def size(self) -> int:
        return self.nodes + len(self.values)

    def of(self, rows: np.ndarray) -> np.ndarray:
        """For each list, the sum of the rows that it names."""
        filled = np.empty((self.nodes, rows.shape[1]), dtype=rows.dtype)
        filled[: len(rows)] = rows
        n = len(rows)
        for left, right in self.steps:
            np.add(filled[left], filled[right], out=filled[n : n + len(left)])
            n += len(left)
        return np.add.reduceat(filled[self.values], self.starts, axis=0)


class _Search:
    """The terms of some items, and how tasks count them and score documents by them."""

    def __init__(self, items: pa.Table, k: int):
        self.k = k
        texts = items.column("text").combine_chunks() if items.num_rows else pa.array([], pa.string())
        words, bounds = hashed_words(*text_bytes(texts), ALPHANUMERIC)
        self.terms = Lookup(words)
        self.items, row_item = np.unique(items.column("item").to_numpy(), return_inverse=True)
        n = max(len(self.terms.keys), 1)
        held = np.unique(np.repeat(row_item, np.diff(bounds)) * n + np.searchsorted(self.terms.keys, words))
        owner, term = held // n, held % n
        common = np.bincount(term, minlength=n)
        order = np.lexsort((term, -common[term], owner))  # terms of many items first
        self.sums = SharedSums(term[order], owner[order], n)
        self.items = self.items[np.unique(owner)]  # items without terms match nothing

    def _postings(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For chunks of texts: number of the first, all their term counts; text, item term and its count there."""
        data, offsets = text_bytes(texts)
        n = max(len(self.terms.keys), 1)
        for first, last in chunks(offsets):
            words, bounds = hashed_words(data, offsets[first : last + 1], ALPHANUMERIC)
            at, term = self.terms.find(words)
            entry, count = np.unique((np.searchsorted(bounds, at, "right") - 1) * n + term, return_counts=True)
            yield first, np.diff(bounds), entry // n, entry % n, count

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents that hold each term; without a term, all documents that have words, and their words."""
        held = np.zeros(len(self.terms.keys), dtype=np.int64)
        docs = words = 0
        for batch in batches:
            for _, sizes, _, term, _ in self._postings(batch.column(0)):
                held += np.bincount(term, minlength=len(held))
                docs, words = docs + int(np.count_nonzero(sizes)), words + int(sizes.sum())
        keys = self.terms.keys.view(np.int64).tolist()
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *keys], pa.int64()), pa.array([docs, *held.tolist()]), pa.array([words] + [0] * len(held))],
            ["term", "docs", "words"],
        )

    def weigh(self, counts: DataFrame) -> None:
        totals = counts.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))
        found = {row["term"]: row for row in totals.collect()}  # terms of one block of items only
        self.docs, self.words = (found[None]["docs"], found[None]["words"]) if None in found else (0, 0)
        held = [found[term]["docs"] if found else 0 for term in self.terms.keys.view(np.int64).tolist()]
        self.weights = np.array([floor(1000 * log((2 * self.docs + 2) / (2 * n + 1))) for n in held], dtype=np.int64)

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of a partition for each item."""
        pool = _Best(len(self.items), self.k)
        step = max(1, _ACCUMULATORS // self.sums.size)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, sizes, doc, term, count in self._postings(batch.column(1)):
                if not len(term):
                    continue
                most = 90 * int(sizes.max()) * self.docs
                length = sizes if most < 1 << 63 else sizes.astype(object)
                scale = (10 + 90 * length * self.docs // self.words).astype(np.int64)
                impact = self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * scale[doc]))
                for start in range(0, len(sizes), step):
                    a, b = np.searchsorted(doc, (start, start + step))
                    rows = np.zeros((len(self.terms.keys), min(step, len(sizes) - start)), dtype=np.int64)
                    rows[term[a:b], doc[a:b] - start] = impact[a:b]
                    pool.add(ids[first + start : first + start + rows.shape[1]], self.sums.of(rows))
        item, doc, score = pool.kept()
        yield pa.RecordBatch.from_arrays([pa.array(self.items[item]), pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"])


class _Best:
    """The ``k`` best scores above 0 for each of ``n`` items among the documents seen so far."""

    def __init__(self, n: int, k: int):
        self.k, self.bar = k, np.ones(n, dtype=np.int64)
        self.found = [np.zeros((3, 0), dtype=np.int64)]
        self.waiting = 0

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        item, at = np.nonzero(scores >= self.bar[:, None])
        self.found.append(np.stack([item, docs[at], scores[item, at]]))
        self.waiting += len(item)
        if self.waiting > 4 * self.k * len(self.bar):
            self.kept()

    def kept(self) -> np.ndarray:
        """Items, documents and scores; forgets the rest."""
        found = np.concatenate(self.found, axis=1)
        found = found[:, np.lexsort((-found[2], found[1], found[0]))]
        again = np.zeros(found.shape[1], dtype=bool)
        again[1:] = (found[0, 1:] == found[0, :-1]) & (found[1, 1:] == found[1, :-1])
        found = found[:, ~again]
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        last = found[:, place == self.k - 1]
        self.bar[last[0]] = last[2]
        self.found, self.waiting = [found[:, place < self.k]], 0
        return self.found[0]
