"""Benchmark passages in documents, by a prefix-filtered join of word shingles.

Every window of consecutive words of a benchmark item is looked for. A document that holds the
window holds all its shingles, so the window's rarest shingle in the corpus, its necessary prefix,
is enough to find candidates. Its place in the window says where the window would begin; it has to
lie within the document, and then its words are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.shared import small_batches
from skein.llm.words import ALPHANUMERIC, Lookup, chunks, hashed_words, runs, text_bytes

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# A document is contaminated when one in so many of its words lies in benchmark passages.
CONTAMINATED_ONE_IN = 20
# Benchmark text that tasks search for at a time, in ten times as much memory; a larger benchmark takes several blocks.
BLOCK_BYTES = 16 << 20


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    one_in: int = CONTAMINATED_ONE_IN,
) -> DataFrame:
    """Measure how much of each document lies in passages of benchmark items.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z as a-z. An item of fewer
    words than a window is one window; items without words are never found. Returns the id column,
    ``n_words``, ``n_hit`` (words inside a window's occurrence), ``item_ids`` (sorted, different ids
    of the items found) and ``contaminated``. Null and empty texts have no words. Rows of an equal
    item id are one item; words of an item without an id count as hit, but it isn't listed. Repeated
    documents get a row each; other columns are ignored.
    """
    size = items.agg(F.coalesce(F.sum(F.octet_length(item_text_column)), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES) or 1
    own = items.select(F.col(item_id_column).cast("long").alias("item"), F.col(item_text_column).alias("text"))
    found = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<int>)").alias("hit"),
        F.expr("cast(array() as array<bigint>)").alias("items"),
    )
    texts, schema = found.select("text"), found.schema
    for block in range(blocks):
        part = own.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()  # at most about BLOCK_BYTES
        index = _Index(part.combine_chunks(), window_words)
        index.order(_occurrences(texts, index))
        found = found.mapInArrow(index.search, schema)
    return found.select(
        F.col("id").alias(id_column),
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        F.col("items").alias("item_ids"),
        ((F.size("hit") > 0) & (one_in * F.size("hit") >= F.col("n_words"))).alias("contaminated"),
    )


def _occurrences(texts: DataFrame, index: _Index) -> pa.Table:
    """How often each shingle of the items occurs in all documents; those of one block of items only."""
    lookups = index.shingles

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for first, last in chunks(offsets):
                words, _ = hashed_words(data, offsets[first : last + 1], ALPHANUMERIC)
                for size, lookup in lookups.items():
                    _, which = lookup.find(runs(words, size))
                    shingle, n = np.unique(lookup.keys[which], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(shingle.view(np.int64)), pa.array(n)], ["shingle", "n"])

    with small_batches(texts.sparkSession):
        return texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()


class _Index:
    """Windows of some items, found by one shingle each.

    All items' words lie in one array and a window is a place in it, so the index takes some ten
    times as much memory as the items' text.
    """

    def __init__(self, items: pa.Table, window_words: int):
        texts = items.column("text").combine_chunks() if items.num_rows else pa.array([], pa.string())
        self.items = items.column("item").to_pylist()
        data, offsets = text_bytes(texts)
        parts = [hashed_words(data, offsets[a : b + 1], ALPHANUMERIC) for a, b in chunks(offsets)]
        self.words = np.concatenate([np.zeros(0, dtype=np.uint64), *[words for words, _ in parts]])
        counts = np.concatenate([np.zeros(0, dtype=np.int64), *[np.diff(bounds) for _, bounds in parts]])
        begins = np.cumsum(counts) - counts
        length = np.minimum(window_words, counts)
        n = np.where(length > 0, counts - length + 1, 0)
        self.owners = np.repeat(np.arange(len(counts), dtype=np.int32), n)
        self.starts = (np.arange(n.sum()) + np.repeat(begins - np.cumsum(n) + n, n)).astype(np.int32)
        self.lengths = np.repeat(length.astype(np.int32), n)
        # Items of fewer words than a shingle are found by all their words.
        size_of = np.minimum(length, SHINGLE_WORDS)
        last = np.repeat(begins + counts - size_of, counts)  # where the last shingle of each word's item begins
        size_of = np.repeat(size_of, counts)
        self.shingles = {}
        for size in np.unique(size_of).tolist():
            whole = np.flatnonzero((size_of == size) & (np.arange(len(self.words)) <= last))
            self.shingles[size] = Lookup(runs(self.words, size)[whole])
        self.by_size = {}

    def order(self, occurrences: pa.Table) -> None:
        """Choose the rarest shingle of each window, the first of equally rare ones."""
        shingles = occurrences.column("shingle").to_numpy().view(np.uint64)
        for size, lookup in self.shingles.items():
            at, which = lookup.find(shingles)
            counts = np.zeros(len(lookup.keys), dtype=np.int64)
            counts[which] = occurrences.column("n").to_numpy()[at]
            hashed = runs(self.words, size)
            counts = counts[np.minimum(np.searchsorted(lookup.keys, hashed), len(counts) - 1)]
            windows = np.flatnonzero(np.minimum(self.lengths, SHINGLE_WORDS) == size).astype(np.int32)
            starts, lengths = self.starts[windows], self.lengths[windows]
            place, fewest = np.zeros(len(windows), dtype=np.int32), counts[starts]
            for i in range(1, int(lengths.max()) - size + 1):
                found = counts[starts + np.minimum(i, lengths - size)]
                rarer = found < fewest
                place[rarer], fewest[rarer] = i, found[rarer]
            rarest = hashed[starts + place]
            order = np.argsort(rarest, kind="stable")
            chosen = Lookup(rarest)
            first = np.searchsorted(rarest[order], chosen.keys)
            self.by_size[size] = (windows[order], place[order], chosen, np.append(first, len(order)))
        self.shingles = {}

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            n_words, hit, items = [], batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for first, last in chunks(offsets):
                words, bounds = hashed_words(data, offsets[first : last + 1], ALPHANUMERIC)
                n_words.append(np.diff(bounds))
                starts, windows = self._occurring(words, bounds)
                docs = np.searchsorted(bounds, starts, "right") - 1
                for doc in np.unique(docs).tolist():
                    mine = docs == doc
                    at, lengths = starts[mine] - bounds[doc], self.lengths[windows[mine]]
                    steps = np.zeros(bounds[doc + 1] - bounds[doc] + 1, dtype=np.int64)
                    np.add.at(steps, at, 1)
                    np.add.at(steps, at + lengths, -1)
                    hit[first + doc] = sorted({*hit[first + doc], *np.flatnonzero(np.cumsum(steps)).tolist()})
                    found = {self.items[i] for i in self.owners[windows[mine]].tolist()} - {None}
                    items[first + doc] = sorted({*items[first + doc], *found})
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(np.concatenate(n_words) if n_words else [], pa.int64()),
                    pa.array(hit, pa.list_(pa.int32())),
                    pa.array(items, pa.list_(pa.int64())),
                ],
                batch.schema.names,
            )

    def _occurring(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur in the texts, and which."""
        all_starts, all_windows = [], []
        for size, (windows, place, lookup, first) in self.by_size.items():
            at, which = lookup.find(runs(words, size))
            n = first[which + 1] - first[which]
            entry = np.repeat(first[which] - np.cumsum(n) + n, n) + np.arange(n.sum())
            at, window = np.repeat(at, n), windows[entry]
            start, length = at - place[entry], self.lengths[window]
            doc = np.searchsorted(bounds, at, "right") - 1
            fits = (start >= bounds[doc]) & (start + length <= bounds[doc + 1])
            start, window, length = start[fits], window[fits], length[fits]
            for i in range(int(length.max(initial=0))):
                inside = np.minimum(i, length - 1)
                same = words[start + inside] == self.words[self.starts[window] + inside]
                start, window, length = start[same], window[same], length[same]
            all_starts.append(start)
            all_windows.append(window)
        empty = np.zeros(0, dtype=np.int64)
        return np.concatenate([empty, *all_starts]), np.concatenate([empty, *all_windows])
