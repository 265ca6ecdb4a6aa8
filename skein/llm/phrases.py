"""Collocations of each language: frequent phrases whose parts rarely occur without each other.

Frequent phrases are mined by partitioning. Each shard of the corpus reports the phrases it holds
more often than its share of a tenth of the support. What all shards together keep back stays below
that tenth, so a phrase with the full support shows the other nine in the reports. All reported
phrases that do are candidates, and are then counted exactly in the whole corpus. Longer phrases
are mined after shorter ones, and only where all their pairs are candidates.

Mining works on 64-bit hashes, and candidates are the bits of a map of fixed size: phrases that
share a bit by chance are counted too, and fall away then. The exact counts are of the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.shared import Workspace, small_batches
from skein.llm.words import chunks, mix, placed_words, runs, text_bytes
from skein.operators.joins import lookup_join

MAX_WORDS = 4
MIN_COUNT = 30
PER_LANGUAGE = 2000
# A phrase is part of a longer one that occurs at least so often, compared with it.
PART_PERCENT = 80
UNKNOWN_LANGUAGE = "und"
# Part of the support that shards may keep back. With more, they report less, but there are more false candidates.
KEPT_BACK_PERCENT = 10
# Different phrases that a task counts before it reports them as a shard.
SHARD_PHRASES = 2_000_000
# Bytes of text for a task of the exact count, if there is enough for all cores. Each gives a row for every
# frequent phrase it meets, so fewer tasks exchange fewer rows.
TASK_BYTES = 64 << 20

_MAP_BITS, _PIECE_BITS = 27, 19  # candidates: 16 MB in 256 pieces

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = True
_WORDS = ~_BREAKS
_WORDS[[32, 9]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def collocations(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    min_count: int = MIN_COUNT,
    per_language: int = PER_LANGUAGE,
    part_percent: int = PART_PERCENT,
) -> DataFrame:
    """The best phrases of 2 to 4 words in each language, by how seldom their parts occur apart.

    Texts are cut into pieces at ``.,;:!?`` and line ends and those into words at spaces and tabs, A-Z
    as a-z. A phrase found ``a`` times is cut in two where the parts, found ``l`` and ``r`` times, make
    2,000,000 * a / (l + r) smallest; that is its ``score``, rounded down. Phrases inside a longer one that occurs at
    least ``part_percent`` as often are left out. Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (words of the language) and ``score``. A null language counts as ``und``, null
    and empty texts have no words, repeated rows count each, and other columns are ignored.
    """
    workspace = Workspace(docs.sparkSession, "phrases")
    texts = docs.select(
        F.coalesce(F.col(language_column).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_column).alias("text")
    ).where("text is not null")
    counted = workspace.save(_phrase_counts(texts, min_count))
    frequent = counted.where("size > 0").select("lang", "phrase", "size", "a")
    scored = workspace.save(_scored(frequent))
    longer = scored.where("size > 2").select("lang", F.explode(_inner_phrases()).alias("phrase"), "a")
    inside = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    whole = scored.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (_exact(F.lit(100)) * F.col("longer") < _exact(F.lit(part_percent)) * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = whole.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= per_language)
    totals = counted.where("size = 0").select("lang", F.col("a").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _exact(number: Column) -> Column:
    return number.cast("decimal(19,0)")


def _scored(frequent: DataFrame) -> DataFrame:
    """Phrases of two words and more with the cut that scores lowest. Parts are as frequent as the phrase, so all are there."""
    parts = F.split("phrase", " ")
    cuts = frequent.where("size > 1").select(
        "lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), parts.alias("parts")
    )
    cuts = cuts.select(
        "lang", "phrase", "size", "a", "k",
        F.array_join(F.slice("parts", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("parts", F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("rest"),
    )
    cuts = lookup_join(cuts, frequent.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
    cuts = lookup_join(cuts, frequent.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
    score = F.expr("(2000000bd * cast(a as decimal(19,0))) div (cast(l as decimal(19,0)) + r)").cast("long")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("lowest")
    return cuts.groupBy("lang", "phrase", "size", "a").agg(lowest).select("lang", "phrase", "size", "a", "lowest.l", "lowest.r", "lowest.score")


def _inner_phrases() -> Column:
    """All shorter phrases of two words and more within a phrase."""
    parts = F.split("phrase", " ")
    places = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda at: F.struct(at.alias("at"), n.alias("n"))),
        )
    )
    return F.transform(places, lambda p: F.array_join(F.slice(parts, p["at"], p["n"]), " "))


def _phrase_counts(texts: DataFrame, min_count: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` in words and count ``a`` of all frequent phrases; size 0 counts all words."""
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    miner = _Miner(size, min_count)
    for sizes in ((1,), (2,), range(3, MAX_WORDS + 1)):
        reports = texts.mapInArrow(miner.reporting(sizes), "phrase long, n long")
        possible = reports.groupBy("phrase").agg(F.sum("n").alias("n")).where(100 * F.col("n") >= (100 - KEPT_BACK_PERCENT) * min_count)
        miner.allow(possible.select("phrase"))
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    counted = texts.coalesce(tasks).mapInArrow(miner.count, "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("a")).where((F.col("size") == 0) | (F.col("a") >= min_count))


class _Miner:
    """What tasks need to know to report and to count phrases."""

    def __init__(self, corpus_bytes: int, min_count: int):
        self.corpus_bytes, self.min_count = max(corpus_bytes, 1), min_count
        self.map = np.zeros(1 << (_MAP_BITS - 3), dtype=np.uint8)

    def allow(self, phrases: DataFrame) -> None:
        """Mark candidates in the map. A piece of the map has 2^19 places, so no group grows beyond that."""
        place = F.shiftrightunsigned("phrase", 64 - _MAP_BITS).cast("int").alias("place")
        pieces = phrases.select(place).distinct().groupBy(F.shiftright("place", _PIECE_BITS).alias("piece")).agg(F.collect_list("place").alias("places"))
        with small_batches(phrases.sparkSession):
            found = pieces.mapInArrow(_map_pieces, "piece int, bits binary").collect()  # 16 MB at most
        for row in found:
            bits = np.frombuffer(row["bits"], dtype=np.uint8)
            self.map[row["piece"] * len(bits) : (row["piece"] + 1) * len(bits)] |= bits

    def _allowed(self, phrases: np.ndarray) -> np.ndarray:
        place = phrases >> np.uint64(64 - _MAP_BITS)
        return (self.map[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def reporting(self, sizes: range | tuple[int, ...]):
        def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard = _Counts()
            for chunk in _chunks(batches):
                shard.bytes += len(chunk.data)
                shard.add(*np.unique(np.concatenate([self._mined(chunk, size) for size in sizes]), return_counts=True))
                if shard.full():
                    yield self._report(shard)
                    shard = _Counts()
            yield self._report(shard)

        return report

    def _report(self, shard: _Counts) -> pa.RecordBatch:
        phrases, n = shard.merged()
        own = n > KEPT_BACK_PERCENT * self.min_count * shard.bytes // (100 * self.corpus_bytes)
        return pa.RecordBatch.from_arrays([pa.array(phrases[own].view(np.int64)), pa.array(n[own])], ["phrase", "n"])

    def _mined(self, chunk: _Chunk, size: int) -> np.ndarray:
        """All phrases of a size whose parts, the words or pairs in them, are candidates."""
        phrases, inside = chunk.phrases(size)
        if size > 1:
            part = min(size - 1, 2)
            fits = self._allowed(chunk.phrases(part)[0])
            for i in range(size - part + 1):
                inside = inside & fits[i : i + len(phrases)]
        return phrases[inside]

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All candidates by name, and the number of words of each language."""
        counts, words = _Counts(), {}
        for chunk in _chunks(batches):
            for language, n in zip(*np.unique(chunk.language, return_counts=True)):
                words[chunk.languages[language]] = words.get(chunk.languages[language], 0) + int(n)
            for size in range(1, MAX_WORDS + 1):
                phrases, inside = chunk.phrases(size)
                at = np.flatnonzero(inside & self._allowed(phrases))
                found, first, n = np.unique(phrases[at], return_index=True, return_counts=True)
                counts.add(found, n, chunk.names(at[first], size))
            if counts.full():
                yield _named(counts)
                counts = _Counts()
        yield _named(counts)
        yield pa.RecordBatch.from_pylist([{"lang": language, "phrase": "", "size": 0, "n": n} for language, n in words.items()], _NAMED)


_NAMED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("n", pa.int64())])


def _named(counts: _Counts) -> pa.RecordBatch:
    _, n = counts.merged()
    names = counts.names[0].combine_chunks().to_batches() if counts.names else []
    return pa.RecordBatch.from_arrays([*names[0].columns, pa.array(n)], schema=_NAMED) if names else pa.RecordBatch.from_pylist([], _NAMED)


def _map_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece, places in zip(batch.column(0).to_pylist(), batch.column(1)):
            bits = np.zeros(1 << _PIECE_BITS, dtype=np.uint8)
            bits[places.values.to_numpy() & ((1 << _PIECE_BITS) - 1)] = 1
            packed = np.packbits(bits, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([packed], pa.binary())], ["piece", "bits"])


class _Counts:
    """Counts of hashed phrases, merged now and then; with their names, if these are given."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.names: list[pa.Table] = []
        self.waiting = self.bytes = 0

    def add(self, phrases: np.ndarray, n: np.ndarray, names: pa.Table | None = None) -> None:
        self.parts.append((phrases, n))
        self.names += [] if names is None else [names]
        self.waiting += len(phrases)

    def full(self) -> bool:
        return self.waiting > SHARD_PHRASES and len(self.merged()[0]) > SHARD_PHRASES // 2

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        if len(self.parts) != 1:
            phrases = np.concatenate([np.zeros(0, dtype=np.uint64), *(p for p, _ in self.parts)])
            n = np.concatenate([np.zeros(0, dtype=np.int64), *(n for _, n in self.parts)])
            order = np.argsort(phrases, kind="stable")
            phrases, n = phrases[order], n[order]
            first = np.flatnonzero(np.diff(phrases, prepend=~phrases[:1]))
            self.parts = [(phrases[first], np.add.reduceat(n, first) if len(first) else n)]
            self.names = [pa.concat_tables(self.names).take(order[first])] if self.names else []
            self.waiting = len(first)
        return self.parts[0]


class _Chunk:
    """The words of some texts, and where phrases may begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, language: np.ndarray, languages: list[str]):
        self.data = _LOWER[data[offsets[0] : offsets[-1]]]
        self.words, self.begins, self.ends = placed_words(data, offsets, _WORDS)
        text = np.searchsorted(offsets - offsets[0], self.begins, "right") - 1
        self.piece = np.cumsum(_BREAKS[self.data])[self.begins] + text if len(text) else text
        self.language, self.languages = language[text], languages
        seeds = placed_words(*text_bytes(pa.array(["x" + name for name in languages], pa.string())), np.ones(256, dtype=bool))[0]
        self.seeds = seeds[self.language]
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.spaced = None

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the phrase that begins at each word, language included, and whether it lies within one piece."""
        if size not in self.known:
            phrases = runs(self.words, size)
            n = len(phrases)
            self.known[size] = mix(phrases + self.seeds[:n]), self.piece[:n] == self.piece[size - 1 : size - 1 + n]
        return self.known[size]

    def names(self, at: np.ndarray, size: int) -> pa.Table:
        """Language, words and size of the phrases that begin at some words."""
        if self.spaced is None:  # all words, with one space after each
            lengths = self.ends - self.begins
            self.spaced_at = np.cumsum(lengths + 1) - lengths - 1
            self.spaced = np.full(int((lengths + 1).sum()), 32, dtype=np.uint8)
            self.spaced[_slices(self.spaced_at, lengths)] = self.data[_slices(self.begins, lengths)]
        last = at + size - 1
        lengths = self.spaced_at[last] + self.ends[last] - self.begins[last] - self.spaced_at[at]
        letters = self.spaced[_slices(self.spaced_at[at], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        phrases = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(letters))
        languages = pa.array(self.languages, pa.string()).take(pa.array(self.language[at]))
        return pa.table([languages, phrases, pa.array(np.full(len(at), size, dtype=np.int32))], ["lang", "phrase", "size"])


def _slices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of several slices, one after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(int(lengths.sum()))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
    for batch in batches:
        languages = batch.column(0).dictionary_encode()
        language, names = languages.indices.to_numpy(), languages.dictionary.to_pylist()
        data, offsets = text_bytes(batch.column(1))
        for first, last in chunks(offsets):
            yield _Chunk(data, offsets[first : last + 1], language[first:last], names)
