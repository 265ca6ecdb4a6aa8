"""Packing documents into training sequences of several context sizes.

A document is cut into full windows of the largest context size; what is left of it goes to the
tier of the smallest context size that holds it. Every window is begun by a piece of its own tier
and its gap is filled with the largest pieces of shorter tiers that fit, then with the beginning
of one that is cut. So windows are full, and documents are cut rarely. What remains at the end of
a partition is cut into windows of powers of two. Sequences are dealt to step groups of equal
token counts. A partition is packed on its own: nothing is shuffled.
"""

from __future__ import annotations

import os
import string
import struct
import unicodedata
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOWS = (4096, 2048, 1024, 512)
STEP_TOKENS = 16 * 4096
# Words whose ids a worker remembers before it starts anew.
REMEMBERED_WORDS = 200_000
_ROWS = 512
_MARKS = string.punctuation.replace("'", "")

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "window int, step_group long, tokens binary"
)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    end_id: int = 2,
    windows: tuple[int, ...] = WINDOWS,
    step_tokens: int = STEP_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, close each with ``end_id`` and pack them into windows.

    Returns a row for each piece of a document: where it begins and how long it is, the document's
    tokens in all, the sequence it lies in and at which offset, that sequence's ``window`` (its full
    length; ``windows`` are powers of two), its ``step_group``, and the token ids as little-endian
    unsigned 32-bit numbers. Null and empty texts hold only the closing id. Repeated rows are packed
    each; other columns are ignored. The tokenizer has to split at spaces and drop them.
    """
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as file:
        tokenizer = file.read()
    sizes = tuple(sorted(windows, reverse=True))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(tokenizer), _Packer(sizes, step_tokens, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    packer.add(doc_id, encoder.ids(text) + end)
                yield packer.packed()
        packer.close()
        yield packer.packed()

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(pack, PIECES)


_encoders: dict[int, _Encoder] = {}


def _encoder(tokenizer: str) -> _Encoder:
    """The worker's encoder, kept from one task to the next."""
    key = hash(tokenizer)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = _Encoder(tokenizer)
    return _encoders[key]


class _Encoder(dict):
    """Token ids of words as bytes; each different word is tokenized once.

    Most words are letters and perhaps some marks after them. If the tokenizer takes those two apart,
    as a few tries at the start show, their ids are put together from those of the letters and those
    of the marks; its model then gets the letters alone. All else goes through the whole tokenizer.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.parts: dict[str, bytes] = {}
        self.spelled = _Spelling()
        tries = ["Word", "word.", "ÉTÉ,", "größer", "it!?", "an%%%", "Ωmega"]
        self.by_parts = all(self._by_parts(word) == self._whole(word) for word in tries)

    def ids(self, text: str | None) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if len(self.parts) > REMEMBERED_WORDS:
            self.parts.clear()
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        ids = self._by_parts(word) if self.by_parts else None
        self[word] = ids = self._whole(word) if ids is None else ids
        return ids

    def _whole(self, word: str) -> bytes:
        return _as_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _by_parts(self, word: str) -> bytes | None:
        letters = word.rstrip(_MARKS)
        marks = word[len(letters) :]
        low = letters.lower()
        if not low.isascii():
            low = unicodedata.normalize("NFC", letters).lower()
            if "Σ" in letters:  # its lower case depends on where it stands
                return None
        if not low.isalpha():
            return None
        return self._part(low) + self._part(marks) if marks else self._part(low)

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            spelled = part if part.isascii() else part.translate(self.spelled)
            ids = self.parts[part] = _as_bytes([token.id for token in self.model.tokenize(spelled)])
        return ids


class _Spelling(dict):
    """The characters that byte-level models have for the bytes of a character."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self[code] = "".join(piece for piece, _ in level.pre_tokenize_str(chr(code)))
        return self[code]


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Packer:
    """Packs pieces (document, start, tokens of the document, token bytes) into full windows."""

    def __init__(self, windows: tuple[int, ...], step_tokens: int, first_id: int):
        self.windows, self.step_tokens, self.first_id = windows, step_tokens, first_id
        self.waiting: dict[int, deque] = {1 << i: deque() for i in range(windows[0].bit_length())}
        self.total = 0  # tokens that wait
        self.sequences = 0
        self.rooms: dict[int, int] = {}  # tokens that open step groups still take
        self.groups = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int, tokens: bytes) -> None:
        largest, n = self.windows[0], len(tokens) // 4
        for start in range(0, n - largest + 1, largest):
            self._write(largest, [(doc_id, start, n, tokens[4 * start : 4 * (start + largest)])])
        if rest := n % largest:
            self._wait((doc_id, n - rest, n, tokens[4 * (n - rest) :]))

    def _wait(self, piece: tuple) -> None:
        n = len(piece[3]) // 4
        self.waiting[1 << (n - 1).bit_length()].append(piece)
        self.total += n

    def packed(self) -> pa.RecordBatch:
        """Fills the windows that can be filled; the pieces written since the last call."""
        for window in self.windows:
            tier = [c for c in self.waiting if c <= window and (c > window // 2 or window == self.windows[-1])]
            for size in sorted(tier, reverse=True):
                while self.waiting[size] and self.total >= 2 * self.windows[0]:
                    self._fill(window, [self._take(size)])
        names = [x.split()[0] for x in PIECES.split(", ")]
        types = [pa.int64()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
        columns = list(zip(*self.rows)) or [()] * len(names)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def close(self) -> None:
        """Packs all that waits: full windows first, then powers of two."""
        while self.total >= self.windows[0]:
            self._fill(self.windows[0], [])
        while self.total:
            self._fill(1 << (self.total.bit_length() - 1), [])

    def _take(self, size: int) -> tuple:
        piece = self.waiting[size].popleft()
        self.total -= len(piece[3]) // 4
        return piece

    def _fill(self, window: int, pieces: list[tuple]) -> None:
        gap = window - sum(len(p[3]) // 4 for p in pieces)
        while gap:
            fits = [size for size, waiting in self.waiting.items() if waiting and size <= gap]
            piece = self._take(max(fits) if fits else min(size for size, waiting in self.waiting.items() if waiting))
            doc_id, start, n, tokens = piece
            if len(tokens) // 4 > gap:
                self._wait((doc_id, start + gap, n, tokens[4 * gap :]))
                tokens = tokens[: 4 * gap]
            pieces.append((doc_id, start, n, tokens))
            gap -= len(tokens) // 4
        self._write(window, pieces)

    def _write(self, window: int, pieces: list[tuple]) -> None:
        group = next((g for g, room in self.rooms.items() if room >= window), None)
        if group is None:
            group, self.groups = self.groups, self.groups + 1
            self.rooms[group] = max(self.step_tokens, window)
        self.rooms[group] -= window
        if not self.rooms[group]:
            del self.rooms[group]
        offset = 0
        for doc_id, start, n, tokens in pieces:
            length = len(tokens) // 4
            self.rows.append(
                (doc_id, start, length, n, self.first_id + self.sequences, offset, window, self.first_id + group, tokens)
            )
            offset += length
        self.sequences += 1
