"""Token ids of whole texts, with a memory for words seen before."""

from __future__ import annotations

import os
import re
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Unicode's white space, as the tokenizers' split patterns understand it.
SPACE = "\t-\r \x85\xa0  -     　"

#: Pieces remembered per Python worker (some 200 bytes each), and the longest.
REMEMBERED, LONGEST = 500_000, 64

#: Characters of texts that are cut and looked up together.
TOGETHER = 1_000_000


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """For each code point: 0 for white space, 1 for a letter or digit, 2 for any other."""
    every = "".join(map(chr, range(0x110000)))
    kind = np.full(len(every), 2, np.uint8)
    for value, characters in enumerate([f"[{SPACE}]+", r"[^\W_]+"]):
        for run in re.finditer(characters, every):
            kind[run.start():run.end()] = value
    return kind


class Encoder:
    """Encodes texts with a tokenizer file whose split pattern is by words.

    Texts repeat most of their words, and looking a word up is much faster
    than encoding it.  No special tokens are added.  Where a text holds the string
    of one, it becomes that token, as in the library, or ordinary text with
    ``special_as_text``.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the cores already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.special = [] if special_as_text else [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.mark = os.path.commonprefix(self.special)  # rules most texts out quickly
        self.composes = self.tokenizer.normalizer is not None
        self.known: dict[bytes, bytes] = {}  # by the piece in UTF-32

    def ids(self, text: str | None) -> bytes:
        """The ids of ``text`` (None: empty) as little-endian unsigned 32-bit integers."""
        return next(self.ids_of([text]))

    def ids_of(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order.  The pieces of many texts are looked up together:
        each different one once, and those not seen before are encoded in one call."""
        waiting: list[str] = []
        size = 0
        for text in texts:
            text = text or ""
            if self.special and self.mark in text and any(t in text.lower() for t in self.special):
                yield from self._looked_up(waiting)
                yield _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
                waiting, size = [], 0
                continue
            if self.composes:
                text = unicodedata.normalize("NFC", text)  # accents must not be cut from their letters
            waiting.append(text)
            size += len(text)
            if size >= TOGETHER:
                yield from self._looked_up(waiting)
                waiting, size = [], 0
        yield from self._looked_up(waiting)

    def _looked_up(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of texts without special tokens.

        A piece ends before white space and where other characters follow a letter or
        digit.  Split patterns never join text across these borders, so the ids of a
        text are those of its pieces in order.
        """
        data = "".join(texts).encode("utf-32-le")
        if not data:
            yield from [b""] * len(texts)
            return
        kind = kinds()[np.frombuffer(data, "<u4")]
        ends = np.cumsum([len(t) for t in texts])
        starts = np.empty(len(kind) + 1, bool)
        starts[1:-1] = (kind[1:] != 1) & (kind[:-1] != kind[1:]) & ((kind[1:] == 0) | (kind[:-1] == 1))
        starts[[0, *ends]] = True
        borders = np.flatnonzero(starts)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(borders) - 1, [None, pa.py_buffer(borders * 4), pa.py_buffer(data)]).dictionary_encode()
        different = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        ids = list(map(self.known.get, different))
        new = [i for i, known in enumerate(ids) if known is None]
        if new:
            encoded = self.tokenizer.encode_batch_fast([different[i].decode("utf-32-le") for i in new], add_special_tokens=False)
            for i, e in zip(new, encoded):
                ids[i] = _packed(e.ids)
                if len(self.known) < REMEMBERED and len(different[i]) <= 4 * LONGEST:
                    self.known[different[i]] = ids[i]
        _, offsets, joined = pa.array(ids, pa.large_binary()).take(pieces.indices).buffers()
        at = np.frombuffer(offsets, np.int64)[np.searchsorted(borders, [0, *ends])].tolist()
        for start, end in pairwise(at):
            yield joined[start:end].to_pybytes() if end > start else b""


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def portions(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in portions of few rows, so that little is held in Python at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return Encoder(path)


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
