"""Token ids of public tokenizer files, with the ids of repeated pieces kept.

A tokenizer first splits a text into pieces that never influence each other
and then merges bytes inside each piece.  Most pieces of a corpus repeat, so
each task remembers the ids of the pieces it has seen and asks the tokenizer's
model only for new ones.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Pieces whose ids one task remembers before it starts afresh.
REMEMBERED_PIECES = 300_000
#: Text bytes split at a time; a longer text is split on its own.
SLICE_BYTES = 1 << 22

# The split patterns of the two public vocabularies.  ``\s`` is written out as
# the White_Space property, which is what it means to the tokenizer libraries.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?![^\p{White_Space}])|\p{White_Space}+"""
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(other)}


@lru_cache(maxsize=1)
def newer_characters() -> re.Pattern:
    """Matches characters that Unicode 3.2 lacked or classed otherwise.

    Libraries carry different Unicode versions and may split texts differently
    at such characters; on all others they agree.
    """
    old, points = unicodedata.ucd_3_2_0.category, map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])
    changed = [ord(c) for c in points if (kind := old(c)[0]) == "C" and c > "\x9f" or kind != unicodedata.category(c)[0]]
    ends = [i for i, c in enumerate(changed) if i + 1 == len(changed) or changed[i + 1] != c + 1]
    begins = [0, *(i + 1 for i in ends[:-1])]
    return re.compile("[" + "".join(f"{re.escape(chr(changed[a]))}-{re.escape(chr(changed[b]))}" for a, b in zip(begins, ends)) + "]")


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """For every code point: 0 white space, 1 letter, 2 number, 3 anything else."""
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    kinds = np.full(len(every), 3, dtype=np.uint8)
    for kind, name in enumerate(("White_Space", "L", "N")):
        for run in regex.finditer(rf"\p{{{name}}}+", every):
            kinds[run.start() : run.end()] = kind
    return kinds


def byte_level_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of ``BYTE_LEVEL_PATTERN`` begin in UTF-8 texts that lie side by side, and the end of the last.

    ``offsets`` are the byte positions of the texts and the end of the last one.
    """
    points, place = data, None
    if len(data) and data.max() > 0x7F:
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype="<u4")
        place = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        offsets = np.searchsorted(place, offsets)
    n, kind = len(points), _character_kinds()[points]
    text = np.zeros(n + 2, dtype=bool)
    text[offsets] = True
    cut = text.copy()
    cut[1:n] |= kind[1:] != kind[:-1]
    # The last white space before a word is a piece of its own, or the word's beginning if it is a space.
    after = np.flatnonzero(cut[1:n] & ~text[1:n] & (kind[:-1] == 0)) + 1
    cut[after - 1] = True
    cut[after] = points[after - 1] != 0x20
    # A short form such as 's or 'll is a piece where its apostrophe begins one.
    mark = np.flatnonzero(points == 0x27)
    mark = mark[cut[mark] & ~text[mark + 1]]
    first, second = points[mark + 1], points[np.minimum(mark + 2, n - 1)]
    long = ((first == ord("r")) | (first == ord("v"))) & (second == ord("e")) | (first == ord("l")) & (second == ord("l"))
    long &= ~text[mark + 2]
    short = long | np.isin(first, [ord(c) for c in "stmd"])
    cut[mark[short] + 1] = False
    cut[mark[short] + 2 + long[short]] = True
    cuts = np.flatnonzero(cut)
    return cuts if place is None else place[cuts]


def _tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    # The names of special tokens are plain text inside a document.
    tokenizer.encode_special_tokens = True
    return tokenizer


def _normalized(text: str) -> str:
    # Lower case goes character by character: no final form of sigma.
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class Encoder:
    """Encodes whole texts with a ``tokenizers`` file of lower-cased words, without special tokens.

    White space is dropped.  Ids take four bytes each.
    """

    def __init__(self, path: str):
        self._tokenizer = _tokenizer(path)
        self._merge = self._tokenizer.model.tokenize
        self._split = regex.compile(WORD_PATTERN).findall
        self._bytes = byte_characters()
        # The library may cut words otherwise where they hold such a character.
        self._newer = newer_characters()
        #: Ids by piece; none for a piece that only the library can cut.
        self._seen: dict[str, bytes | None] = {}

    def _learn(self, pieces: list[str]) -> None:
        if len(self._seen) > REMEMBERED_PIECES:
            self._seen.clear()
        for piece in set(pieces).difference(self._seen):
            if not piece.isascii() and self._newer.search(piece):
                self._seen[piece] = None
                continue
            mapped = piece.encode().decode("latin-1").translate(self._bytes)
            self._seen[piece] = self._packed([t.id for t in self._merge(mapped)])

    def _packed(self, ids: list[int]) -> bytes:
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` (null: none) as little-endian unsigned integers."""
        if not text:
            return b""
        pieces = self._split(_normalized(text))
        for _ in range(2):
            try:
                return b"".join(map(self._seen.__getitem__, pieces))
            except KeyError:
                self._learn(pieces)
            except TypeError:  # a piece without ids of its own
                break
        return self._packed(self._tokenizer.encode(text, add_special_tokens=False).ids)


class ByteLevelEncoder:
    """Encodes columns of whole texts with a byte-level ``tokenizers`` file, without special tokens.

    The texts of a slice are split together, and each different piece is
    looked up once.  Every text's ids are followed by ``end_id``; ids take two
    bytes each where the vocabulary allows it (``kind``).
    """

    def __init__(self, path: str, end_id: int):
        tokenizer = _tokenizer(path)
        self.kind = np.dtype("<u2" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        self._merge = tokenizer.model.tokenize
        self._end = np.array([end_id], dtype=self.kind).tobytes()
        self._written = np.array([ord(c) for _, c in sorted(byte_characters().items())], dtype="<u2")
        #: Ids by piece, as the vocabulary writes it.
        self._seen: dict[str, bytes] = {}

    def _ids(self, pieces: pa.Array) -> list[bytes]:
        """The ids of each of some different pieces."""
        bounds = np.frombuffer(pieces.buffers()[1], dtype=np.int64)[: len(pieces) + 1].tolist()
        written = self._written[np.frombuffer(pieces.buffers()[2] or b"", dtype=np.uint8)[: bounds[-1]]].tobytes().decode("utf-16-le")
        names = [written[a:b] for a, b in zip(bounds, bounds[1:])]
        if len(self._seen) > REMEMBERED_PIECES:
            self._seen.clear()
        new = [name for name in names if name not in self._seen]
        size = self.kind.itemsize
        for start in range(0, len(new), 10_000):
            some = new[start : start + 10_000]
            ids = [[t.id for t in self._merge(name)] for name in some]
            packed, at = np.array([i for piece in ids for i in piece], dtype=self.kind).tobytes(), 0
            for name, piece in zip(some, ids):
                self._seen[name] = packed[at : (at := at + size * len(piece))]
        return [self._seen[name] for name in names]

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """The ids of ``texts`` (null: the end alone) as little-endian unsigned integers, in slices of the column."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        blob = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        row = 0
        while row < len(texts):
            stop = min(len(texts), max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, side="right")) - 1))
            data, offsets = blob[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
            cuts = byte_level_cuts(data, offsets)
            pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
            ids = pa.array([*self._ids(pieces.dictionary), self._end], pa.large_binary())
            # Every text's pieces, then its end.
            ends = np.searchsorted(cuts, offsets[1:])
            joined = ids.take(pa.array(np.insert(pieces.indices.to_numpy(), ends, len(ids) - 1)))
            at = np.frombuffer(joined.buffers()[1], dtype=np.int64)[np.append(0, ends + np.arange(1, len(ends) + 1))]
            yield pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(at), joined.buffers()[2]]).cast(pa.binary())
            row = stop


@lru_cache(maxsize=1)
def byte_level_encoder(path: str, end_id: int) -> ByteLevelEncoder:
    """An encoder that the tasks of one Python worker share, with the pieces it remembers."""
    return ByteLevelEncoder(path, end_id)
