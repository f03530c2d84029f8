"""Tokens of texts by way of their distinct pieces.

A text is cut where the tokenizer never joins two sides (see
:func:`tickerlens.llm.text.piece_starts`), so each distinct piece is encoded
once and its tokens are looked up from then on.  This holds for tokenizers
that split texts into words by a pattern before merging, as byte-level and
word-level BPE files do.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from tickerlens.llm.text import piece_starts, span_hashes, text_bytes

#: Distinct pieces that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000

_CODERS: dict[str, PieceCoder] = {}


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file, to be sent to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def coder(name: str, tokenizer_json: str) -> PieceCoder:
    """This worker's coder for a tokenizer, kept between tasks."""
    if name not in _CODERS:
        _CODERS[name] = PieceCoder(tokenizer_json)
    return _CODERS[name]


class DistinctPieces:
    """The pieces of a string column: their hashes, and where to read each one."""

    def __init__(self, column: pa.Array) -> None:
        self.data, offsets = text_bytes(column)
        self.starts = piece_starts(self.data, offsets)
        self.ends = np.append(self.starts[1:], len(self.data)).astype(np.int64)
        self.before = np.searchsorted(self.starts, offsets)  # pieces ahead of each row
        self.hashes, self.first, self.place = np.unique(
            span_hashes(self.data, self.starts, self.ends), return_index=True, return_inverse=True)

    def texts(self, chosen: np.ndarray) -> list[str]:
        raw, first = self.data.tobytes(), self.first[chosen]
        return [raw[a:b].decode("utf-8", "replace")
                for a, b in zip(self.starts[first].tolist(), self.ends[first].tolist(), strict=True)]


class PieceCoder:
    """Encodes texts with a ``tokenizers`` file, remembering the tokens of pieces."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        # Hashes of known pieces, ascending, and where each one's tokens are noted.
        self.known = np.zeros(0, np.uint64)
        self.entry = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.start = np.zeros(1 << 14, np.int64)
        self.length = np.zeros(1 << 14, np.int32)
        self.used = 0

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int32, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
        entries = len(self.known)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while entries + len(found) > len(self.start):
            self.start = np.concatenate([self.start, np.zeros_like(self.start)])
            self.length = np.concatenate([self.length, np.zeros_like(self.length)])
        self.ids[self.used:self.used + len(flat)] = flat
        self.start[entries:entries + len(found)] = self.used + np.cumsum(lengths) - lengths
        self.length[entries:entries + len(found)] = lengths
        self.used += len(flat)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.entry = np.insert(self.entry, at, np.arange(entries, entries + len(found)))

    def entries(self, pieces: DistinctPieces, chosen: np.ndarray) -> np.ndarray:
        """Numbers of the chosen distinct pieces in ``start`` and ``length``."""
        if len(self.known) > REMEMBERED:
            self._forget()
        hashes = pieces.hashes[chosen]
        new = np.searchsorted(self.known, hashes) == np.searchsorted(self.known, hashes, side="right")
        if new.any():
            self._learn(hashes[new], pieces.texts(chosen[new]))
        return self.entry[np.searchsorted(self.known, hashes)]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a string column, and each row's offsets in them."""
        pieces = DistinctPieces(column)
        entries = self.entries(pieces, np.arange(len(pieces.hashes)))[pieces.place]
        lengths = self.length[entries].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.start[entries] - ends[:-1], lengths)]
        return ids, ends[pieces.before]
