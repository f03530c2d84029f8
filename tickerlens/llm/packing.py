"""Pack tokenized documents into training sequences with minimum bin slack.

Documents are cut into whole sequences; what remains of each is shorter than a
sequence.  These remainders are combined so that they fill sequences exactly:
starting from the longest one, a subset-sum search over a bit set finds which
multiset of remaining lengths comes closest to the free room.  Every task
packs its own documents, so nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.pieces import coder, read_tokenizer
from tickerlens.llm.text import slices

CAPACITY = 1024
#: Tokens of remainders that a task gathers before it packs them.
GATHERED_TOKENS = 1 << 20


def fill(room: int, lengths: list[int], counts: dict[int, int]) -> list[tuple[int, int]]:
    """Which lengths, and how many of each, come closest to ``room`` without passing it.

    ``lengths`` is ascending; ``counts`` says how many of each there are.  Bit
    ``i`` of ``sums`` is set when the lengths so far can add up to ``i``.
    """
    whole, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in reversed(lengths[:bisect_right(lengths, room)]):
        steps.append((length, sums))
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            sums |= (sums << (times * length)) & whole
            left -= times
            times *= 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        taken = 0
        while not before >> (total - taken * length) & 1:
            taken += 1
        if taken:
            chosen.append((length, taken))
            total -= taken * length
    return chosen


class Packer:
    """Packs pieces of documents into sequences, each a list of pieces.

    A piece is (document, start in it, tokens, tokens of the document).
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.tokens = 0

    def add(self, doc: object, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Take a document in; gives back its whole sequences."""
        whole = len(ids) - len(ids) % self.capacity
        for at in range(0, whole, self.capacity):
            yield [(doc, at, ids[at:at + self.capacity], len(ids))]
        if whole < len(ids):
            self.waiting[len(ids) - whole].append((doc, whole, ids[whole:].copy(), len(ids)))
            self.tokens += len(ids) - whole

    def full(self) -> Iterator[list[tuple]]:
        """Sequences without slack from the remainders; those that fit none keep waiting."""
        lengths = sorted(n for n, pieces in self.waiting.items() if pieces)
        counts = {n: len(self.waiting[n]) for n in lengths}
        aside: list[int] = []
        while lengths:
            longest = lengths[-1]
            counts[longest] -= 1
            if not counts[longest]:
                lengths.pop()
            chosen = fill(self.capacity - longest, lengths, counts)
            if longest + sum(n * k for n, k in chosen) < self.capacity:
                aside.append(longest)
                continue
            for n, k in chosen:
                counts[n] -= k
                if not counts[n]:
                    lengths.remove(n)
            yield [self.waiting[n].pop() for n, k in [(longest, 1), *chosen] for _ in range(k)]
        self.tokens = sum(aside)

    def settle(self, gathered: int) -> Iterator[list[tuple]]:
        """Sequences from the remainders, once ``gathered`` tokens of them wait.

        When half of them or more fit no full sequence, they are cut.  Otherwise
        they would pile up and be searched again each time.
        """
        if self.tokens >= gathered:
            yield from self.full()
            if self.tokens >= gathered // 2:
                yield from self.rest()

    def rest(self) -> Iterator[list[tuple]]:
        """What is left, end to end, cut where a sequence ends.

        The last, partly filled sequence is cut into sequences whose lengths
        are powers of two, which need no padding.
        """
        pieces = [p for n in sorted(self.waiting, reverse=True) for p in self.waiting[n]]
        left, sequence, room = sum(len(p[2]) for p in pieces), [], 0
        for doc, start, ids, total in pieces:
            while len(ids):
                if not room:
                    if sequence:
                        yield sequence
                    sequence, room = [], self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                    left -= room
                sequence.append((doc, start, ids[:room], total))
                taken = min(room, len(ids))
                start, ids, room = start + taken, ids[taken:], room - taken
        if sequence:
            yield sequence
        self.waiting.clear()
        self.tokens = 0


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, separator: int = 0) -> DataFrame:
    """The pieces of all documents in sequences of ``capacity`` tokens.

    Texts become token ids by the ``tokenizers`` JSON file, with ``separator``
    after each; a null text is just the separator.  Returns a row per piece:
    ``doc_id``, ``start`` (ids of its document ahead of it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence.  All sequences are full, but for a few at
    the end of each task whose lengths are powers of two.  Rows that repeat a
    ``doc_id`` are packed each.
    """
    sent = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    kind = docs.schema["doc_id"].dataType
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def batch(sequences: list[tuple[int, list[tuple]]], id_type: pa.DataType) -> pa.RecordBatch:
        rows = [(doc, start, len(ids), ids.astype("<u4").tobytes(), total, number, ids_before)
                for number, sequence in sequences
                for (doc, start, ids, total), ids_before in zip(
                    sequence, np.cumsum([0, *(len(p[2]) for p in sequence)]).tolist(), strict=False)]
        kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, t) for column, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = coder(tokenizer_path, sent.value), Packer(capacity)
        number, id_type = TaskContext.get().partitionId() << 33, pa.int64()
        ready: list[tuple[int, list[tuple]]] = []

        def numbered(sequences: Iterator[list[tuple]]) -> Iterator[pa.RecordBatch]:
            nonlocal number, ready
            for sequence in sequences:
                ready.append((number, sequence))
                number += 1
                if len(ready) == 512:
                    yield batch(ready, id_type)
                    ready = []

        for part in slices(batches):
            id_type = part.column("doc_id").type
            ids, ends = encoder.encode(part.column("text"))
            ids = np.insert(ids, ends[1:], separator)
            ends = ends + np.arange(len(ends))
            for doc, a, b in zip(part.column("doc_id").to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                yield from numbered(packer.add(doc, ids[a:b]))
            yield from numbered(packer.settle(GATHERED_TOKENS))
        yield from numbered(packer.full())
        yield from numbered(packer.rest())
        if ready:
            yield batch(ready, id_type)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        packed, f"doc_id {kind.simpleString()}, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")
