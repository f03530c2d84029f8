"""Token counts of documents without moving their words.

Counting takes two looks at the texts.  The first finds frequent pieces of
text (words with the white space before them): each task sums up its own, and
only these short summaries are put together.  The lengths of the frequent
pieces go to every worker as one compact table.  The second look adds up the
lengths; a piece that the table lacks is encoded by the worker that meets it,
which then remembers it.  The table only saves time; counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.pieces import DistinctPieces, PieceCoder, coder, read_tokenizer
from tickerlens.llm.text import slices, text_bytes

#: Pieces in the table that every worker gets (9 bytes each).
FREQUENT = 1 << 16
#: Pieces in the summary of one task.
SUMMARY = 1 << 13


def frequent_pieces(texts: DataFrame, how_many: int = FREQUENT) -> list[str]:
    """About the ``how_many`` most frequent pieces of the column ``text``.

    Every text counts.  A task keeps at most ``SUMMARY`` pieces besides those
    of the text at hand, so the order of rare pieces is approximate.
    """

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}
        for part in slices(batches):
            pieces = DistinctPieces(part.column(0))
            seen = np.bincount(pieces.place, minlength=len(pieces.hashes))
            top = np.argsort(-seen, kind="stable")[:SUMMARY]
            for text, n in zip(pieces.texts(top), seen[top].tolist(), strict=True):
                counts[text] = counts.get(text, 0) + n
            if len(counts) > 4 * SUMMARY:
                counts = dict(sorted(counts.items(), key=lambda x: -x[1])[:SUMMARY])
        top_counts = sorted(counts.items(), key=lambda x: -x[1])[:SUMMARY]
        yield pa.RecordBatch.from_pydict({"piece": pa.array([p for p, _ in top_counts], pa.string()),
                                          "n": pa.array([n for _, n in top_counts], pa.int64())})

    found = (texts.mapInArrow(summary, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "piece").limit(how_many))
    return [row.piece for row in found.select("piece").collect()]


def length_table(tokenizer_json: str, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the pieces and the number of tokens of each."""
    whole = [p for p in pieces if p]
    distinct = DistinctPieces(pa.array(whole, pa.string()))
    encoder = PieceCoder(tokenizer_json)
    entries = encoder.entries(distinct, np.arange(len(distinct.hashes)))
    return distinct.hashes, encoder.length[entries]


def token_counts(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    Tokens are those of the ``tokenizers`` JSON file at ``tokenizer_path``,
    with no tokens added around a text.  Special tokens' strings within a text
    count as the library counts them.  A null or empty text has no tokens.
    Repeated rows are counted each; other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    tokenizer_json = read_tokenizer(tokenizer_path)
    table = length_table(tokenizer_json, frequent_pieces(rows.select("text")))
    sent = docs.sparkSession.sparkContext.broadcast((tokenizer_json, *table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known, known_lengths = sent.value
        encoder = coder(tokenizer_path, tokenizer)
        for part in slices(batches):
            pieces = DistinctPieces(part.column("text"))
            at = np.minimum(np.searchsorted(known, pieces.hashes), max(len(known) - 1, 0))
            lengths = np.zeros(len(pieces.hashes), np.int64)
            hit = known[at] == pieces.hashes if len(known) else np.zeros(len(at), bool)
            lengths[hit] = known_lengths[at[hit]]
            rare = np.flatnonzero(~hit)
            entries = encoder.entries(pieces, rare)
            lengths[rare] = encoder.length[entries]
            total = np.concatenate([[0], np.cumsum(lengths[pieces.place])])[pieces.before]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(text_bytes(part.column("text"))[1])),
                 pa.array(np.diff(total))], ["doc_id", "n_bytes", "n_tokens"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
