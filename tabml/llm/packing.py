"""Pack pieces of text into sequences of a fixed length by minimum bin slack.

A sequence begins with the longest piece left. Which lengths can fill the rest
of it is found by a subset-sum dynamic program over the lengths still
available, whose reachable sums are the bits of one integer. The fullest
combination is taken out, as often as there are pieces for it, until none are
left.

This needs no more than the number of pieces of each length. Spark counts these
and numbers the pieces of a length; a piece's number tells its sequence and its
place there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.llm.bpe import Encoder
from tabml.llm.common import fresh_names, numbered, slices

CAPACITY = 2048


@dataclass
class Shared:
    """An encoder that a Python worker makes once and keeps, with the words that it has learned, for all its tasks."""

    settings: str
    made: Encoder | None = None

    def encoder(self) -> Encoder:
        if self.made is None:
            self.made = Encoder(self.settings)
        return self.made


def cut_texts(
    texts: DataFrame, tokenizer: str, id_col: str, text_col: str, capacity: int = CAPACITY, end: int = 0
) -> DataFrame:
    """The pieces of every text: id, piece (from 0), start, length and ids (unsigned little-endian 32-bit numbers).

    A text is encoded whole by the tokenizer file and closed by the id ``end``;
    a null text has nothing else. Only texts longer than ``capacity`` are cut.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = texts.sparkSession.sparkContext.broadcast(Shared(file.read()))
    rows = texts.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder()
        for batch in slices(batches):
            out = []
            for i, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(encoder.encode(text), end).astype("<u4")
                cuts = range(0, len(ids), capacity)
                out += [(i, n, k, len(ids[k : k + capacity]), ids[k : k + capacity].tobytes()) for n, k in enumerate(cuts)]
            kinds = [batch.schema.field("id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, piece int, start long, length long, ids binary")


def fullest(available: dict[int, int], room: int) -> dict[int, int]:
    """The lengths, and how many of each, that fill ``room`` best; of equal sums the one with longer pieces.

    Bit s of ``sums`` tells whether the lengths seen so far can add up to s.
    """
    sums, seen, mask = 1, [], (1 << room + 1) - 1
    for length in sorted((k for k in available if k <= room), reverse=True):
        left, size = min(available[length], room // length), 1
        while left:
            size = min(size, left)
            seen.append((length, size, sums))
            sums |= sums << size * length & mask
            left, size = left - size, size * 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, size, before in reversed(seen):
        if not before >> total & 1:
            total -= size * length
            chosen[length] = chosen.get(length, 0) + size
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fill sequences with pieces, given the number of each length: what a sequence holds, and how many are alike.

    Each step uses up a length or leaves less than half of it, so the steps are
    bounded by the capacity, not by the number of pieces.
    """
    left, out = {k: n for k, n in counts.items() if n}, []
    while left:
        longest = max(left)
        held = fullest(left | {longest: left[longest] - 1}, capacity - longest)
        held[longest] = held.get(longest, 0) + 1
        alike = min(left[k] // n for k, n in held.items())
        out.append((held, alike))
        for k, n in held.items():
            left[k] -= alike * n
            if not left[k]:
                del left[k]
    return out


def runs(steps: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Where the pieces of each length go, in rows of: length, first piece, first sequence, pieces for each, offset."""
    out, used, sequence = [], {}, 0
    for held, alike in steps:
        offset = 0
        for length, n in sorted(held.items(), reverse=True):
            out.append((length, used.get(length, 0), sequence, n, offset))
            used[length] = used.get(length, 0) + alike * n
            offset += length * n
        sequence += alike
    return np.array(sorted(out), dtype=np.int64).reshape(-1, 5)


def _placed(table: np.ndarray, length: Column, place: Column) -> Column:
    """The sequence and offset of the piece at a place among those of its length."""

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, place: pd.Series) -> pd.DataFrame:
        out = np.empty((len(length), 2), dtype=np.int64)
        lengths, places = length.to_numpy(), place.to_numpy()
        for k in np.unique(lengths):
            here, own = np.flatnonzero(lengths == k), table[table[:, 0] == k]
            run = own[np.searchsorted(own[:, 1], places[here], side="right") - 1]
            after = places[here] - run[:, 1]
            out[here, 0], out[here, 1] = run[:, 2] + after // run[:, 3], run[:, 4] + after % run[:, 3] * k
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return find(length, place)


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """All columns of ``pieces`` with sequence_id (from 0) and offset, the place in that sequence.

    length_col tells a piece's size, from 1 to ``capacity``; others raise an
    error. Offsets leave no gaps. Repeated rows are pieces of their own, and a
    new column whose name is taken gets underscores added.
    """
    held = pieces.select(F.col(f"`{length_col}`").cast("long").alias("length"), F.struct("*").alias("piece"))
    rows = numbered(held, ["length"])
    # One row for each length: no more than the capacity if all are right.
    lengths = rows.groupBy("length").count().orderBy("length").limit(capacity + 2)
    counts = {r["length"]: r["count"] for r in lengths.collect()}
    if any(k is None or not 0 < k <= capacity for k in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    found = _placed(runs(plan(counts, capacity)), F.col("length"), F.col("place"))
    sequence, offset = fresh_names(pieces, ["sequence_id", "offset"])
    return rows.select("piece", found.alias("found")).select(
        "piece.*", F.col("found.sequence_id").alias(sequence), F.col("found.offset").alias(offset)
    )
