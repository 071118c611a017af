"""Exact duplicates by an extendible-hash index kept as files on shared storage.

Texts count as equal when they are the same bytes without ASCII white space.
A text's 64-bit key places it in a bucket: the directory maps the key's leading
bits to buckets and is doubled until every bucket fits its capacity, so a
bucket is one range of keys. The task that owns a bucket reads its entries in
key order, compares the bytes of texts that share a key, chains those that
differ, and writes one entry for each different text.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.common import ROW_KEY, from_files, keyed, slices, written

WHITE = b" \t\n\v\f\r"
BUCKET_BYTES = 4 << 20
MAX_DEPTH = 24
ENTRY = ["bucket", "key", "digest", "body", "size", "best_chars", "best_id", "best_row_file", "best_row_index"]


def _address(body: bytes) -> tuple[int, str]:
    """The signed key that places a text, and the digest that names it."""
    key = xxhash.xxh64_intdigest(body)
    return key - ((key >> 63) << 64), hashlib.sha256(body).hexdigest()


def _slim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches):
        bodies = [(b or b"").translate(None, WHITE) for b in rows["body"].to_pylist()]
        found = [_address(b) for b in bodies]
        added = {
            "key": pa.array([key for key, _ in found], pa.int64()),
            "digest": pa.array([digest for _, digest in found], pa.string()),
            "n_bytes": pa.array(map(len, bodies), pa.int64()),
        }
        kept = {name: rows[name] for name in [*ROW_KEY, "id"]}
        yield pa.RecordBatch.from_pydict(kept | added)


def directory(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The first slot of each slot's bucket, given the bytes per slot of a directory of 2^n slots.

    It begins with one bucket. As long as a bucket is overfull, the directory
    doubles and the bucket splits; a bucket of a single slot can't be split.
    """
    starts, live = np.zeros(len(sizes), dtype=np.int64), np.ones(len(sizes), dtype=bool)
    slots = np.arange(len(sizes))
    width = len(sizes)
    while width > 1 and live.any():
        live &= np.repeat(sizes.reshape(-1, width).sum(axis=1) > capacity, width)
        width //= 2
        starts[live] = slots[live] // width * width
    return starts


def _plan(slim: DataFrame, capacity: int) -> np.ndarray:
    texts = slim.groupBy("key").agg(F.max("n_bytes").alias("n_bytes"))
    texts = written(texts, "keys")
    total = texts.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(1, total / capacity)))) + 3)
    slot = F.shiftrightunsigned("key", 64 - depth)
    sizes = np.zeros(1 << depth, dtype=np.int64)
    for row in texts.groupBy(slot.alias("slot")).agg(F.sum("n_bytes").alias("n")).toLocalIterator():
        sizes[row["slot"]] = row["n"]
    return directory(sizes, capacity)


def _entries(starts: np.ndarray):
    """One entry for each different text of a batch, with its number of rows and the best of them."""
    shift = 64 - int(math.log2(len(starts)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            found: dict[bytes, tuple] = {}
            for body, chars, i, *row in zip(*[rows[c].to_pylist() for c in ["body", "chars", "id", *ROW_KEY]]):
                body = (body or b"").translate(None, WHITE)
                best = (chars, i, *row)
                size, held = found.get(body, (0, best))
                found[body] = size + 1, _better(held, best)
            out = []
            for body, (size, best) in found.items():
                key, digest = _address(body)
                out.append((int(starts[(key & (1 << 64) - 1) >> shift]), key, digest, body, size, *best))
            yield _batch(out, rows.schema.field("id").type)

    return run


def _better(a: tuple, b: tuple) -> tuple:
    """The row with more characters, then the smaller id (nulls last), then the earlier one."""
    return min(a, b, key=lambda t: (-t[0], t[1] is None, t[1] if t[1] is not None else 0, t[2:]))


def _batch(entries: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.int64(), id_type, pa.int64(), pa.int64()]
    columns = zip(*entries) if entries else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], ENTRY)


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge entries of equal bytes; rows come in the order of their keys. Texts that share a key form a chain."""
    at, chain, id_type = None, [], None
    for rows in batches:
        out, id_type = [], rows.schema.field("best_id").type
        for entry in zip(*[rows[c].to_pylist() for c in ENTRY]):
            if entry[1] != at:
                out += chain
                at, chain = entry[1], []
            for n, held in enumerate(chain):
                if held[3] == entry[3]:
                    chain[n] = (*held[:4], held[4] + entry[4], *_better(held[5:], entry[5:]))
                    break
            else:
                chain.append(entry)
        yield _batch(out, id_type)
    if chain:
        yield _batch(chain, id_type)


def build_index(rows: DataFrame, slim: DataFrame, capacity: int = BUCKET_BYTES) -> DataFrame:
    """Write the index of all texts: bucket, key, digest, body, size and the row to keep of each."""
    id_type = rows.schema["id"].dataType.simpleString()
    schema = (
        "bucket long, key long, digest string, body binary, size long, best_chars long, "
        f"best_id {id_type}, best_row_file long, best_row_index long"
    )
    entries = rows.mapInArrow(_entries(_plan(slim, capacity)), schema)
    owned = entries.repartition("bucket").sortWithinPartitions("key")
    return written(owned.mapInArrow(_chained, schema), "exact_index")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = BUCKET_BYTES
) -> DataFrame:
    """The group of equal texts that every row belongs to.

    Returns the row key, id, keep_id, group_size, kept and digest (SHA-256 of
    the text without ASCII white space). Of a group, the row with the longest
    original text stays, then the one with the smallest id (nulls last), then
    the first in the files. A null text counts as empty; rows with the same id
    are rows of their own. A copy that holds much of the table leaves each
    input batch as one entry, so its owner reads few rows.
    """
    docs = from_files(docs)
    rows = keyed(docs, id=id_col, body=text_col)
    chars = F.coalesce(F.length("body"), F.lit(0)).cast("long").alias("chars")
    body = F.col("body").cast("binary").alias("body")
    id_type = rows.schema["id"].dataType.simpleString()
    slim = rows.select(*ROW_KEY, "id", body).mapInArrow(
        _slim, f"row_file long, row_index long, id {id_type}, key long, digest string, n_bytes long"
    )
    slim = written(slim, "digests")
    index = build_index(rows.select(*ROW_KEY, "id", chars, body), slim, capacity).drop("body", "bucket")
    same = [F.col(k) == F.col(f"best_{k}") for k in ROW_KEY]
    return slim.join(index, ["key", "digest"]).select(
        *ROW_KEY, "id", F.col("best_id").alias("keep_id"), F.col("size").alias("group_size"),
        (same[0] & same[1]).alias("kept"), "digest",
    )
