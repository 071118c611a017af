"""Find test passages in training text with a positional inverted index.

The index is cut into segments of about half a million words. A segment holds, for
each of its words, the sorted places where the word stands. To find a passage,
the places of its rarest word are shifted back to where the passage would
begin, then intersected with the shifted places of its other words, from the
rarest to the most frequent. An exact match has every word in its place; a
proximity match has each within ``slack`` words of it.

Test items are the queries. They are sent to the segments in blocks of a fixed
size, so neither side has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.common import ROW_KEY, from_files, keyed, written

WINDOW = 13
SLACK = 2
SEGMENT_WORDS = 1 << 19
BLOCK_BYTES = 8 << 20
#: Digits, lower-case ASCII letters and all bytes above ASCII belong to words; capitals count as lower case.
LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in (bytes([i]).lower()[0] for i in range(256)))


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; none for null."""
    return (text or b"").translate(LETTERS).split()


def _segment(docs: list[tuple], words: list[bytes], gap: int, schema: pa.Schema) -> pa.RecordBatch:
    """Index some documents: docs holds (row key, id, number of words), words all their words in turn."""
    lengths = np.array([d[-1] for d in docs], dtype=np.int64)
    places = np.arange(len(words)) + np.repeat(np.arange(len(docs)) * gap, lengths)
    numbers: dict[bytes, int] = {}
    first = np.fromiter(map(numbers.setdefault, words, count()), dtype=np.int64, count=len(words))
    heads, terms = np.unique(first, return_inverse=True)
    order = np.argsort(terms, kind="stable")
    ends = np.cumsum(np.bincount(terms, minlength=len(heads)))
    rows = [dict(zip([*ROW_KEY, "id", "n_words"], d)) for d in docs]
    values = [[rows], [b" ".join(numbers)], [ends.astype("<i4").tobytes()], [places[order].astype("<i4").tobytes()]]
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, schema)], schema=schema)


def build_index(rows: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """Write the segments of ``rows`` (row key, id, body): docs, terms, ends and places, as packed integers.

    Documents lie ``window + slack`` places apart, so no match reaches over two of them.
    """
    id_type = rows.schema["id"].dataType.simpleString()
    gap = window + 2 * slack

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, words = [], []
        schema = None
        for batch in batches:
            doc = pa.struct(
                [(k, pa.int64()) for k in ROW_KEY] + [("id", batch.schema.field("id").type), ("n_words", pa.int64())]
            )
            schema = pa.schema(
                [("docs", pa.list_(doc)), ("terms", pa.binary()), ("ends", pa.binary()), ("places", pa.binary())]
            )
            for *key, body in zip(*[batch[c] for c in [*ROW_KEY, "id", "body"]]):
                key, own = [k.as_py() for k in key], split_words(body.as_py())
                docs.append((*key, len(own)))
                words += own
                if len(words) + gap * len(docs) > SEGMENT_WORDS:
                    yield _segment(docs, words, gap, schema)
                    docs, words = [], []
        if docs:
            yield _segment(docs, words, gap, schema)

    doc = f"array<struct<row_file:bigint,row_index:bigint,id:{id_type},n_words:bigint>>"
    plain = rows.select(*ROW_KEY, "id", F.col("body").cast("binary").alias("body"))
    return written(plain.mapInArrow(run, f"docs {doc}, terms binary, ends binary, places binary"), "segments")


def _begins(postings: list[np.ndarray], slack: int) -> np.ndarray:
    """Where all the words stand together, given each word's places less its offset."""
    postings = sorted(postings, key=len)
    found = postings[0]
    for places in postings[1:]:
        if not len(found):
            break
        found = found[np.searchsorted(places, found - slack) < np.searchsorted(places, found + slack, side="right")]
    return found


class Segment:
    """A segment read back for searching."""

    def __init__(self, docs, terms: bytes, ends: bytes, places: bytes, gap: int):
        self.docs = docs
        self.terms = dict(zip(terms.split(b" "), count())) if terms else {}
        self.ends = np.concatenate([[0], np.frombuffer(ends, "<i4")])
        self.places = np.frombuffer(places, "<i4")
        lengths = np.array([d["n_words"] for d in docs], dtype=np.int64)
        self.starts = np.cumsum(lengths + gap) - lengths - gap

    def passages(self, words: list[bytes], window: int, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Begins of exact and of proximity matches, and the length, for each window of an item's words."""
        terms = [self.terms.get(w, -1) for w in words]
        size = min(window, len(words))
        missing = -1
        for k, term in enumerate(terms):
            missing = k if term < 0 else missing
            begin = k - size + 1
            if begin > missing:
                lists = [self.places[self.ends[t] : self.ends[t + 1]] - n for n, t in enumerate(terms[begin : k + 1])]
                near = _begins(lists, slack)
                yield (_begins([near, *lists], 0) if len(near) else near), near, size


def _search(items: list[tuple[str | None, list[bytes]]], window: int, slack: int, gap: int):
    """For each document with matches: its places that are hit, and its items, exact and near."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*[batch[c] for c in ["docs", "terms", "ends", "places"]]):
                segment = Segment(*[v.as_py() for v in row], gap)
                found: dict[int, tuple[set, set, set]] = {}
                for item, words in items:
                    for exact, near, size in segment.passages(words, window, slack):
                        for kind, begins in enumerate((exact, near)):
                            # A near match may begin up to ``slack`` places before its document.
                            owners = np.searchsorted(segment.starts, begins + slack, side="right") - 1
                            for doc, begin in zip(owners.tolist(), begins.tolist()):
                                hit, *held = found.setdefault(doc, (set(), set(), set()))
                                held[kind].add(item)
                                if not kind:
                                    place = begin - int(segment.starts[doc])
                                    hit.update(range(place, place + size))
                yield pa.RecordBatch.from_pydict({
                    **{k: pa.array([segment.docs[d][k] for d in found], pa.int64()) for k in ROW_KEY},
                    "hits": pa.array([sorted(f[0]) for f in found.values()], pa.list_(pa.int32())),
                    **{
                        name: pa.array([sorted(x for x in f[n] if x is not None) for f in found.values()], pa.list_(pa.string()))
                        for n, name in ((1, "items"), (2, "near"))
                    },
                })

    return run


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The test items, at most BLOCK_BYTES of text at a time or one item if it is longer; repeated items once."""
    items = benchmark.select(
        F.col(f"`{id_col}`").cast("string").alias("item"), F.col(f"`{text_col}`").cast("binary").alias("body")
    ).where("body is not null")
    block, size = [], 0
    for row in items.distinct().toLocalIterator():
        body = bytes(row["body"])
        if block and size + len(body) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        if words := split_words(body):
            block.append((row["item"], words))
            size += len(body)
    yield block


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, slack: int = SLACK,
) -> DataFrame:
    """How much of every document stands in passages of ``window`` consecutive words of a test item.

    An item of fewer words is one passage. Returns the row key, id, n_words,
    n_hit (words inside an exact match), items (sorted ids, as text, of items
    with an exact match) and near_items (those with a proximity match). A null
    or wordless text has no words and no hits; items without words match
    nothing; items with a null id hit words but are not listed. Repeated rows
    are rows of their own; repeated items count once.
    """
    gap = window + 2 * slack
    index = build_index(keyed(from_files(docs), id=id_col, body=text_col), window, slack)
    schema = "row_file long, row_index long, hits array<int>, items array<string>, near array<string>"
    found = None
    for block in _blocks(benchmark, item_col, item_text_col):
        part = written(index.mapInArrow(_search(block, window, slack, gap), schema), "passages")
        found = part if found is None else found.unionByName(part)
    merged = found.groupBy(*ROW_KEY).agg(*[
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ["hits", "items", "near"]
    ])
    none = F.array().cast("array<string>")
    return index.select(F.inline("docs")).join(merged, ROW_KEY, "left").select(
        *ROW_KEY, "id", "n_words", F.coalesce(F.size("hits"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near", none).alias("near_items"),
    )


def is_contaminated(n_words: str = "n_words", n_hit: str = "n_hit"):
    """Whether a twentieth of a document's words or more are hit."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
