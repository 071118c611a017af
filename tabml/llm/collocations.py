"""Mine phrases: words that stand together far more often than apart.

Texts are gathered into chunks of up to a million words of one language, held as
numbers. Words are numbered by their frequency in the whole corpus, so the
pairs of a chunk fall into square tiles of which few hold most pairs. These are
counted by direct address, one cell for each pair; the sparse tiles as sorted
coordinates. The frequent pairs of a chunk are numbered by frequency in turn, and
the pairs that these form are phrases of three and four words.

Only frequent words and pairs are passed on: no phrase is more frequent than
its parts. Chunks are counted before anything is shuffled, so a common pair
sends one row for each chunk. A bitmap of fixed size, which every task holds,
marks the frequent pairs, so these need not go back to their chunks. The few
rare pairs that it lets through only form phrases that are rare themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.llm.common import numbered, slices, written

#: Words of all languages that a task gathers before it passes on their chunks.
CHUNK_WORDS = 1 << 20
SIDE = 1024
#: Tiles further out than this along a side are sparse.
GRID = 32
DENSE = SIDE * SIDE // 16
MARKS = 1 << 26
#: A-Z become a-z, a tab a space, and what ends a piece a full stop.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + b"." * 9)


class Numbers(dict):
    """Numbers words in the order in which they come; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather texts into chunks: chunk, lang, stream (word numbers), words and their counts."""
    held: dict[str, tuple[Numbers, list[np.ndarray]]] = {}
    chunk, size = TaskContext.get().partitionId() << 32, 0

    def full() -> Iterator[pa.RecordBatch]:
        nonlocal chunk
        for lang, (numbers, parts) in held.items():
            stream = np.concatenate(parts)
            row = {
                "chunk": chunk, "lang": lang, "stream": _packed(stream), "words": [w.decode() for w in numbers],
                "counts": np.bincount(stream, minlength=len(numbers)).tolist(),
            }
            chunk += 1
            parts.clear()
            yield pa.RecordBatch.from_pylist([row], CHUNK)

    for rows in slices(batches, 256):
        for lang, text in zip(rows["lang"].to_pylist(), rows["text"].to_pylist()):
            numbers, parts = held.setdefault(lang, (Numbers(), []))
            words = (text + b".").translate(FOLD).replace(b".", b" . ").split()
            parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            size += len(words)
        if size >= CHUNK_WORDS:
            yield from full()
            held, size = {}, 0
    yield from full()


CHUNK = pa.schema(
    [
        ("chunk", pa.int64()), ("lang", pa.string()), ("stream", pa.binary()), ("words", pa.list_(pa.string())),
        ("counts", pa.list_(pa.int64())),
    ]
)


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of two equally long arrays of ranks, and the count of each."""
    tile = np.minimum(left // SIDE, GRID) * (GRID + 1) + np.minimum(right // SIDE, GRID)
    held = np.bincount(tile, minlength=(GRID + 1) ** 2).reshape(GRID + 1, GRID + 1)
    held[GRID], held[:, GRID] = 0, 0
    found, sparse = [], np.ones(len(left), dtype=bool)
    for n in np.flatnonzero(held.ravel() >= DENSE):
        here = tile == n
        sparse &= ~here
        cells = np.bincount(left[here] % SIDE * SIDE + right[here] % SIDE, minlength=SIDE * SIDE)
        at = np.flatnonzero(cells)
        found.append((n // (GRID + 1) * SIDE + at // SIDE, n % (GRID + 1) * SIDE + at % SIDE, cells[at]))
    width = int(right.max(initial=0)) + 1
    at, counts = np.unique(left[sparse].astype(np.int64) * width + right[sparse], return_counts=True)
    found.append((at // width, at % width, counts))
    return tuple(np.concatenate(c).astype(np.int64) for c in zip(*found))


def _ranked(chunk: pa.Table, known: pa.Table) -> pa.Table:
    """The chunk with its words as ranks among its frequent ones, from 1 for the most frequent in the corpus; 0 for the others."""
    ids = np.sort(known["id"].to_numpy())
    ranks = np.full(max(known["at"].to_numpy().max(initial=0), _numbers(chunk["stream"][0]).max(initial=0)) + 1, 0, dtype=np.int32)
    ranks[known["at"].to_numpy()] = np.searchsorted(ids, known["id"].to_numpy()) + 1
    stream = ranks[_numbers(chunk["stream"][0])]
    return pa.table({"chunk": chunk["chunk"], "stream": [_packed(stream)], "ids": [_packed(ids)]})


def _packed(numbers: np.ndarray) -> bytes:
    """The numbers with their lowest bytes first, then the next ones: small numbers compress well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _numbers(packed: pa.Scalar, kind: type = np.int32) -> np.ndarray:
    planes = np.frombuffer(packed.as_buffer(), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _mark(head: Column | np.ndarray, tail: Column | np.ndarray) -> Column | np.ndarray:
    """The bit of a pair in the bitmap, the same for columns and arrays."""
    return (head * 1_000_003 + tail) % MARKS


def _marks(pairs: DataFrame) -> np.ndarray:
    """A bitmap with the bits of all ``pairs`` set; ``MARKS`` bits, whatever the number of pairs."""
    bit = _mark(F.col("ids")[0], F.col("ids")[1])
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    found = pairs.groupBy(F.floor(bit / 64).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64, dtype=np.int64)
    marks[found["at"].to_numpy()] = found["bits"].to_numpy()
    return marks


def _both(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Two word ids as one number: fewer bytes to shuffle. Ids stay below 2**31, as only frequent words have one."""
    return head << 32 | tail


def _apart(both: str) -> Column:
    """The array of the two word ids that ``_both`` made one."""
    return F.array(F.shiftright(both, 32), F.col(both).bitwiseAND(F.lit((1 << 32) - 1)))


def _rows(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    rows = pa.RecordBatch.from_pydict(columns)
    for start in range(0, rows.num_rows, 1 << 16):
        yield rows.slice(start, 1 << 16)


def _word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of frequent words in each chunk: first (see ``_both``), n."""
    for rows in batches:
        for stream, ids in zip(rows["stream"], rows["ids"]):
            ranks, ids = _numbers(stream) - 1, _numbers(ids, np.int64)
            both = (ranks[:-1] >= 0) & (ranks[1:] >= 0)
            head, tail, n = count_pairs(ranks[:-1][both], ranks[1:][both])
            yield from _rows(first=_both(ids[head], ids[tail]), n=n)


def _longer(marks: Broadcast):
    """The phrases of 3 and 4 words in each chunk whose pairs all have their bit in ``marks``: first, last, n.

    first and last are two words each (see ``_both``); a negative last is ``~id``
    of a single word. A rare pair may share the bit of a frequent one. Its
    phrases are as rare as itself, so the sums over all chunks tell them apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for stream, ids in zip(rows["stream"], rows["ids"]):
                ranks, ids = _numbers(stream) - 1, _numbers(ids, np.int64)
                at = np.flatnonzero((ranks[:-1] >= 0) & (ranks[1:] >= 0))
                head, tail = ids[ranks[at]], ids[ranks[at + 1]]
                bit = _mark(head, tail)
                known = marks.value[bit // 64] >> bit % 64 & 1 == 1
                pairs, place, n = np.unique(_both(head[known], tail[known]), return_inverse=True, return_counts=True)
                order = np.argsort(-n)
                pairs, units = pairs[order], np.full(len(ranks) - 1, -1, dtype=np.int32)
                units[at[known]] = np.argsort(order)[place]
                for step in (1, 2):
                    whole = np.all([units[k : len(units) - step + k] >= 0 for k in range(step + 1)], axis=0)
                    head, tail, n = count_pairs(units[: len(units) - step][whole], units[step:][whole])
                    last = pairs[tail]
                    yield from _rows(first=pairs[head], last=last if step == 2 else ~(last & (1 << 32) - 1), n=n)

    return run


def _by_frequency(words: DataFrame) -> DataFrame:
    """words with an id for each row: unique, and in each language ascending from the most frequent row."""
    rows = numbered(words, ["lang"], [F.desc("f"), "word"])
    return written(rows.withColumn("id", F.col("start") + F.col("place")).drop("start", "place"), "ranked")


def frequent_phrases(texts: DataFrame, lang_col: str, text_col: str, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All phrases of 1 to 4 words that occur at least ``least`` times: (phrases, words, sizes).

    phrases has lang, ids (of its words) and f, words has id and word, sizes
    the number of all words of each lang. Letters A-Z count as a-z, phrases end
    at punctuation and line ends, and overlapping occurrences count. A null
    lang counts as ``und``, a null text has no words.
    """
    lang = F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("lang")
    text = F.coalesce(F.col(f"`{text_col}`").cast("binary"), F.lit(b"")).alias("text")
    schema = "chunk long, lang string, stream binary, words array<string>, counts array<long>"
    chunks = written(texts.select(lang, text).mapInArrow(_chunks, schema), "phrase_chunks")
    listed = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "word"))
    listed = listed.where("at > 0").select("chunk", "lang", "at", "word.words", "word.counts").toDF("chunk", "lang", "at", "word", "n")
    totals = written(listed.groupBy("lang", "word").agg(F.sum("n").alias("f")), "word_totals")
    words = _by_frequency(totals.where(F.col("f") >= least))
    known = listed.join(words, ["lang", "word"]).select("chunk", "at", "id")
    ranked = chunks.select("chunk", "stream").groupBy("chunk").cogroup(known.groupBy("chunk"))
    ranked = written(ranked.applyInArrow(_ranked, "chunk long, stream binary, ids binary"), "phrase_ranks")

    frequent = F.col("f") >= least
    pairs = ranked.mapInArrow(_word_pairs, "first long, n long").groupBy("first").agg(F.sum("n").alias("f")).where(frequent)
    pairs = written(pairs.select(_apart("first").alias("ids"), "f"), "phrase_pairs")
    marks = ranked.sparkSession.sparkContext.broadcast(_marks(pairs))
    longer = ranked.mapInArrow(_longer(marks), "first long, last long, n long").groupBy("first", "last").agg(F.sum("n").alias("f"))
    last = F.when(F.col("last") < 0, F.array(F.bitwise_not("last"))).otherwise(_apart("last"))
    longer = longer.where(frequent).select(F.concat(_apart("first"), last).alias("ids"), "f")
    langs = words.select("lang", F.col("id").alias("head"))
    several = pairs.unionByName(longer).withColumn("head", F.col("ids")[0]).join(langs, "head").select("lang", "ids", "f")
    phrases = words.select("lang", F.array("id").alias("ids"), "f").unionByName(several)
    return written(phrases, "phrases"), words.select("id", "word"), totals.groupBy("lang").agg(F.sum("f").alias("n"))


def _rank(*order: Column | str) -> Window:
    return Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), *order)


def collocations(
    texts: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 30, top: int = 2000,
    held: int = 80, scale: int = 2_000_000,
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to 4 words: lang, rank, phrase, a, l, r, n, score.

    a counts the phrase, at least ``least`` times. Cut in two, its parts occur l
    and r times; the score is ``scale * a / (l + r)`` for the weakest cut, the
    first of equal ones. A phrase is left out if a longer one that contains it
    occurs in at least ``held`` percent of its places. n is the language's number
    of words. Equal scores are ordered by a, then by the phrase's bytes. See
    ``frequent_phrases`` for nulls; tables without frequent phrases give no rows.
    """
    phrases, words, sizes = frequent_phrases(texts, lang_col, text_col, least)
    size = F.size("ids")
    longer = phrases.where(size > 2).select("f", F.explode(F.sequence(F.lit(2), size - 1)).alias("width"), "ids")
    inside = longer.select("f", F.explode(F.transform(
        F.sequence(F.lit(1), size - F.col("width") + 1), lambda at: F.slice("ids", at, F.col("width"))
    )).alias("ids")).groupBy("ids").agg(F.max("f").alias("within"))
    kept = phrases.where(size > 1).join(inside, "ids", "left").where(
        F.col("within").isNull() | (F.col("within") * 100 < F.col("f") * held)
    )
    cuts = kept.select("lang", "ids", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "*", F.slice("ids", 1, F.col("cut")).alias("head"), F.slice("ids", F.col("cut") + 1, size).alias("tail")
    )
    parts = phrases.select("ids", "f")
    cuts = cuts.join(parts.toDF("head", "l"), "head").join(parts.toDF("tail", "r"), "tail")
    # Decimals, since the product may pass 64 bits.
    score = F.expr(f"cast(a as decimal(20, 0)) * {scale} div cast(l + r as decimal(20, 0))")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "ids", "a").agg(weakest).select("lang", "ids", "a", "weakest.*")
    near = written(scored.withColumn("rank", F.rank().over(_rank())).where(F.col("rank") <= top), "phrases_scored")
    spelled = near.select("ids", F.posexplode("ids").alias("at", "id")).join(words, "id").groupBy("ids").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase")
    )
    ranked = near.drop("rank").join(spelled, "ids").withColumn("rank", F.row_number().over(_rank("phrase")).cast("long"))
    return ranked.where(F.col("rank") <= top).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
