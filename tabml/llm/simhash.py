"""SimHash near-duplicates by multi-index hashing.

A text's fingerprint has 64 bits: a bit is set when more than half of its
shingles' hashes have it set. Two fingerprints are linked when at most
``max_bits`` bits differ.

The fingerprint is cut into two segments of 32 bits. Of three differing bits,
one segment holds at most one, so it is enough to look up every fingerprint's
segment, and the segments one bit away from it, among the segments of all
fingerprints, and to compare whole fingerprints where one is found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tabml.llm.common import ROW_KEY, connected_components, from_files, keyed, written

SEED = 42
CHUNK = 1 << 16


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """The unsigned fingerprint of a UTF-8 text.

    ASCII letters are lower-cased and words are split at ASCII white space. A
    text of fewer words than a shingle is one shingle; a null text or one
    without words has fingerprint 0.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(parts) > words:
        starts, ends = starts[: len(parts) - words + 1], ends[words - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, dtype=np.int64)
    for k in range(0, len(starts), CHUNK):
        spans = zip(starts[k : k + CHUNK].tolist(), ends[k : k + CHUNK].tolist())
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * counts > len(starts)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    """``fingerprint`` of a binary column, as a signed long."""
    return pd.Series(np.array([fingerprint(t) for t in texts], dtype="<u8").view("<i8"))


def links(values: DataFrame, max_bits: int) -> DataFrame:
    """Pairs a, b of the distinct fingerprints in ``values`` (fp: long) with at most ``max_bits`` bits between them."""
    segments = F.array(F.shiftrightunsigned("fp", 32), F.col("fp").bitwiseAND(0xFFFFFFFF))
    cut = values.select("fp", F.posexplode(segments).alias("segment", "bits"))
    place = F.shiftleft(F.col("segment").cast("long"), 32)
    stored = cut.select(F.col("fp").alias("b"), (place + F.col("bits")).alias("slot"))
    # Of two segments one bit apart, one has a 0 there; flipping zeros alone finds each such pair once.
    flips = F.array(*[F.lit(0).cast("long"), *[F.lit(1 << k).cast("long") for k in range(32)]])
    ball = cut.select("fp", "bits", place.alias("place"), F.explode(flips).alias("flip"))
    sought = ball.where(F.col("bits").bitwiseAND(F.col("flip")) == 0).select(
        F.col("fp").alias("a"), (F.col("place") + F.col("bits") + F.col("flip")).alias("slot")
    )
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # The planner takes the looked-up side for as small as the fingerprints are, and would broadcast it.
    return sought.hint("merge").join(stored, "slot").where(near & (F.col("a") != F.col("b"))).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Fingerprint and group of every row, by the links of up to ``max_bits`` (at most 3) differing bits.

    Returns the row key, id, fp (signed long), component_id (the smallest id of
    the group; null if all its ids are null) and kept (true for one row of each
    group: the first by id, nulls last). Rows with a null or wordless text have
    fingerprint 0 and are linked like others. Repeated rows and ids are rows of
    their own. Copies share one fingerprint, which is looked up once.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments with one flipped bit find up to 3 differing bits")
    rows = keyed(from_files(docs), id=id_col, body=text_col)
    prints = written(rows.select(*ROW_KEY, "id", fingerprints(F.col("body").cast("binary")).alias("fp")), "prints")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", *ROW_KEY)).alias("first")
    values = written(prints.groupBy("fp").agg(first), "values")
    components = connected_components(links(values, max_bits))
    named = written(
        values.join(components, F.col("fp") == F.col("node"), "left").select(
            "fp", "first", F.coalesce("component", "fp").alias("component")
        ),
        "components",
    )
    groups = named.groupBy("component").agg(F.min("first").alias("keeper"))
    groups = written(named.join(groups, "component").select("fp", "keeper"), "groups")
    same = [F.col(k) == F.col(f"keeper.{k}") for k in ROW_KEY]
    return prints.join(groups, "fp").select(
        *ROW_KEY, "id", "fp", F.col("keeper.id").alias("component_id"), (same[0] & same[1]).alias("kept")
    )
