import re

import numpy as np
import xxhash

from tabml.llm import exact_dedup, simhash
from tabml.llm.common import connected_components, without_rows

ROWS = [
    (5, "one two three"), (3, "one  two\nthree "), (4, "one two threee"), (9, None), (8, ""), (None, " \t"), (7, "x" * 50_000),
    (7, "x" * 50_000), (1, "ü ber"), (2, "über"),
]


def test_exact_groups_match_brute_force(docs):
    table = docs(ROWS)
    got = exact_dedup.exact_duplicates(table, capacity=64).collect()
    assert len(got) == len(ROWS)
    groups = {}
    for i, text in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i or 0, i))
    want = sorted((str(i), str(min(g)[3]), len(g)) for g in groups.values() for *_, i in g)
    assert sorted((str(r["id"]), str(r["keep_id"]), r["group_size"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups)
    assert without_rows(table, exact_dedup.exact_duplicates(table).where("not kept")).columns == table.columns


def test_directory_splits_only_overfull_buckets():
    sizes = np.array([9, 9, 1, 1, 1, 1, 1, 1])
    assert exact_dedup.directory(sizes, 100).tolist() == [0] * 8
    assert exact_dedup.directory(sizes, 10).tolist() == [0, 1, 2, 2, 4, 4, 4, 4]


def test_texts_with_the_same_key_are_chained(spark):
    import pyarrow as pa

    entries = [(0, 1, "a", b"a", 2, 1, 5, 0, 0), (0, 1, "b", b"b", 1, 1, 6, 0, 1), (0, 1, "a", b"a", 3, 1, 4, 0, 2)]
    out = pa.Table.from_batches(exact_dedup._chained(iter([exact_dedup._batch(entries, pa.int64())]))).to_pylist()
    assert [(r["body"], r["size"], r["best_id"]) for r in out] == [(b"a", 5, 4), (b"b", 1, 6)]


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups_match_brute_force(docs):
    words = "a b c d e f g h i j k l m n o p q r s t u v w x y z".split()
    texts = [" ".join(words * 40), " ".join(words * 40 + ["end"]), " ".join(reversed(words)), "A b", "a  B", None, "", "É é é é"]
    rows = [(10 - n, t) for n, t in enumerate(texts)] + [(None, texts[0])]
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(len(rows)):
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    least = {g: min(i for (i, _), own in zip(rows, group) if own == g and i is not None) for g in group}
    got = simhash.near_duplicates(docs(rows)).collect()
    assert sorted((r["fp"] % (1 << 64), r["component_id"]) for r in got) == sorted((p, least[g]) for p, g in zip(prints, group))
    assert sum(r["kept"] for r in got) == len(set(group))


def test_links_find_all_pairs_of_up_to_three_bits(spark):
    rng = np.random.default_rng(1)
    base = [int(x) for x in rng.integers(0, 1 << 63, 20)]
    values = {b ^ sum(1 << int(k) for k in rng.choice(64, n, replace=False)) for b in base for n in range(5) for _ in range(3)}
    want = {frozenset((a, b)) for a in values for b in values if a != b and (a ^ b).bit_count() <= 3}
    signed = [(v - (v >> 63 << 64),) for v in values]
    found = simhash.links(spark.createDataFrame(signed, "fp long"), 3).collect()
    assert {frozenset((r["a"] % (1 << 64), r["b"] % (1 << 64))) for r in found} == want


def test_components_of_chains_stars_and_rings(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 120)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 120), 100), **dict.fromkeys((200, 201, 202), 200)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_tables(docs):
    empty = docs([])
    assert exact_dedup.exact_duplicates(empty).count() == simhash.near_duplicates(empty).count() == 0


def test_exploded_rows_are_rows_of_their_own(docs):
    from pyspark.sql import functions as F

    import corpus_pipeline

    twice = docs([(n, f"some words of text number {n} " * 5) for n in range(20)]).withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        kept = stage(twice.sparkSession, twice, "")
        assert kept.columns == twice.columns and kept.count() <= 20
