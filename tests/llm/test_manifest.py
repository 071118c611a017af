"""Proofs of dataset rows against a plain Merkle tree; all rows are made up."""

import hashlib

from pyspark.sql import functions as F

from tabml.llm import manifest, queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*fields):
    texts = [None if f is None else str(f) for f in fields]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def plain_tree(nodes):
    """The root over the nodes, and the siblings of each one from the bottom up."""
    beside, own = [[] for _ in nodes], [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[n : n + 2] for n in range(0, len(nodes), 2)]
        for n, below in enumerate(own):
            for k in below:
                beside[k] += [other for at, other in enumerate(runs[n // 2]) if at != n % 2]
        own = [sum(own[n : n + 2], []) for n in range(0, len(own), 2)]
        nodes = [digest(*run) for run in runs]
    return nodes[0], beside


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(row[2], []).append(row)
    groups = dict(sorted(groups.items(), key=lambda g: (g[0] is not None, (g[0] or "").encode())))
    trees = [plain_tree([leaf(r[0], r[3], r[2], r[4], r[1]) for r in own]) for own in groups.values()]
    root, above = plain_tree([subroot for subroot, _ in trees])
    out = []
    for own, (subroot, beside), up in zip(groups.values(), trees, above):
        for row, siblings in zip(own, beside):
            out.append((row[0], leaf(row[0], row[3], row[2], row[4], row[1]), subroot, root, digest(*siblings, *up)))
    return out


def proofs(spark, rows, root):
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{root}/documents.parquet")
    return queries.document_proofs(spark, str(root)).collect()


def test_proofs_match_a_plain_tree(spark, tmp_path):
    rows = [(n * 3, f"text é {n}", ["en", "en", "de", "é"][n % 4], "web", n) for n in range(4200)]
    rows += [(1, None, None, None, None), (2, "", "fr", "", -5), (4, "x" * 200_000, None, "web", None)]
    got = proofs(spark, rows, tmp_path)
    assert sorted(tuple(r)[:5] for r in got) == sorted(expected(rows))
    chars = {r[0]: r[4] for r in rows}
    for r in got:
        import zlib

        changed = zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0 and chars[r["doc_id"]] is not None
        assert r["verified"] == (not changed) == (r["folded_root"] == r["root"])


def test_one_row_and_none(spark, tmp_path):
    row = (5, "only", "en", "s", 4)
    (got,) = proofs(spark, [row], tmp_path / "one")
    assert got["leaf"] == got["subroot"] == got["root"] == leaf(5, "s", "en", 4, "only")
    assert got["proof_sha256"] == digest()
    assert proofs(spark, [], tmp_path / "none") == []


def test_repeated_rows_and_clashing_names(spark):
    rows = [(None, "a", "x", 1)] * 1500 + [(None, None, "y", 2)]
    leaves = spark.createDataFrame(rows, "id long, tree string, steps string, place int")
    leaves = leaves.withColumn("digest", F.sha2(F.coalesce("tree", F.lit("")), 256))
    got = manifest.prove(leaves, "tree", ["id"], "digest")
    assert got.columns == [*leaves.columns, "subroot", "root", "steps_"]
    checked = got.where(manifest.folded(F.col("digest"), F.col("steps_")) == F.col("root"))
    assert checked.count() == len(rows) and got.select("root").distinct().count() == 1
