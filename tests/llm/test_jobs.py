"""The registered text jobs and the pipeline's stages on a small folder of odd tables, against plain Python.

All texts, credentials and addresses here are made up for the tests.
"""

import hashlib
import os
import re
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tabml.llm import queries
from tests.llm.test_text import plain_hits

PASSAGE = " ".join(f"item{k}" for k in range(20))
TEXTS = [
    None, "", " \t\n", "one two three", "one  two three", PASSAGE.upper(), f"before {PASSAGE} after", "you are a stupid idiot",
    "é🎉 password = hunter2hunter2 and API-key:'abc'", "Token: abcdefgh AKIA" + "Q7" * 10 + " " + "0a1b" * 8, "long words " * 3000,
    "long words " * 3000, "<|endoftext|> it's 12 ½",
]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
URLS = [
    None, "", "no scheme/here", "https://www.example.org/es/a?x=1", "http://EXAMPLE.org/en/12#top", "ftp://example.org",
    "https://a.com/fr/x", "https://a.com/de/x", "https://com/de/", "https://notcom/de/", "http://b.net/a?b=://c.org/",
]


@pytest.fixture
def root(spark, tmp_path):
    rows = [(k, t, None if k % 3 else "en", None if k % 4 == 1 else f"s{k % 2}", None if t is None else len(t)) for k, t in enumerate(TEXTS)]
    tables = {
        "documents": (rows, DOCUMENTS),
        "benchmark": ([(1, PASSAGE), (2, None), (3, "two three"), (1, PASSAGE)], "item_id long, text string"),
        "labels": ([(k, 1, int(k == 7)) for k in range(len(TEXTS))], "doc_id long, quality int, toxic int"),
        "pages": ([(k, u, "<p>x") for k, u in enumerate(URLS)], "page_id long, url string, html string"),
    }
    for name, (found, schema) in tables.items():
        spark.createDataFrame(found, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_encoded_documents(spark, root):
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}")
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.encoded_documents(spark, root).collect()}
    for k, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[k] == (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))


def test_contaminated_documents(spark, root):
    items = [(1, PASSAGE), (3, "two three")]
    for r in queries.contaminated_documents(spark, root).collect():
        words, hit, found = plain_hits(TEXTS[r["doc_id"]], items, 13)
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) == (words, hit, len(found), digest(",".join(found)))
        assert r["contaminated"] == (hit > 0 and 20 * hit >= words)


def test_secret_spans(spark, root):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    kinds = [("assign", assign, 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    total = 0
    for r in queries.secret_spans(spark, root).collect():
        found = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, pattern, group, least) in enumerate(kinds)
            for m in pattern.finditer(TEXTS[r["doc_id"]] or "") if len(m[group]) >= least
        ]
        assert r["base_sha256"] == digest(",".join(s for *_, s in sorted(found)))
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(o == k for _, o, _ in found) for k in range(3)]
        total += len(found)
    assert total == 4


def test_judged_urls(spark, root):
    got = {r["page_id"]: r for r in queries.judged_urls(spark, root).collect()}
    assert len(got) == len(URLS)
    for k, url in enumerate(URLS):
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = host.lower()
        fits = []
        for verdict, rule in queries.URL_RULES:
            site, _, start = rule.partition("/")
            if (host == site or host.endswith(f".{site}")) and path.startswith(f"/{start}"):
                fits.append((len(rule), rule, verdict))
        assert (got[k]["host"], got[k]["path"]) == (host, path)
        assert got[k]["rule"] == (max(fits)[1] if fits else None)
        assert got[k]["verdict"] == max(fits)[2] if fits else got[k]["verdict"] in ("allow", "block")


def test_sharded_documents(spark, root):
    got = queries.sharded_documents(spark, root).collect()
    places = {}
    for r in got:
        data = (TEXTS[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data)) and 0 <= r["shard"] < 24
        places.setdefault(r["shard"], []).append(r["slot"])
    assert len(got) == len(TEXTS) and all(sorted(p) == list(range(len(p))) for p in places.values())


def test_toxicity_scores(spark, root):
    got = {r["doc_id"]: r for r in queries.toxicity_scores(spark, root).collect()}
    for k in range(len(TEXTS)):
        assert got[k]["held_out"] == (zlib.crc32(str(k).encode()) % 5 == 0)
        assert 0 <= got[k]["score"] <= 1 and got[k]["predicted"] == int(got[k]["score"] >= 0.5)
    assert [k for k in got if got[k]["predicted"]] == [7]


#: Which documents each stage keeps of the table above; of equal texts the longest stays, then the smallest doc_id.
KEPT = {
    "toxicity": set(range(len(TEXTS))) - {7},
    "exact dedup": set(range(len(TEXTS))) - {1, 2, 3, 11} - {0} | {2},
    "benchmark decontamination": set(range(len(TEXTS))) - {3, 4, 5, 6},
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_on_odd_tables(spark, root, name, stage):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    clashing = docs.withColumns({c: F.lit("mine") for c in ("id", "row_index", "kept", "ids", "n_tokens", "fp", "digest")})
    clashing.unionByName(clashing.where("doc_id = 4")).write.parquet(f"{root}/clashing.parquet")
    clashing = spark.read.parquet(f"{root}/clashing.parquet")
    out = stage(spark, clashing, root)
    assert out.columns[: len(clashing.columns)] == clashing.columns and len(set(out.columns)) == len(out.columns)
    rows = out.collect()
    assert all(r["kept"] == r["fp"] == "mine" for r in rows)
    if name in KEPT:
        assert {r["doc_id"] for r in rows} == KEPT[name]
    if name.endswith("dedup"):
        assert len(rows) == len({r["doc_id"] for r in rows})
    docs.where("false").write.parquet(f"{root}/none.parquet")
    assert stage(spark, spark.read.parquet(f"{root}/none.parquet"), root).count() == 0
