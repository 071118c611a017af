import re

from pyspark.sql import functions as F

from tabml.llm import secret_scan, sharding, url_filter

ASSIGN = re.compile(secret_scan.PATTERNS["assign"].replace("(?i)", ""), re.I | re.A)


def plain_spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))


def test_secrets_match_python_patterns_and_owners_are_counted(docs):
    own, shared = "Zx9" * 9, "Qw7" * 9  # made-up credentials
    texts = [
        f'é🎉 API_KEY: "{own}" and token=abc token=secret: abcdef1', "AKIA" + "A1" * 8 + " " + "0f" * 15, None, "",
        "password=short password = longer1 " * 3, "AKIA token=token: abcdef", *[f"sample {shared}"] * 5,
    ]
    rows = [(n, t, f"owner{n}") for n, t in enumerate(texts)]
    base = F.filter("spans", lambda s: s["kind"] != "live")
    found = secret_scan.find_secrets(docs(rows))
    got = found.select("id", secret_scan.described(base).alias("base"), secret_scan.described(F.col("spans")).alias("all"), "n_examples").collect()
    assert {r["id"]: r["base"] for r in got} == {n: plain_spans(t or "") for n, t in enumerate(texts)}
    by_id = {r["id"]: r for r in got}
    assert f"live:{texts[0].index(own)}:{texts[0].index(own) + len(own)}" in by_id[0]["all"]
    assert by_id[6]["all"] == "" and by_id[6]["n_examples"] == 1
    assert secret_scan.find_secrets(docs([], "empty")).count() == 0


def test_copies_within_one_owner_are_examples(docs):
    shared, own = "Qw7" * 9, "Zx9" * 9  # made-up credentials
    rows = [(n, f"see {shared}", "one owner") for n in range(30)] + [(50, f"see {own}", "one owner"), (51, f"see {own}", None)]
    found = {r["id"]: r for r in secret_scan.find_secrets(docs(rows), max_repositories=20).collect()}
    assert all(found[n]["spans"] == [] and found[n]["n_examples"] == 1 for n in range(30))
    assert [s["value"] for n in (50, 51) for s in found[n]["spans"]] == [own, own]


def test_many_secrets_in_one_text(docs):
    text = " ".join(f"token=abcdef{n:06d}" for n in range(60_000))  # made-up tokens
    (row,) = secret_scan.find_secrets(docs([(1, text)])).select(F.size(F.filter("spans", lambda s: s["kind"] == "assign")).alias("n"), F.col("spans")[1]["start"].alias("second")).collect()
    assert row["n"] == 60_000 and row["second"] == len("token=abcdef000000 ")


def test_shards_are_even_gapless_and_stable(spark, docs, tmp_path):
    rows = [(n, "x" * (n % 97)) for n in range(3000)] + [(None, None)] * 3 + [(1, "x")]
    records = sharding.measured(docs(rows))
    first = sharding.save_map(sharding.slot_map(sharding.slot_bytes(records), 5), str(tmp_path / "maps"), 1)
    placed = sharding.placed(records, first).collect()
    assert len(placed) == len(rows)
    shards = {}
    for r in placed:
        shards.setdefault(r["shard"], []).append(r)
    loads = [sum(r["size"] for r in own) for own in shards.values()]
    assert len(shards) == 5 and max(loads) - min(loads) < 100
    assert all(sorted(r["place"] for r in own) == list(range(len(own))) for own in shards.values())
    second = sharding.slot_map(sharding.slot_bytes(records), 6, first)
    moved = first.join(second.withColumnRenamed("shard", "now"), "virtual_slot").where("shard <> now")
    assert moved.select("now").distinct().collect() == [(5,)] and moved.count() < sharding.SLOTS / 3


def test_urls_are_judged_by_rule_then_by_model(spark, tmp_path):
    rules = [("allow", "good.org/"), ("block", "bad.org/"), ("block", "good.org/ads/")]
    urls = [f"https://a.good.org/story/{k}" for k in range(60)] + [f"http://BAD.org/spam/{k}?q#f" for k in range(60)]
    odd = [None, "no scheme", "http://x.net/story/5", "http://x.net/spam/5", "http://good.org/ads/1", "http://notgood.org", "://h?/p"]
    path = str(tmp_path / "pages")
    spark.createDataFrame(list(enumerate([*odd, *urls])), "page_id long, url string").write.parquet(path)
    got = {r["id"]: r for r in url_filter.judge_urls(spark.read.parquet(path), rules).collect()}
    assert len(got) == len(odd) + len(urls)
    assert [(got[k]["host"], got[k]["path"]) for k in (0, 1, 6)] == [("", ""), ("", ""), ("h", "")]
    assert (got[2]["verdict"], got[3]["verdict"], got[2]["rule"]) == ("allow", "block", None)
    assert (got[4]["rule"], got[4]["verdict"], got[5]["rule"]) == ("good.org/ads/", "block", None)
    assert all(got[k + len(odd)]["verdict"] == ("allow" if k < 60 else "block") for k in range(120))


def test_models_read_the_whole_url(spark, tmp_path):
    known = [f"https://{host}.org/p/{k}?{query}#top" for host, query in [("good", "read=story"), ("bad", "click=spam")] for k in range(60)]
    odd = [f"{start}?{query}" for start in ("https://x.net/p/5", "x.net/p/5") for query in ("read=story", "click=spam")]
    path = str(tmp_path / "pages")
    spark.createDataFrame(list(enumerate([*odd, *known])), "page_id long, url string").write.parquet(path)
    found = url_filter.judge_urls(spark.read.parquet(path), [("allow", "good.org/"), ("block", "bad.org/")])
    got = {r["id"]: r for r in found.where("id < 4").collect()}
    assert [got[k]["verdict"] for k in range(4)] == ["allow", "block"] * 2
    assert [(got[k]["host"], got[k]["path"]) for k in (1, 3)] == [("x.net", "/p/5"), ("", "")]


def test_no_urls(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string").write.parquet(str(tmp_path / "none"))
    assert url_filter.judge_urls(spark.read.parquet(str(tmp_path / "none")), [("allow", "a/")]).count() == 0
