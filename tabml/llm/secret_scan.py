"""Find credentials in text, and tell live-looking ones from copied examples.

Three fixed patterns name the plain finds. Longer random-looking strings are
candidates only: the hash of each candidate is counted over the whole corpus,
by the distinct repositories and owners that hold it. An example from a manual
is copied by many owners, or into very many repositories of one; a real credential
stays with few. Candidates of few owners and repositories are reported as live.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.llm.common import ROW_KEY, from_files, keyed, written

MAX_OWNERS = 3
MAX_REPOSITORIES = 100
#: The kinds in the order of their ranks, and what is searched for; java.util.regex syntax.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "live": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+",
}
SPAN = "array<struct<start:bigint,rank:int,kind:string,stop:bigint,value:string>>"


def _matches(text: Column, pattern: str) -> Column:
    """All matches with the lengths of the gaps before them; null where there are none."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), F.struct(found.alias("found"), gaps.alias("gaps")))


def _spans(matched: DataFrame) -> DataFrame:
    """A row for each span: the columns of ``matched`` other than the kinds, and start, rank, kind, stop, value.

    A match ends where all gaps and matches up to it end. Spans of a text are
    summed in its own window, so the work grows with their number alone.
    """
    names = list(PATTERNS)
    kept = [c for c in matched.columns if c not in names]
    kinds = F.array(*[F.struct(F.lit(n).alias("rank"), F.lit(k).alias("kind"), F.col(k).alias("m")) for n, k in enumerate(names)])
    listed = matched.repartition(*ROW_KEY).select(*kept, F.inline(F.filter(kinds, lambda k: k["m"].isNotNull())))
    pairs = F.arrays_zip(F.col("m.found").alias("value"), F.col("m.gaps").alias("gap"))
    listed = listed.select(*kept, "rank", "kind", F.posexplode(pairs).alias("at", "pair")).where("pair.value is not null")
    listed = listed.select(*kept, "rank", "kind", "at", F.col("pair.gap").alias("gap"), F.col("pair.value").alias("value"))
    so_far = Window.partitionBy(*ROW_KEY, "rank").orderBy("at")
    spans = listed.withColumn("stop", F.sum(F.col("gap") + F.length("value")).over(so_far))
    spans = spans.withColumn("start", F.col("stop") - F.length("value")).drop("at", "gap")
    long = F.length(F.regexp_extract("value", PATTERNS["assign"], 2)) >= 6
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    return spans.where(F.when(F.col("kind") == "assign", long).when(F.col("kind") == "live", mixed).otherwise(True))


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
    owner_col: str = "source", max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES,
) -> DataFrame:
    """Every row's secrets: the row key, id, spans and the number of copied candidates (n_examples).

    A span is (start, rank, kind, stop, value): start and stop count code
    points, stop exclusive; spans are sorted by start, then by kind in the order
    of ``PATTERNS``. Spans of kind ``live`` are random-looking strings held by
    at most ``max_owners`` distinct owners in at most ``max_repositories``
    distinct repositories; null owners and repositories count as none. A null
    text has no spans; repeated rows are rows of their own.
    """
    rows = keyed(from_files(docs), id=id_col, body=text_col, repository=repository_col, owner=owner_col)
    matches = [_matches(F.col("body"), pattern).alias(kind) for kind, pattern in PATTERNS.items()]
    matched = written(rows.select(*ROW_KEY, "id", "repository", "owner", *matches), "secret_matches")
    held = F.greatest(*[F.col(kind).isNotNull() for kind in PATTERNS])
    spans = _spans(matched.drop("id").where(held))
    spans = written(spans.withColumn("hash", F.when(F.col("kind") == "live", F.sha2("value", 256))), "secret_spans")
    candidates = spans.where("hash is not null").select("hash", "repository", "owner").distinct()
    counts = candidates.groupBy("hash").agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")
    )
    copied = (F.col("owners") > max_owners) | (F.col("repositories") > max_repositories)
    examples = written(counts.where(copied).select("hash", F.lit(True).alias("copied")), "secret_examples")
    span = F.struct("start", "rank", "kind", "stop", "value")
    found = spans.join(examples, "hash", "left").groupBy(*ROW_KEY).agg(
        F.array_sort(F.collect_list(F.when(F.col("copied").isNull(), span))).alias("spans"), F.count("copied").alias("n_examples")
    )
    return matched.select(*ROW_KEY, "id").join(found, ROW_KEY, "left").select(
        *ROW_KEY, "id", F.coalesce("spans", F.array().cast(SPAN)).alias("spans"), F.coalesce("n_examples", F.lit(0)).alias("n_examples")
    )


def described(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
