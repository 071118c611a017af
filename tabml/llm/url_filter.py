"""Accept or reject URLs with two character language models.

One model learns the URLs that a list of rules allows, the other those that it
blocks. Both are variable-order Markov models: the chance of a character after
up to ``ORDER`` characters is smoothed towards its chance after one character
less, down to an even chance. A URL's score is the mean over its characters of
the difference in log-likelihood. The threshold is the one that best parts the
two classes on a fifth of the labelled URLs, which the models don't learn from.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabml.llm.common import ROW_KEY, from_files, keyed, written

ORDER = 4
SMOOTHING = 2.0
ALPHABET = 256
BINS = 2000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: What means the same in capitals: the scheme and the host.
CASELESS = r"^[^/?#]*://[^/?#]*"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host in lower case and its path without query and fragment; both empty without ``://``."""
    whole = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(whole, ADDRESS, 1), UPPER, LOWER), F.regexp_extract(whole, ADDRESS, 2)


def model_text(url: Column) -> Column:
    """The whole URL as the models read it, with scheme and host in lower case; empty for null."""
    whole = F.coalesce(url, F.lit(""))
    start = F.regexp_extract(whole, CASELESS, 0)
    return F.concat(F.translate(start, UPPER, LOWER), F.substring(whole, F.length(start) + 1, F.length(whole)))


def ruled(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, else nulls.

    A rule is (verdict, host/path). It fits its host and all subdomains, if the
    path starts with its path.
    """
    rule, verdict = F.lit(None).cast(StringType()), F.lit(None).cast(StringType())
    for said, address in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = address.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(address)).otherwise(rule), F.when(fits, F.lit(said)).otherwise(verdict)
    return rule, verdict


def _grams(rows: DataFrame) -> DataFrame:
    """Each character of ``body``, and one for its end, with the ORDER characters before it."""
    marked = F.concat(F.lit("\x02" * ORDER), F.col("body"), F.lit("\x03"))
    starts = F.sequence(F.lit(1), F.length("body") + 1)
    grams = F.transform(starts, lambda k: F.substring(marked, k, F.lit(ORDER + 1)))
    return rows.withColumn("gram", F.explode(grams)).drop("body")


def gram_scores(grams: DataFrame) -> DataFrame:
    """The log-likelihood difference of each gram, given how often allowed and blocked URLs hold it.

    grams: gram, allow, block. Grams that neither class holds get the score of
    their longest known ending.
    """
    counts = ["allow", "block"]
    even = F.lit(1.0 / ALPHABET)
    model = None
    for size in range(1, ORDER + 2):
        ending = F.substring("gram", ORDER + 2 - size, size)
        level = grams.groupBy(ending.alias("gram")).agg(*[F.sum(c).alias(c) for c in counts])
        before = level.groupBy(F.substring("gram", 1, size - 1).alias("before")).agg(
            *[F.sum(c).alias(f"{c}_before") for c in counts]
        )
        level = level.withColumn("before", F.substring("gram", 1, size - 1)).join(before, "before")
        if model is None:
            level = level.select("*", *[even.alias(f"{c}_shorter") for c in counts])
        else:
            shorter = model.select(F.col("gram").alias("shorter"), *[F.col(f"p_{c}").alias(f"{c}_shorter") for c in counts])
            level = level.join(shorter, F.substring("gram", 2, size - 1) == F.col("shorter"))
        chance = [
            ((F.col(c) + SMOOTHING * F.col(f"{c}_shorter")) / (F.col(f"{c}_before") + SMOOTHING)).alias(f"p_{c}")
            for c in counts
        ]
        model = written(level.select("gram", *chance), "url_model")
    return model.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("gain"))


def threshold(scored: DataFrame) -> float:
    """The score that best parts allowed from blocked URLs, by the mean of both classes' hit rates.

    scored: score, allow, block (0 or 1). Scores are counted in ``BINS`` bins
    first, and the threshold lies in the middle of the gap between two filled
    bins. Without URLs of both classes it is 0.
    """
    low, high, allow, block = scored.agg(F.min("score"), F.max("score"), F.sum("allow"), F.sum("block")).first()
    if not allow or not block or low == high:
        return 0.0
    width = (high - low) / BINS
    bins = scored.groupBy(F.floor((F.col("score") - low) / width).alias("bin")).agg(F.sum("allow"), F.sum("block"))
    best, at, allowed, blocked, last = 0.0, 0.0, allow, 0, -1
    for number, more_allow, more_block in sorted(map(tuple, bins.collect())):
        if allowed / allow + blocked / block > best:
            best, at = allowed / allow + blocked / block, low + (last + 1 + number) / 2 * width
        allowed, blocked, last = allowed - more_allow, blocked + more_block, number
    return at


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL: the row key, id, host, path, rule, verdict and score.

    Where a rule fits, its verdict holds; other URLs are allowed if their score
    reaches the threshold. The models read the whole URL, with its query and
    fragment. A null URL, or one without ``://``, has an empty host and path, so
    no rule fits it; null is judged by the models as an empty text. Repeated
    rows are rows of their own.
    """
    rows = keyed(from_files(pages), id=id_col, url=url_col)
    host, path = host_and_path(F.col("url"))
    rows = rows.select(*ROW_KEY, "id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = ruled(F.col("host"), F.col("path"), rules)
    rows = written(rows.select("*", rule.alias("rule"), verdict.alias("ruled")), "urls")
    checked = F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0
    labels = [F.coalesce((F.col("ruled") == c), F.lit(False)).cast("int").alias(c) for c in ["allow", "block"]]
    known = rows.select(*ROW_KEY, model_text(F.col("url")).alias("body"), checked.alias("checked"), *labels)
    grams = _grams(known)
    learned = [F.sum(F.when(F.col("checked"), 0).otherwise(F.col(c))).alias(c) for c in ["allow", "block"]]
    gains = gram_scores(written(grams.groupBy("gram").agg(*learned), "url_grams"))
    # The planner takes the grams for as small as the URLs are, and would broadcast them.
    scores = grams.select(*ROW_KEY, "gram").hint("merge").join(gains, "gram").groupBy(*ROW_KEY).agg(F.avg("gain").alias("score"))
    scores = written(scores, "url_scores")
    least = threshold(known.where("checked and allow + block > 0").join(scores, ROW_KEY).select("score", "allow", "block"))
    modelled = F.when(F.col("score") >= least, "allow").otherwise("block")
    return rows.join(scores, ROW_KEY).select(
        *ROW_KEY, "id", "host", "path", "rule", F.coalesce("ruled", modelled).alias("verdict"), "score"
    )
