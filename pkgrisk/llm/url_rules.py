"""Allowing and blocking urls by stated rules and by rules mined from labelled urls."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import materialize

#: Items that stand for a verdict; no url token holds a slash.
BLOCK, ALLOW = "/block", "/allow"


class UrlRule(NamedTuple):
    """A verdict for a host with its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, upper, lower), path


def stated_rule(rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits columns host and path, as struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        on_host = (F.col("host") == rule.host) | F.endswith(F.col("host"), F.lit("." + rule.host))
        this = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(on_host & F.startswith(F.col("path"), F.lit(rule.path)), this).otherwise(found)
    return found


def url_tokens(url: str) -> Column:
    """The distinct words of a url, sorted; numbers, which name single pages, are left out."""
    words = F.regexp_extract_all(F.lower(F.coalesce(url, F.lit(""))), F.lit(r"[^/?#&=.:\s]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.filter(words, lambda x: ~x.rlike(r"^\d+$"))))


def mine_url_rules(labelled: DataFrame, *, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations that foretell a verdict, from rows (url, blocked).

    Frequent-pattern growth finds the combinations; rules need ``min_support`` as a share
    of the labelled urls, ``min_confidence``, and to beat the verdict's overall share.
    Rows with a null label are ignored. Returns (tokens, verdict, confidence, support).
    """
    verdict = F.when(F.col("blocked"), BLOCK).otherwise(ALLOW)
    items = F.array_append(url_tokens("url"), verdict).alias("items")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
        labelled.where("blocked is not null").select(items)
    )
    known = F.col("consequent")[0].isin(BLOCK, ALLOW) & (F.col("lift") > 1)
    return model.associationRules.where(known).select(
        F.col("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 2, 5).alias("verdict"), "confidence", "support"
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    labelled: DataFrame,
    *,
    min_support: float = 0.005,
    min_confidence: float = 0.75,
    default: str = "allow",
) -> DataFrame:
    """Allow or block every url.

    Reads page_id and url. The longest stated rule decides. Urls without one are judged by
    the mined rule of the highest confidence whose tokens they all hold, and else get
    ``default``. Returns a row for each page: ``page_id``, ``host``, ``path``, ``rule`` (the
    stated one or null) and ``verdict``. Null urls have an empty host and path. Mined
    rules are matched through an index from token to rule, once for each distinct
    combination of tokens, however many urls share it.
    """
    mined = mine_url_rules(labelled, min_support=min_support, min_confidence=min_confidence)
    mined = materialize(mined.withColumn("rule_id", F.xxhash64("tokens", "verdict")), "url-rules")
    index = mined.select(F.explode("tokens").alias("token"), F.size("tokens").alias("needed"), "rule_id", "confidence", "support", "verdict")

    key = F.concat_ws("/", url_tokens("url"))
    sets = pages.select(key.alias("key")).distinct()
    hits = sets.select("key", F.explode(F.split("key", "/")).alias("token")).join(index, "token")
    fit = hits.groupBy("key", "rule_id", "needed", "confidence", "support", "verdict").count().where("count = needed")
    best = fit.groupBy("key").agg(F.max(F.struct("confidence", "support", "verdict"))["verdict"].alias("mined"))

    host, path = url_parts("url")
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), key.alias("key")).withColumn("stated", stated_rule(rules))
    judged = judged.join(best, "key", "left")
    verdict = F.coalesce("stated.verdict", "mined", F.lit(default))
    return judged.select("page_id", "host", "path", F.col("stated.rule").alias("rule"), verdict.alias("verdict"))
