"""Allowing and blocking pages by their URL: listed rules first, then rules mined from the URLs that those decide.

The listed rules give labelled examples. FP-growth finds the combinations of URL tokens that mostly come with a blocked
page; such a combination blocks other URLs that hold all of its tokens. Combinations are looked up by their rarest token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.llm.spelling import CAPITALS
from motorlens.session import scratch_path
from motorlens.sources.sinks import write_parquet
from motorlens.sources.tables import read_table

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
#: The item that marks the URLs of blocked pages; tokens hold no such character.
BLOCKED = "*"


def _part(url: Column, pattern: str) -> Column:
    """A part of the URL, empty if it has none or is null."""
    return F.coalesce(F.regexp_extract(url, f"^(?s:.*?)://{pattern}", 1), F.lit(""))


def _fits(rule: str) -> Column:
    """Whether a rule like ``example.org/en`` holds for a URL: its host or a subdomain, and a path that starts like its own."""
    host, path = rule[: rule.index("/")], rule[rule.index("/") :]
    return ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))


def holding(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Every pair of a set (``id``, ``tokens``) and a rule (``rule_id``, ``wanted``, ``key``) all of whose tokens the set holds."""
    found = sets.select("*", F.explode("tokens").alias("key")).join(rules, "key")
    return found.where(F.size(F.array_except("wanted", "tokens")) == 0).drop("key")


def mine_rules(labelled: DataFrame, support: float, confidence: float) -> DataFrame:
    """``rule_id``, ``wanted`` (tokens) and ``key`` (the rarest of them) for each combination of tokens that calls for blocking.

    ``labelled`` has ``tokens`` and ``verdict``. A combination must occur with a blocked page in the share ``support`` of all
    rows, and ``confidence`` of the rows that hold it must be blocked. Those that hold a smaller such combination are left out.
    """
    items = labelled.select(F.when(F.col("verdict") == "block", F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(minSupport=support, minConfidence=confidence).fit(items)
    mined = model.associationRules.where(F.col("consequent")[0] == BLOCKED).select(F.xxhash64(F.array_sort("antecedent")).alias("rule_id"), F.col("antecedent").alias("wanted"))
    frequent = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = mined.select("rule_id", "wanted", F.explode("wanted").alias("token")).join(frequent, "token")
    rules = rarest.groupBy("rule_id", "wanted").agg(F.min_by("token", F.struct("freq", "token")).alias("key"))
    rules = write_parquet(rules, scratch_path(labelled.sparkSession, "mined-rules"))
    larger = holding(rules.select(F.col("rule_id").alias("id"), F.col("wanted").alias("tokens")), rules).where("size(wanted) < size(tokens)")
    return rules.join(larger.select(F.col("id").alias("rule_id")), "rule_id", "left_anti")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, support: float = 0.005, confidence: float = 0.9) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) for each row of ``pages``.

    ``rules`` is a short list of verdicts and rules, a host followed by the start of a path; the longest rule that fits a URL
    decides. Where none does, ``rule`` is null and the mined combinations decide (see ``mine_rules``), ``allow`` if none holds.
    The host has A-Z lower-cased; a URL that is null or has no ``://`` has an empty host and path, and no tokens.
    Without a blocked page to learn from, the rest is allowed. Repeated rows get the same verdict each.
    """
    spark = pages.sparkSession
    urls = pages.select("page_id", F.translate(_part(F.col("url"), "([^/?#]*)"), CAPITALS, CAPITALS.lower()).alias("host"), _part(F.col("url"), r"[^/?#]*([^?#]*)").alias("path"), "url")
    after = F.translate(_part(F.col("url"), "((?s:.*))"), CAPITALS, CAPITALS.lower())
    longest_first = sorted(rules, key=lambda rule: -len(rule[1]))
    decided = F.coalesce(*(F.when(_fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))) for verdict, rule in longest_first))
    urls = urls.select("page_id", "host", "path", F.array_distinct(F.regexp_extract_all(after, F.lit("([a-z0-9]+)"), F.lit(1))).alias("tokens"), decided.alias("decided"))
    urls = write_parquet(urls.select("*", "decided.*", F.monotonically_increasing_id().alias("id")).drop("decided"), scratch_path(spark, "urls"))

    blocked = holding(urls.where("verdict is null").select("id", "tokens"), mine_rules(urls.where("verdict is not null"), support, confidence)).select("id").distinct()
    judged = urls.join(blocked.withColumn("blocked", F.lit("block")), "id", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", "blocked", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))
