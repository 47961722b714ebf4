"""Filtering URLs by listed rules, and by rules mined from what these decide.

A listed rule names a host and the start of a path. The URLs that the list decides are
labelled examples: frequent-pattern mining over their tokens finds combinations that
nearly always mean a blocked URL. Such a combination blocks URLs that no listed rule
fits. Every mined rule is filed under its rarest token, so a URL is compared only with
the rules of the tokens it holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.documents import lineage_cut

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The item that stands for the label in mined combinations; tokens always have a prefix.
BLOCKED = "blocked"


@dataclass(frozen=True)
class ListedRule:
    """A verdict for a host with its subdomains and the start of a path, such as ``net/`` or ``a.org/b``."""

    rule: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        domain, slash, start = self.rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)


RULES = (ListedRule("org/", "allow"), ListedRule("example.org/es/", "block"), ListedRule("example.org/en/1", "block"),
         ListedRule("com/fr/", "allow"), ListedRule("com/de/", "block"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path; both are empty for a null URL and one without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    host = F.regexp_extract(rest, r"(?s)^[^/]*", 0)
    return F.translate(host, _CAPITALS, _SMALL), F.substr(rest, F.char_length(host) + 1)


def listed_rule(host: Column, path: Column, rules: Sequence[ListedRule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    found = None
    for r in sorted(rules, key=lambda r: (-len(r.rule), r.rule)):
        answer = F.struct(F.lit(r.rule).alias("rule"), F.lit(r.verdict).alias("verdict"))
        found = F.when(r.fits(host, path), answer) if found is None else found.when(r.fits(host, path), answer)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of host and path, each marked with where it stands; numbers by their length."""
    def words(part: Column, mark: str) -> Column:
        named = F.split(F.translate(part, _CAPITALS, _SMALL), r"[^\p{L}\p{N}]+")
        shaped = F.transform(named, lambda w: F.when(w.rlike("^[0-9]+$"), F.concat(F.lit("#"), F.length(w))).otherwise(w))
        return F.transform(F.filter(shaped, lambda w: w != ""), lambda w: F.concat(F.lit(mark), w))

    return F.array_distinct(F.concat(words(host, "host:"), words(path, "path:")))


def mine_block_rules(examples: DataFrame, support: float = 0.002, confidence: float = 0.9) -> DataFrame:
    """Token combinations that mean a blocked URL: antecedent, confidence, support, key.

    ``examples`` has tokens and blocked. A combination counts if it stands in ``support`` of the
    examples together with the label, and ``confidence`` of those that hold it are blocked. Longer
    combinations that contain another rule add nothing and are dropped. ``key`` is the token by
    which a rule is filed, its rarest. The number of rules depends on ``support``, not on the corpus.
    """
    items = F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(examples.select(items.alias("items")))
    rules = lineage_cut(examples.sparkSession, model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED)))
                        .select(F.array_sort("antecedent").alias("antecedent"), "confidence", "support"), "url_rules")
    single = F.explode("antecedent").alias("token")
    shorter = rules.select(F.col("antecedent").alias("_part"), F.element_at("antecedent", 1).alias("token"))
    covered = (rules.select("antecedent", single).join(shorter, "token")
               .where((F.size("_part") < F.size("antecedent")) & (F.size(F.array_except("_part", "antecedent")) == 0))
               .select("antecedent").distinct())
    least = rules.join(covered, "antecedent", "left_anti")
    frequency = model.freqItemsets.where(F.size("items") == 1).select(F.element_at("items", 1).alias("token"), "freq")
    keys = (least.select("antecedent", single).join(frequency, "token")
            .groupBy("antecedent").agg(F.min_by("token", F.struct("freq", "token")).alias("key")))
    return least.join(keys, "antecedent")


def judge_urls(pages: DataFrame, rules: Sequence[ListedRule] = RULES, support: float = 0.002, confidence: float = 0.9) -> DataFrame:
    """One row per page: page_id, host, path, the listed rule that decides or null, and the verdict.

    Pages that no listed rule fits are blocked if a mined rule matches, else allowed; without
    any decided page nothing is mined. Pages with a null or repeated page_id keep their rows.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    listed = parts.withColumn("_listed", listed_rule(F.col("host"), F.col("path"), rules))
    tokens = url_tokens(F.col("host"), F.col("path"))
    examples = listed.where("_listed IS NOT NULL").select(
        tokens.alias("tokens"), (F.col("_listed.verdict") == "block").alias("blocked"))
    mined = mine_block_rules(examples, support, confidence).select("antecedent", F.col("key").alias("token"))

    # the same URL parts get the same verdict, so each is matched once
    open_parts = listed.where("_listed IS NULL").select("host", "path").distinct().select("host", "path", tokens.alias("tokens"))
    blocked = (open_parts.select("host", "path", "tokens", F.explode("tokens").alias("token")).join(mined, "token")
               .where(F.size(F.array_except("antecedent", "tokens")) == 0)
               .select("host", "path").distinct().withColumn("_mined", F.lit("block")))
    return listed.join(blocked, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("_listed.rule").alias("rule"),
        F.coalesce("_listed.verdict", "_mined", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A verdict for every URL of ``pages``."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"))
