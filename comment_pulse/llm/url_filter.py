"""Allow or block web pages by rules for their address and by their host's reputation.

A rule names a domain and the beginning of a path.  Pages that a rule fits are
labelled outcomes: their share of blocked pages gives each host a reputation, shrunk
towards that of its registered domain, which is shrunk towards that of its suffix,
and that towards all pages.  The priors are beta distributions whose strength is
estimated from how much the groups of a level differ.  A page without a rule is
blocked if the lower bound of its host's posterior share lies above a limit.

A null address, or one without "://", has an empty host and path and is judged by
the reputation of all pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comment_pulse.sources.tables import read_table


class Rule(NamedTuple):
    verdict: str   # allow or block
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
)
# Suffixes of two labels under which anyone can register a name.
LONG_SUFFIXES = ("co.uk", "org.uk", "com.au", "com.br", "co.jp", "example.com", "example.net", "example.org")
BLOCK_ABOVE = 0.5
BOUND_WIDTH = 1.64   # standard deviations between the posterior mean and its lower bound
_LEVELS = ("suffix", "domain", "host")


def with_address(pages: DataFrame) -> DataFrame:
    """`pages` with host and path, from url."""
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    address = F.regexp_extract(rest, r"(?s)^([^/?#]*)([^?#]*)", 0)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (pages.withColumn("host", F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")))
            .withColumn("path", F.coalesce(F.substr(address, F.length(host) + 1), F.lit(""))))


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits host and path, as a struct of rule and verdict."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))) & F.startswith("path", F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _with_levels(pages: DataFrame, long_suffixes: Sequence[str]) -> DataFrame:
    """`pages` with the suffix and the registered domain of the host."""
    labels = F.split("host", r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - n + 1), n), ".")
    size = F.when(last(2).isin(*long_suffixes), 2).otherwise(1)
    return pages.withColumn("suffix", last(size)).withColumn("domain", last(size + 1))


def _strength(groups: DataFrame) -> float:
    """How many pages a prior counts as, from the spread of the groups' shares.

    Chance alone gives groups of n pages the variance p (1 - p) / n; what exceeds it
    is the variance between groups."""
    n, k = F.col("pages"), F.col("blocked")
    total, blocked, number, squares, deviation = groups.agg(
        F.sum(n), F.sum(k), F.count("*"), F.sum(n * n), F.sum(k * k / n)).first()
    if not total or number < 2 or blocked in (0, total):
        return 10.0
    p = blocked / total
    chance = p * (1 - p)
    between = (deviation - total * p * p - (number - 1) * chance) / (total - squares / total)
    return min(max(chance / between - 1, 1.0), 1000.0) if between > 0 else 1000.0


def host_reputation(pages: DataFrame) -> DataFrame:
    """The posterior of every host in `pages` (host, domain, suffix, blocked: 1, 0 or
    null without a label): host, share, the mean share of blocked pages, and bound."""
    counts = (pages.groupBy(*_LEVELS).agg(F.count("blocked").alias("pages"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked")))
    total, blocked = counts.agg(F.coalesce(F.sum("pages"), F.lit(0)), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    known = counts.withColumn("share", F.lit((blocked + 1) / (total + 2)))
    for k in range(len(_LEVELS)):
        groups = counts.groupBy(*_LEVELS[: k + 1]).agg(F.sum("pages").alias("n"), F.sum("blocked").alias("k"))
        strength = _strength(groups.where("n > 0").select(F.col("n").alias("pages"), F.col("k").alias("blocked")))
        known = (known.join(groups, list(_LEVELS[: k + 1]))
                 .withColumn("share", (F.col("k") + strength * F.col("share")) / (F.col("n") + strength))
                 .withColumn("weight", F.col("n") + strength).drop("n", "k"))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return known.select("host", "share", (F.col("share") - BOUND_WIDTH * spread).alias("bound"))


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = RULES, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """page_id, host, path, rule, verdict and reputation for each row of `pages` (page_id, url)."""
    ruled = _with_levels(with_address(pages.select("page_id", "url")), long_suffixes).withColumn("found", matching_rule(rules))
    labelled = ruled.withColumn("blocked", F.when(F.col("found.verdict") == "block", 1).when(F.col("found.verdict") == "allow", 0))
    return (ruled.join(host_reputation(labelled), "host", "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.when(F.col("bound") > BLOCK_ABOVE, "block").otherwise("allow")).alias("verdict"),
                    F.col("share").alias("reputation")))


def run_judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page of `pages`."""
    return judge_pages(read_table(spark, data_dir, "pages", "page_id", "url"))
