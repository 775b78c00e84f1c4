"""URL filtering by rules and by the reputation of hosts.

A host's share of bad pages is estimated from labelled pages.  Few hosts have
many labels, so each estimate is shrunk towards its registered domain's, that
towards its suffix's, and that towards the overall share.  How strongly is
learned from the labels: the more the members of a level differ beyond chance
(beta-binomial spread), the less they are shrunk.  A host is blocked when the
lower bound of its posterior exceeds the allowed share.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plugwatch.llm.store import BROADCAST_ROWS, stored, table

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
# Suffixes of two labels under which names are registered: a usual second level below a country's code.
TWO_LABEL_SUFFIX = r"^(ac|co|com|edu|go|gob|gov|mil|ne|net|nom|or|org|sch)\.[a-z]{2}\z"
# Block a host when at least half of its pages are bad with a probability of
# 95 % (1.645 standard deviations of the posterior).
BAD_SHARE = 0.5
DEVIATIONS = 1.645


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL: both empty without ``://``; only A-Z are lower-cased."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def _spread(groups: DataFrame, parent: str) -> float:
    """Pseudo-observations with which a level's members are shrunk to their parent's share."""
    share = F.col("all_bad") / F.col("all_n")
    by_parent = groups.groupBy(parent).agg(F.sum("bad").alias("all_bad"), F.sum("n").alias("all_n"))
    row = groups.join(by_parent, parent).agg(
        F.sum((F.col("bad") - F.col("n") * share) ** 2 / F.col("n")).alias("found"),
        F.sum(share * (1 - share) * (1 - F.col("n") / F.col("all_n"))).alias("chance"),
        F.sum(share * (1 - share) * F.col("n") * (1 - F.col("n") / F.col("all_n"))).alias("full")).first()
    if not row.full or row.full <= row.chance:
        return 100.0
    correlation = min(max((row.found - row.chance) / (row.full - row.chance), 0.001), 0.9)
    return 1 / correlation - 1


def host_reputation(hosts: DataFrame, outcomes: DataFrame, two_label_suffix: str = TWO_LABEL_SUFFIX) -> DataFrame:
    """Posterior share of bad pages for each host: (host, labelled, bad_share, bad_share_low).

    ``hosts`` has distinct ``host`` values, ``outcomes`` one row per labelled
    page with ``host`` and ``bad`` (boolean; null is ignored).  Hosts without
    labels take their domain's share.  ``two_label_suffix`` is a pattern of the
    suffixes that have two labels; all others have one.
    """
    suffix = F.when(F.substring_index("host", ".", -2).rlike(two_label_suffix),
                    F.substring_index("host", ".", -2)).otherwise(F.substring_index("host", ".", -1))
    domain = F.when(F.substring_index("host", ".", -2) == suffix, F.substring_index("host", ".", -3)
                    ).otherwise(F.substring_index("host", ".", -2))
    counted = outcomes.where("bad is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
    levels = stored(
        hosts.join(counted, "host", "left").na.fill(0, ["n", "bad"])
        .select("*", suffix.alias("suffix"), domain.alias("domain"), F.lit("").alias("world")), "host-outcomes")
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = levels.groupBy("world", "suffix", "domain").agg(*sums)
    suffixes = levels.groupBy("world", "suffix").agg(*sums)
    total = levels.agg(*sums).first()
    overall = (total.bad or 0) / total.n if total.n else 0.0

    def shrunk(prior: Column, strength: float) -> Column:
        return (F.col("bad") + strength * prior) / (F.col("n") + strength)

    labelled = F.col("n") > 0
    by_suffix = suffixes.select("suffix", shrunk(
        F.lit(overall), _spread(suffixes.where(labelled), "world")).alias("suffix_share"))
    by_domain = domains.join(by_suffix, "suffix").select("domain", shrunk(
        F.col("suffix_share"), _spread(domains.where(labelled), "suffix")).alias("domain_share"))
    strength = _spread(levels.where(labelled), "domain")
    mean = shrunk(F.col("domain_share"), strength)
    deviation = F.sqrt(mean * (1 - mean) / (F.col("n") + strength + 1))
    return levels.join(by_domain, "domain").select(
        "host", F.col("n").alias("labelled"), mean.alias("bad_share"),
        F.greatest(F.lit(0.0), mean - DEVIATIONS * deviation).alias("bad_share_low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]] = RULES,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``allow`` or ``block`` for every page: the longest fitting rule decides, else the host's reputation.

    A rule is ``host/path``; it fits the host and its subdomains when the
    URL's path starts with the rule's.  Returns ``id_col``, ``host``, ``path``,
    ``rule`` (null if none fits), ``verdict``, ``labelled``, ``bad_share`` and
    ``bad_share_low``.  A URL that is null or has no ``://`` has an empty host
    and path and is judged like any other host.
    """
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    hosts = stored(host_reputation(urls.select("host").distinct(), outcomes), "host-reputation")
    if hosts.count() <= BROADCAST_ROWS:
        hosts = F.broadcast(hosts)
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):  # longer rules come to stand first
        rule_host, slash, rule_path = text.partition("/")
        fits = (F.concat(F.lit("."), "host").endswith("." + rule_host)
                & F.col("path").startswith(slash + rule_path))
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    reputed = F.when(F.col("bad_share_low") > BAD_SHARE, F.lit("block")).otherwise(F.lit("allow"))
    return urls.join(hosts, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", rule.alias("rule"),
        F.coalesce(verdict, reputed).alias("verdict"), "labelled", "bad_share", "bad_share_low")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL.

    A page's path names the document it was made from; the page is bad when
    that document is labelled toxic or of low quality.
    """
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    labels = table(spark, tables_dir, "labels")
    host, path = url_parts(F.col("url"))
    bad = (F.coalesce(F.col("toxic") == 1, F.lit(False)) | F.coalesce(F.col("quality") == 0, F.lit(False)))
    document = F.regexp_extract(path, r"^/[^/]+/(\d{1,18})", 1)
    outcomes = pages.select(host.alias("host"), document.try_cast("bigint").alias("doc_id"))
    return judge_urls(pages, outcomes.join(labels, "doc_id").select("host", bad.alias("bad")))
