"""URL filters: rules for hosts and paths, and a learnt reputation where no rule fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm.common import materialise, table

#: (verdict, host, path): each fits its host and all subdomains, for paths that start with its path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.au", "org.uk")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``; both are empty for null urls and those without ``://``."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", at) for at in (1, 2))
    return pages.withColumns({"host": F.translate(host, _UPPER, _LOWER), "path": path})


def matching_rule(rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule for ``host`` and ``path``, as text, and its verdict; else null."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decides, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        text, verdict = F.when(fits, host + path).otherwise(text), F.when(fits, decides).otherwise(verdict)
    return text, verdict


def _concentration(groups: DataFrame, prior: Column) -> float:
    """How strongly a beta prior holds its groups together, by the method of moments.

    For a group of n outcomes, the squared deviation from the prior mean, in units of a
    single outcome's variance, is 1 + (n - 1) * rho on average, times 1 / n. Solving for
    rho gives the concentration 1 / rho - 1. Groups of one outcome say nothing about it.
    """
    deviation = F.col("n") * F.pow(F.col("bad") / F.col("n") - prior, 2) / (prior * (1 - prior))
    spread, repeats = groups.where("n > 1").agg(F.sum(deviation - 1), F.sum(F.col("n") - 1)).first()
    rho = min(max(spread / repeats, 1e-3), 0.9) if repeats else 0.5
    return 1 / rho - 1


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """The posterior share of bad pages of every host.

    ``outcomes`` has ``host`` and ``bad`` (1 or 0, null for pages without an outcome).
    Returns ``host, n, share, deviation``: labelled pages, posterior mean and standard
    deviation. A host's outcomes are shrunk towards its registered domain's posterior
    mean, the domain's towards its suffix's, and the suffix's towards that of all pages;
    each level's beta prior is as strong as its groups are alike. A host without labelled
    pages has its domain's reputation.
    """
    labels = F.split(F.regexp_replace("host", r":\d*$", ""), r"\.")
    last_two = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")
    wide = last_two.isin(*TWO_LABEL_SUFFIXES)
    kept = F.when(wide, 3).otherwise(2)
    domain = F.array_join(F.slice(labels, F.greatest(F.size(labels) - kept + 1, F.lit(1)), 3), ".")
    suffix = F.when(wide, last_two).otherwise(F.element_at(labels, -1))
    counted = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = materialise(counted.withColumns({"domain": domain, "suffix": suffix}), "hosts")

    bad, n = hosts.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    groups = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).withColumn("prior", F.lit((bad + 0.5) / (n + 1)))
    suffixes = _shrunk(groups).select("suffix", F.col("share").alias("prior"))
    groups = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).join(suffixes, "suffix")
    domains = _shrunk(groups).select("domain", F.col("share").alias("prior"))
    return _shrunk(hosts.join(domains, "domain")).select("host", "n", "share", "deviation")


def _shrunk(groups: DataFrame) -> DataFrame:
    """Add the posterior mean ``share`` and its ``deviation`` to groups with ``n, bad, prior``."""
    groups = materialise(groups, "reputations")
    strength = _concentration(groups, F.col("prior"))
    share = (strength * F.col("prior") + F.col("bad")) / (strength + F.col("n"))
    return groups.withColumn("share", share).withColumn("deviation", F.sqrt(share * (1 - share) / (strength + F.col("n") + 1)))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, most_bad: float = 0.5, deviations: float = 1.0) -> DataFrame:
    """Allow or block every page by its url.

    Takes ``page_id`` and ``url`` and returns ``page_id, host, path, rule, verdict`` and
    ``bad_share``. The longest rule that fits decides. The pages that rules decide are also
    the labelled outcomes from which hosts get their reputation (see
    :func:`host_reputation`), and that decides the others: a page is blocked if its host's
    share of bad pages exceeds ``most_bad`` even ``deviations`` standard deviations lower.

    Null and malformed urls have an empty host, which has a reputation like any other;
    repeated rows are judged each.
    """
    parts = with_url_parts(pages.select(F.col("page_id").cast("long"), "url")).drop("url")
    rule, verdict = matching_rule(rules)
    ruled = materialise(parts.withColumns({"rule": rule, "ruled": verdict}), "ruled-urls")
    outcome = F.when(F.col("ruled") == "block", 1).when(F.col("ruled") == "allow", 0)
    hosts = host_reputation(ruled.select("host", outcome.alias("bad")))
    learnt = F.when(F.col("share") - deviations * F.col("deviation") > most_bad, "block").otherwise("allow")
    return ruled.join(hosts, "host").select("page_id", "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"), F.col("share").alias("bad_share"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL verdicts for every row of ``pages``."""
    return judge_urls(table(spark, tables_dir, "pages"))
