"""URL filter by explicit rules, and by the reputation of hosts where no rule fits.

A host's reputation is the share of its pages that end up blocked.  Few pages say little, so each
share is shrunk by empirical Bayes: a host's towards that of its registered domain, the domain's
towards that of its suffix, and the suffix's towards that of all pages.  Each level is a
beta-binomial model; how strongly it pulls is estimated from how much the members of one group differ
among themselves.  Where hosts are like their domain, a new host is judged by its domain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armorica.session import cut_lineage

# Public suffixes of two labels that are known unless others are given; any other suffix is a host's last label.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "co.jp", "co.nz", "com.br", "co.za",
                 "com.cn", "co.in", "com.mx", "asso.fr", "gouv.fr")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: the rule's host or a subdomain, and a path that begins like the rule's."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        same = (host == name) | host.endswith(f".{name}")
        fits = F.when(same & path.startswith(f"/{start}"), F.lit(rule)).otherwise(fits)
    return fits


def levels(host: Column, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> dict[str, Column]:
    """Host without port and user, its registered domain, and its suffix."""
    name = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r":\d*$", "")
    suffix = F.when(F.substring_index(name, ".", -2).isin(*long_suffixes), 2).otherwise(1)
    return {"site": name, "domain": F.when(suffix == 2, F.substring_index(name, ".", -3)).otherwise(
        F.substring_index(name, ".", -2)), "suffix": F.when(suffix == 2, F.substring_index(name, ".", -2)).otherwise(
        F.substring_index(name, ".", -1))}


def prior_strength(members: DataFrame, group: str) -> float:
    """Pages that the prior of a ``group`` is worth for its ``members``, with ``bad`` of ``n`` pages each.

    By the method of moments over the differences between a member's share and that of its own group.
    """
    n, bad = F.col("n"), F.col("bad")
    groups = members.filter("n > 0").groupBy(group).agg(
        F.sum(n).alias("n"), F.sum(bad).alias("bad"), F.sum(n * n).alias("squares"), F.count("*").alias("k"), F.sum(bad * bad / n).alias("parts"))
    share = F.col("bad") / F.col("n")
    noise = share * (1 - share)
    between, alone, together = groups.agg(
        F.sum(F.col("parts") - F.col("bad") * share), F.sum(noise * (F.col("k") - 1)), F.sum(noise * (F.col("n") - F.col("squares") / F.col("n")))).first()
    if not together or together - alone < 1e-9:
        return 10.0  # no group has two members that could differ
    likeness = (between - alone) / (together - alone)
    return float(min(max(1 / likeness - 1, 1.0), 1000.0)) if likeness > 0 else 1000.0


def reputations(outcomes: DataFrame, z: float = 1.645, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """``site, rate, bound`` for each host of ``outcomes(host, bad)``; ``bad`` is 1, 0, or null if unknown.

    ``rate`` is the posterior mean of its share of bad pages, and ``bound`` the value that the share
    exceeds with a chance of about 95 percent (``z`` standard deviations below the mean).
    """
    sites = outcomes.select(*(c.alias(k) for k, c in levels(F.col("host"), long_suffixes).items()), "bad").groupBy(
        "suffix", "domain", "site").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    sites = cut_lineage(sites, "sites")
    domains = sites.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    n, bad = suffixes.agg(F.sum("n"), F.sum("bad")).first()
    mean = F.lit((bad + 0.5) / (n + 1) if n else 0.5)

    def shrunk(members: DataFrame, group: str) -> tuple[Column, Column]:
        strength = prior_strength(members, group)
        return (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength), F.col("n") + strength + 1

    suffixes = suffixes.withColumns({"prior": mean, "world": F.lit("")})
    suffixes = suffixes.select("suffix", shrunk(suffixes, "world")[0].alias("prior"))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk(domains, "suffix")[0].alias("prior"))
    rate, weight = shrunk(sites, "domain")
    return sites.join(domains, "domain").select("site", rate.alias("rate"), weight.alias("weight")).select(
        "site", "rate", (F.col("rate") - z * F.sqrt(F.col("rate") * (1 - F.col("rate")) / F.col("weight"))).alias("bound"))


def judge_urls(pages: DataFrame, rules: dict[str, str], limit: float = 0.5,
               long_suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """``page_id, url, host, path, rule, verdict, rate, bound`` for each row of ``pages(page_id, url)``.

    ``rules`` give ``allow`` or ``block`` for a host and path.  The pages that they decide are the
    labelled outcomes; elsewhere a page is blocked if its host's ``bound`` exceeds ``limit``.  A url
    that is null or has no ``://`` has an empty host and path, and is judged like any other host.
    ``long_suffixes`` are the public suffixes of two labels.
    """
    read = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    read = read.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(ruled)
    read = read.withColumn("ruled", ruled).withColumn("site", levels(F.col("host"))["site"])
    known = reputations(read.select("host", F.when(F.col("ruled").isNotNull(), (F.col("ruled") == "block").cast("int")).alias("bad")),
                        long_suffixes=long_suffixes)
    learned = F.when(F.col("bound") > limit, "block").otherwise("allow")
    return read.join(known, "site", "left").select(
        "page_id", "url", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "rate", "bound")
