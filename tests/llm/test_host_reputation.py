"""Host reputations on made-up outcomes, against a plain version."""

import collections

import pytest

from armorica.llm import host_reputation, queries


def strength(members, group_of):
    """Pages that a group's prior is worth; ``members`` maps a name to its (pages, bad pages)."""
    groups = collections.defaultdict(list)
    for name, (n, bad) in members.items():
        if n:
            groups[group_of(name)].append((n, bad))
    between = alone = together = 0
    for found in groups.values():
        n, bad = sum(f[0] for f in found), sum(f[1] for f in found)
        share = bad / n
        between += sum(k * (b / k - share) ** 2 for k, b in found)
        alone += share * (1 - share) * (len(found) - 1)
        together += share * (1 - share) * (n - sum(k * k for k, _ in found) / n)
    if together - alone < 1e-9:
        return 10
    likeness = (between - alone) / (together - alone)
    return min(max(1 / likeness - 1, 1), 1000) if likeness > 0 else 1000


def plain_rates(outcomes):
    """Hosts here have three labels, domains two and suffixes one."""
    levels = [collections.defaultdict(lambda: [0, 0]) for _ in range(4)]
    for host, bad in outcomes:
        for level, name in zip(levels, ("", host.split(".", 2)[2], host.split(".", 1)[1], host)):
            level[name][0] += bad is not None
            level[name][1] += bad or 0
    (n, bad), = levels[0].values()
    rates, up = {"": (bad + 0.5) / (n + 1)}, (lambda name: "", lambda name: name.split(".", 1)[1], lambda name: name.split(".", 1)[1])
    for members, group_of in zip(levels[1:], up):
        m = strength(members, group_of)
        rates = {name: (b + m * rates[group_of(name)]) / (k + m) for name, (k, b) in members.items()}
    return rates


def test_a_new_host_is_judged_by_its_domain(spark):
    outcomes = []
    for domain, tenths in (("good.net", 1), ("bad.net", 9), ("even.org", 5)):
        outcomes += [(f"h{i}.{domain}", int(j < tenths)) for i in range(20) for j in range(10)]
    outcomes += [("new.good.net", 1), ("new.bad.net", 0), ("idle.bad.net", None)]
    got = {r.site: r for r in host_reputation.reputations(spark.createDataFrame(outcomes, "host string, bad int")).collect()}
    want = plain_rates(outcomes)
    assert {site: r.rate for site, r in got.items()} == pytest.approx(want)
    assert got["new.good.net"].rate < 0.15 and got["new.bad.net"].rate > 0.85 and got["idle.bad.net"].rate > 0.85
    assert got["new.bad.net"].bound > 0.5


def test_hosts_of_a_mixed_domain_keep_their_own_record(spark):
    outcomes = [(f"h{i}.mixed.net", i % 2) for i in range(20) for _ in range(30)] + [("h0.other.org", 0)]
    got = {r.site: r.rate for r in host_reputation.reputations(spark.createDataFrame(outcomes, "host string, bad int")).collect()}
    assert got == pytest.approx(plain_rates(outcomes))
    assert got["h0.mixed.net"] < 0.1 and got["h1.mixed.net"] > 0.9


def test_suffixes_can_be_given(spark):
    host = spark.createDataFrame([("shop.a.com.tr",)], "host string")
    read = lambda *suffixes: host.select(*(c.alias(k) for k, c in host_reputation.levels(host.host, *suffixes).items())).first()
    assert read().domain == "com.tr" and read(["com.tr"]).domain == "a.com.tr" and read(["com.tr"]).suffix == "com.tr"


def test_the_longest_rule_decides(spark, tmp_path):
    urls = {"http://a.org/x": "allow", "http://example.org/es/x": "block", "http://www.example.org/en/12": "block",
            "http://example.org/en/2": "allow", "http://shop.com/fr/x": "allow", "http://shop.com/de/x": "block"}
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    assert {r.url: r.verdict for r in queries.judged_urls(spark, str(tmp_path)).collect()} == urls
