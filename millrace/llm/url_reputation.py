"""Judge URLs by explicit rules and by the reputation of their hosts.

A host's share of bad pages is estimated by empirical Bayes. Labelled page
outcomes are counted per host, registered domain and suffix. Each level's rate
is shrunk towards the level above by a beta-binomial prior, whose strength is
estimated from how much the level's units really differ. A host is blocked
when the lower bound of its posterior bad rate lies above a limit, so hosts
with few labelled pages are never blocked on thin evidence. A host without
labelled pages is judged by its registered domain, or else by its suffix, with a
bound that also covers how much hosts of one domain and domains of one suffix differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import stored


class Rule(NamedTuple):
    """Verdict for a host with all its subdomains, below a path prefix."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in
    ASCII lower case; empty for NULL and for URLs without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise(F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as written (host and path), and its verdict.

    Both are NULL where none fits. The rules become one CASE expression, which
    suits lists of up to a few hundred.
    """
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, F.lit(rule.host + rule.path)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def domain_parts(host: Column, public_suffixes: Sequence[str] = ()) -> tuple[Column, Column]:
    """Suffix and registered domain of a host, without user, port and final dot.

    The suffix is the longest of ``public_suffixes`` that fits, else the last
    part, and the domain has one part more. ``public_suffixes`` lists suffixes
    of several parts, such as ``co.uk``; a few hundred suit the expression. An
    IPv4 address is its own suffix and domain.
    """
    name = F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")
    address = name.rlike(r"^[0-9]+(\.[0-9]+){3}$")
    suffix, domain = F.substring_index(name, ".", -1), F.substring_index(name, ".", -2)
    for parts in sorted({s.count(".") + 1 for s in public_suffixes}):
        longer = F.substring_index(name, ".", -parts)
        fits = longer.isin([s for s in public_suffixes if s.count(".") + 1 == parts])
        suffix = F.when(fits, longer).otherwise(suffix)
        domain = F.when(fits, F.substring_index(name, ".", -parts - 1)).otherwise(domain)
    return F.when(address, name).otherwise(suffix), F.when(address, name).otherwise(domain)


def reputation(
    outcomes: DataFrame, public_suffixes: Sequence[str] = (), z: float = 1.645
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Posterior bad rates from labelled pages (``host``, ``bad`` 0/1).

    Returns one table each for hosts, registered domains and suffixes: ``host``,
    ``domain`` or ``suffix``, ``bad_rate`` (posterior mean) and ``bad_rate_low``
    (a lower bound, ``z`` deviations below). The bound of a domain or suffix is
    that of a host not seen yet: its rate varies with the average's own posterior
    and with the priors of the levels below. Rows without host or outcome are
    left out; no rows give empty tables.
    """
    suffix, domain = domain_parts(F.col("host"), public_suffixes)
    hosts = stored(
        outcomes.where("host is not null and bad is not null")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("bad").alias("bad"))
        .withColumn("suffix", suffix)
        .withColumn("domain", domain),
        "host-outcomes",
    )
    total = hosts.agg(F.sum("bad") / F.sum("pages")).first()[0]
    if total is None:
        total = 0.5
    suffixes, among_suffixes = _shrunk(
        hosts.groupBy("suffix").agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        .withColumn("prior", F.lit(float(total))))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    domains, among_domains = _shrunk(domains.join(suffixes.select("suffix", F.col("rate").alias("prior")), "suffix"))
    judged, among_hosts = _shrunk(hosts.join(domains.select("domain", F.col("rate").alias("prior")), "domain"))

    def rates(units: DataFrame, name: str, strength: float, *below: float) -> DataFrame:
        """``below`` holds the priors' strengths of the levels between these units and a host."""
        shares = 1 / (F.col("pages") + strength + 1) + sum(1 / (s + 1) for s in below)
        deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) * shares)
        low = F.greatest(F.lit(0.0), F.col("rate") - z * deviation)
        return units.select(name, F.col("rate").alias("bad_rate"), low.alias("bad_rate_low"))

    return (
        rates(judged, "host", among_hosts),
        rates(domains, "domain", among_domains, among_hosts),
        rates(suffixes, "suffix", among_suffixes, among_domains, among_hosts),
    )


def _shrunk(units: DataFrame) -> tuple[DataFrame, float]:
    """Add the shrunk ``rate``; also return the prior's strength in pseudo-pages.

    The strength comes from the units' overdispersion against their priors, by
    the method of moments: one row of sums. It stays within 1 to 10,000 pages.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    sums = units.agg(
        F.sum(F.pow(F.col("bad") - F.col("pages") * F.col("prior"), 2) / F.col("pages")).alias("seen"),
        F.sum(spread).alias("noise"),
        F.sum(spread * (F.col("pages") - 1)).alias("room"),
    ).first()
    alike = (sums.seen - sums.noise) / sums.room if sums.room else 0.0
    strength = min(10_000.0, max(1.0, 1 / alike - 1)) if alike > 0 else 10_000.0
    rate = (F.col("bad") + strength * F.col("prior")) / (F.col("pages") + strength)
    return units.withColumn("rate", rate), strength


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule], limit: float = 0.5, public_suffixes: Sequence[str] = ()
) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``outcomes`` holds ``page_id`` and ``bad`` (0/1) for labelled pages. An
    explicit rule decides where one fits. Elsewhere a page is blocked when
    ``bad_rate_low`` exceeds ``limit``: that of its host, or of the domain or
    else the suffix where the host has no labelled pages. URLs without a host,
    or with an unknown suffix, are allowed. ``public_suffixes`` are those of
    several parts (see ``domain_parts``). Repeated pages are judged each time.
    Columns besides ``page_id`` and ``url`` are not read.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labelled = parsed.join(outcomes.select("page_id", "bad"), "page_id").where("host != ''")
    suffix, domain = domain_parts(F.col("host"), public_suffixes)
    rated = parsed.withColumn("suffix", suffix).withColumn("domain", domain)
    levels = ("host", "domain", "suffix")
    for level, rates in zip(levels, reputation(labelled.select("host", "bad"), public_suffixes)):
        own = F.struct("bad_rate", "bad_rate_low").alias(f"{level}_rates")
        rated = rated.join(rates.select(level, own), level, "left")
    rates = F.coalesce(*(F.col(f"{level}_rates") for level in levels))
    judged = rated.withColumn("bad_rate", rates["bad_rate"]).withColumn("bad_rate_low", rates["bad_rate_low"])
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_rate = F.when(F.col("bad_rate_low") > limit, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_rate).alias("verdict"),
        "bad_rate", "bad_rate_low",
    )
