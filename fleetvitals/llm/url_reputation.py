"""URL filter: hand-written rules first, then the reputation of the URL's host.

A host's reputation is the share of its labelled pages that were bad, shrunk by empirical
Bayes: the host's beta-binomial prior comes from its registered domain, the domain's from its
public suffix and the suffix's from all pages. How strongly each level shrinks is estimated from
how much its groups differ beyond chance. A page is blocked when even the lower posterior bound
of its host's bad share is above the limit, so little evidence never blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.text import checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Country suffixes under which names are registered one level further down.
SUFFIX = r"(?:^|\.)((?:co|com|net|org|gov|edu|ac)\.[a-z]{2}|[^.]*)$"
BAD_SHARE_LIMIT = 0.5
DEVIATIONS = 1.64


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, part), F.lit("")) for part in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def _shrunk(groups: DataFrame, parent: str, level: str) -> DataFrame:
    """``groups`` with ``level``_mean: their bad share, drawn towards the column ``parent``.

    The intraclass correlation of the beta-binomial (method of moments) sets the prior's weight.
    """
    variance = F.col(parent) * (1 - F.col(parent))
    excess = F.sum(F.col("n") * F.pow(F.try_divide("bad", "n") - F.col(parent), 2) - variance)
    correlation = groups.where("n > 0").agg(
        F.greatest(F.lit(0.01), F.least(F.lit(0.5), F.coalesce(F.try_divide(excess, F.sum(variance * (F.col("n") - 1))), F.lit(0.5)))).alias("r")
    ).scalar()
    groups = groups.withColumn("weight", 1 / correlation - 1)
    return groups.withColumn(f"{level}_mean", (F.col("bad") + F.col("weight") * F.col(parent)) / (F.col("n") + F.col("weight")))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, n, bad, bad_share, bad_share_bound) from outcomes (host, bad), where ``bad`` is true,
    false or, for a page without a label, null. Every host gets a row; one without labelled
    pages takes its domain's share, and an unknown domain that of its suffix.
    """
    plain = F.regexp_replace(F.regexp_replace("host", r"^.*@", ""), r":\d*$", "")
    hosts = checkpointed(outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad")))
    hosts = hosts.withColumn("suffix", F.regexp_extract(plain, SUFFIX, 1)).withColumn(
        "domain", F.regexp_extract(plain, r"([^.]*\.?)" + SUFFIX, 0)
    )
    totals = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("suffix", "domain").agg(*totals)
    suffixes = domains.groupBy("suffix").agg(*totals)
    overall = suffixes.agg((F.sum("bad") + 0.5) / (F.sum("n") + 1)).scalar()

    suffixes = _shrunk(suffixes.withColumn("mean", overall), "mean", "suffix").select("suffix", "suffix_mean")
    domains = _shrunk(domains.join(suffixes, "suffix"), "suffix_mean", "domain").select("domain", "domain_mean")
    hosts = _shrunk(hosts.join(domains, "domain"), "domain_mean", "host")
    share, seen = F.col("host_mean"), F.col("n") + F.col("weight")
    bound = F.greatest(F.lit(0.0), share - DEVIATIONS * F.sqrt(share * (1 - share) / (seen + 1)))
    return hosts.select("host", "n", "bad", share.alias("bad_share"), bound.alias("bad_share_bound"))


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], outcomes: DataFrame, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row per page: ``id_col``, host, path, rule, verdict (``allow`` or ``block``) and the
    host's bad_share, bad_share_bound and n_labelled.

    The longest fitting rule decides. Other pages are judged by the reputation that their host earned in
    ``outcomes`` (url, bad). A missing URL, or one without ``://``, has an empty host and path and is judged
    as the host ``""``; without any outcomes all such pages are allowed.
    """
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    longest_first = sorted(rules, key=lambda rule: len(rule.text), reverse=True)

    def decided(field: str) -> Column:
        hits = [F.when(rule.fits(F.col("host"), F.col("path")), getattr(rule, field)) for rule in longest_first]
        return F.coalesce(*hits, F.lit(None).cast("string"))

    unlabelled = urls.select("host", F.lit(None).cast("boolean").alias("bad"))
    hosts = host_reputation(outcomes.select(url_parts(F.col("url"))[0].alias("host"), "bad").union(unlabelled))
    judged = F.when(F.col("bad_share_bound") > BAD_SHARE_LIMIT, "block").otherwise("allow")
    return urls.join(hosts, "host").select(
        F.col("id").alias(id_col), "host", "path", decided("text").alias("rule"),
        F.coalesce(decided("verdict"), judged).alias("verdict"), "bad_share", "bad_share_bound", F.col("n").alias("n_labelled"),
    )
