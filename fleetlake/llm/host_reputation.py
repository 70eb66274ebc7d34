"""Judge web pages by their host's record: hand-kept rules first, then an
empirical-Bayes estimate of the share of good pages.

Labelled outcomes are counted per host. Hosts with few labels borrow from their
registered domain, domains from their public suffix, and suffixes from the
whole web, each through a beta-binomial prior whose strength is estimated from
the data. A host passes when the lower bound of its posterior is high enough.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common suffixes of more than one label under which anyone can register, for
# callers without the public suffix list.
SHARED_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx",
                   "com.tr", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk")


# Each host's score meets its pages in this many parts, as one host may hold a
# large share of all pages.
HOST_PARTS = 16


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty for a null url or one without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end; empty as for ``url_host``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://(.*)$", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule], part: str) -> Column:
    """``part`` (``text`` or ``verdict``) of the longest rule that fits, the
    longer host first among equals; null where none fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, part))).otherwise(found)
    return found


def with_levels(hosts: DataFrame, suffix_rules: DataFrame | None = None) -> DataFrame:
    """``hosts`` with each host's registered ``domain`` and public ``suffix``.

    ``suffix_rules`` holds the public suffix list in its first column, a rule to a
    row: ``co.uk``, ``*.ck`` for all names one level below, ``!www.ck`` for
    exceptions. The longest rule counts; without one the last label is the
    suffix. User and port are ignored. An IP address is its own domain, and all
    of them share the empty suffix.
    """
    if suffix_rules is None:
        suffix_rules = hosts.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, SHARED_SUFFIXES))))
    rules = suffix_rules.toDF("rule", *suffix_rules.columns[1:]).select(F.lower(F.trim("rule")).alias("rule")).distinct()
    name = F.regexp_replace(F.regexp_replace("host", "^.*@", ""), ":[0-9]*$", "")
    labels = F.split("_name", "[.]")

    def ending(n: Column) -> Column:
        """The name's last ``n`` labels."""
        return F.call_function("substring_index", F.col("_name"), F.lit("."), -n)

    named = hosts.withColumn("_name", name)
    endings = named.select("host", F.explode(F.sequence(F.lit(1), F.size(labels))).alias("n"), "_name").select("host", F.explode(F.array(
        F.struct(ending(F.col("n")).alias("rule"), F.lit(False).alias("exception"), F.col("n").alias("n")),
        F.struct(F.concat(F.lit("*."), ending(F.col("n") - 1)).alias("rule"), F.lit(False).alias("exception"), F.col("n").alias("n")),
        F.struct(F.concat(F.lit("!"), ending(F.col("n"))).alias("rule"), F.lit(True).alias("exception"), (F.col("n") - 1).alias("n")),
    )).alias("ending")).select("host", "ending.*")
    found = endings.join(rules, "rule").groupBy("host").agg(F.max(F.struct("exception", "n"))["n"].alias("_n"))
    address = F.col("_name").rlike(r"^([0-9]+([.][0-9]+){3}|\[.*\])$")
    size = F.coalesce("_n", F.lit(1))
    return named.join(found, "host", "left").withColumns({
        "domain": F.when(address, F.col("_name")).otherwise(ending(size + 1)),
        "suffix": F.when(address, "").otherwise(ending(size))}).drop("_name", "_n")


def _level(stats: DataFrame, keys: list[str]) -> DataFrame:
    return stats.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))


def prior_strength(groups: DataFrame) -> tuple[float, float]:
    """Overall good share, and how many labels a group's prior is worth: the
    beta-binomial moment estimate from how much groups (n, good) differ.

    The share is pulled to one half by one label of either kind, so it is
    defined without labels; the strength lies between 1 and 1000.
    """
    row = groups.where("n > 0").agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum("good").alias("good"),
        F.sum(F.col("n").cast("double") ** 2).alias("squares"),
        F.sum(F.col("good").cast("double") ** 2 / F.col("n")).alias("spread")).first()
    n, good = row["n"] or 0, row["good"] or 0
    share = (good + 1) / (n + 2)
    if row["groups"] < 2 or good in (0, n):
        return share, 10.0
    raw = good / n
    within = raw * (1 - raw)
    excess = row["spread"] - n * raw**2 - (row["groups"] - 1) * within
    room = (n - row["squares"] / n - (row["groups"] - 1)) * within
    correlation = excess / room if room > 0 else 0.0
    return share, min(1000.0, max(1.0, 1 / correlation - 1)) if correlation > 0 else 1000.0


def host_scores(outcomes: DataFrame, hosts: DataFrame, suffix_rules: DataFrame | None = None,
                deviations: float = 1.645) -> DataFrame:
    """(host, labels, good_share, lower_bound) for each distinct host.

    ``outcomes``: (host, good), one row per labelled page, ``good`` 0 or 1;
    rows with a null in either count nowhere. ``hosts``: (host), repeats allowed.
    Labelled hosts that aren't among them still tell about their domain.
    ``suffix_rules`` is as for ``with_levels``.
    ``lower_bound`` lies ``deviations`` standard deviations below the mean.
    """
    labelled = outcomes.where("host IS NOT NULL AND good IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n"), F.sum("good").alias("good"))
    asked = hosts.select("host").where("host IS NOT NULL").distinct().withColumn("asked", F.lit(True))
    known = with_levels(asked.join(labelled, "host", "full").na.fill(0, ["n", "good"]), suffix_rules)
    domains, suffixes = _level(known, ["domain", "suffix"]), _level(known, ["suffix"])
    overall, suffix_weight = prior_strength(suffixes)
    domain_weight, host_weight = prior_strength(domains)[1], prior_strength(known)[1]

    def shrunk(good: str, n: str, prior: Column, weight: float) -> Column:
        return (F.col(good) + weight * prior) / (F.col(n) + weight)

    suffixes = suffixes.select("suffix", shrunk("good", "n", F.lit(overall), suffix_weight).alias("suffix_share"))
    domains = domains.join(suffixes, "suffix").select(
        "domain", "suffix", shrunk("good", "n", F.col("suffix_share"), domain_weight).alias("domain_share"))
    share = shrunk("good", "n", F.col("domain_share"), host_weight)
    error = F.sqrt(share * (1 - share) / (F.col("n") + host_weight + 1))
    return known.where("asked").join(domains, ["domain", "suffix"]).select(
        "host", F.col("n").alias("labels"), share.alias("good_share"), (share - deviations * error).alias("lower_bound"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], least_good: float = 0.5,
                suffix_rules: DataFrame | None = None) -> DataFrame:
    """Verdict per page: (page_id, host, path, rule, verdict, good_share, lower_bound).

    ``pages``: page_id and url, other columns ignored; every row is judged, so
    repeated rows give repeated rows. ``outcomes``: (url, good), as in
    ``host_scores``. A fitting rule decides; else the page is allowed if its
    host's ``lower_bound`` reaches ``least_good``. Pages with a null or
    malformed url share the empty host.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    scores = host_scores(outcomes.select(url_host(F.col("url")).alias("host"), "good"), judged, suffix_rules)
    host, path = F.col("host"), F.col("path")
    judged = judged.withColumn("part", F.pmod(F.xxhash64("page_id", "path"), F.lit(HOST_PARTS)).cast("int"))
    scores = scores.drop("labels").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    return judged.join(scores, ["host", "part"]).select(
        "page_id", "host", "path", matching_rule(host, path, rules, "text").alias("rule"),
        F.coalesce(matching_rule(host, path, rules, "verdict"),
                   F.when(F.col("lower_bound") >= least_good, "allow").otherwise("block")).alias("verdict"),
        "good_share", "lower_bound")
