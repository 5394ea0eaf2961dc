"""URL filtering by explicit rules and by the reputation of hosts.

Rules decide first. A page without a rule is judged by its host's reputation: the share
of bad pages among those with a known outcome, shrunk towards the share of its registered
domain, that one towards its suffix, and that one towards all pages. Each level is a
beta-binomial whose prior strength is estimated from how far the shares below it differ.
A host is blocked only if even the lower bound of its posterior says that most of its
pages are bad, so a few bad pages on an unknown host do not block it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.llm.decontamination import LOWER, UPPER
from crankset.llm.storage import read, stored

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
BLOCK_SHARE = 0.5
# Standard deviations between the posterior mean and its lower bound.
BOUND_DEVIATIONS = 1.645
# Suffixes of two labels under which domains are registered; all others have one label.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after ``://`` with A-Z lower-cased, and the path; both empty without ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def registered_domain(host: Column) -> tuple[Column, Column]:
    """The registered domain of a host and its suffix; a bare suffix is its own domain."""
    labels = F.when(F.substring_index(host, ".", -2).isin(*TWO_LABEL_SUFFIXES), 2).otherwise(1)
    suffix = F.when(labels == 2, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))
    return F.when(labels == 2, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2)), suffix


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; null if none fits.

    A rule is a host and a path, such as ``example.net/en/``. It fits its host and all
    subdomains if the path starts with the rule's. The rules are a short hand-kept list:
    each becomes one condition of the query.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _strength(groups: DataFrame, parent: list[str]) -> float:
    """Prior strength for the shares of ``groups`` (``n``, ``bad``) around their parent's.

    One over the correlation of outcomes within a group, less one, from the variances
    between and within groups; between 1 and 1000.
    """
    rows = groups.where("n > 0")
    parents = rows.groupBy(*parent).agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"), F.count(F.lit(1)).alias("groups"), F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("squares"))
    between = F.col("squares") - F.col("all_bad") * F.col("all_bad") / F.col("all_n")
    row = parents.agg(F.sum("all_n"), F.sum("groups"), F.count(F.lit(1)), F.sum(between), F.sum(F.col("all_bad") - F.col("squares"))).first()
    n, n_groups, n_parents, between_sum, within_sum = (float(x or 0) for x in row)
    if n_groups <= n_parents or n <= n_groups:
        return 1.0
    between_mean, within_mean = between_sum / (n_groups - n_parents), within_sum / (n - n_groups)
    excess, size = between_mean - within_mean, n / n_groups
    total = between_mean + (size - 1) * within_mean
    return min(1000.0, max(1.0, total / excess - 1)) if excess > 0 else 1000.0


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """One row per host: ``n`` and ``bad`` known outcomes, ``bad_share`` and its ``lower_bound``.

    ``outcomes`` has ``host`` and ``bad`` (1, 0, or null where the outcome is unknown);
    hosts without known outcomes get what their domain and suffix suggest. Pages are
    counted per host before anything is joined. With no known outcome at all, every
    share is 0.
    """
    domain, suffix = registered_domain(F.col("host"))
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = stored(hosts.withColumns({"domain": domain, "suffix": suffix}), "hosts")
    totals = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = stored(hosts.groupBy("domain", "suffix").agg(*totals), "hosts")
    suffixes = stored(domains.groupBy("suffix").agg(*totals), "hosts")
    n, bad = suffixes.agg(F.sum("n"), F.sum("bad")).first()
    share: Column = F.lit(float(bad or 0) / max(1, n or 0))

    def shrunk(strength: float, towards: Column) -> Column:
        return (F.col("bad") + strength * towards) / (F.col("n") + strength)

    by_suffix = suffixes.select("suffix", shrunk(_strength(suffixes.withColumn("all", F.lit(1)), ["all"]), share).alias("prior"))
    by_domain = domains.join(by_suffix, "suffix").select("domain", shrunk(_strength(domains, ["suffix"]), F.col("prior")).alias("prior"))
    strength = _strength(hosts, ["domain"])
    alpha, total = F.col("bad") + strength * F.col("prior"), F.col("n") + F.lit(strength)
    mean = alpha / total
    deviation = F.sqrt(mean * (1 - mean) / (total + 1))
    judged = hosts.join(by_domain, "domain")
    return judged.select("host", "n", "bad", mean.alias("bad_share"), F.greatest(F.lit(0.0), mean - BOUND_DEVIATIONS * deviation).alias("lower_bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the ``rule`` that fits, ``verdict`` and the host's figures.

    ``outcomes`` has a page's id and ``bad`` (0 or 1) for pages with a known outcome, at
    most one row per id. A null url or one without ``://`` has an empty host, which is
    judged like any other. Repeated pages are judged alike. An empty table gives an
    empty result.
    """
    host, path = host_and_path(F.col(url_col))
    urls = stored(pages.select(F.col(id_col), host.alias("host"), path.alias("path")), "urls")
    known = urls.select(id_col, "host").join(outcomes.select(id_col, "bad"), id_col, "left")
    reputation = stored(host_reputation(known), "reputation")
    judged = urls.join(reputation, "host").withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    by_method = F.when(F.col("lower_bound") > BLOCK_SHARE, "block").otherwise("allow")
    return judged.select(id_col, "host", "path", "found.rule", F.coalesce("found.verdict", by_method).alias("verdict"), "n", "bad_share", "lower_bound")


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``page_id`` and ``bad`` for pages whose article is a document with a quality label.

    Articles and documents are compared by a hash of their text without white space. If
    equal documents have different labels, the page is bad when most of them are.
    """

    def packed(text: Column) -> Column:
        return F.xxhash64(F.regexp_replace(text, r"\s+", ""))

    body = F.regexp_replace(F.substring_index(F.substring_index("html", "</article>", 1), "</h1>", -1), "<[^>]*>", "")
    for reference, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&#39;", "'"), ("&amp;", "&")):
        body = F.replace(body, F.lit(reference), F.lit(char))
    labelled = docs.select("doc_id", packed(F.col("text")).alias("content")).join(labels.select("doc_id", "quality"), "doc_id")
    labelled = stored(labelled.groupBy("content").agg((F.avg("quality") < 0.5).cast("int").alias("bad")), "outcomes")
    articles = pages.select("page_id", packed(body).alias("content"))
    return articles.join(labelled, "content").groupBy("page_id").agg(F.max("bad").alias("bad"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict for every url of ``pages``."""
    pages = read(spark, data_dir, "pages")
    return judge_urls(pages, page_outcomes(pages, read(spark, data_dir, "documents"), read(spark, data_dir, "labels")))
