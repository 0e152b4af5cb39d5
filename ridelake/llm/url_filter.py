"""URL filtering by rules and by the reputation of hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.line_dedup import UPPER
from ridelake.llm.storage import broadcast_if_small, stored

# A host is blocked if its bad share is above BAD_SHARE with this many posterior deviations to spare.
BAD_SHARE = 0.5
DEVIATIONS = 1.0


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def _parents(host: Column) -> Column:
    """A host and all domains above it, from the host up."""
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def _last_labels(host: Column, n: int) -> Column:
    return F.substring_index(host, ".", -n)


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, rules)``: the rules (``host``, ``path``, ``verdict``) of each host and of the domains above it."""
    listed = rules.select(F.col("host").alias("above"), F.struct(
        F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
        F.concat("host", "path").alias("rule"), F.col("path"), F.col("verdict")).alias("found"))
    return (hosts.select("host", F.explode(_parents(F.col("host"))).alias("above")).join(listed, "above")
            .groupBy("host").agg(F.collect_set("found").alias("rules")))


def _shrunk(level: DataFrame, parent_mean: str, name: str) -> DataFrame:
    """Add the beta prior strength of a level and its groups' posterior means.

    ``bad`` of ``labelled`` outcomes vary around the parent's mean m by
    m(1-m)(1 + r(n-1)) / n in a beta-binomial model; the moments over all groups
    of two or more outcomes give r, and the prior weighs (1-r)/r outcomes.
    """
    m, n = F.col(parent_mean), F.col("labelled")
    spread = F.when(n > 1, F.pow(F.col("bad") - n * m, 2) / n - m * (1 - m))
    extra = F.when(n > 1, m * (1 - m) * (n - 1))
    r = F.greatest(F.lit(0.01), F.least(F.lit(0.99), F.coalesce(F.try_divide(F.sum(spread), F.sum(extra)), F.lit(0.5))))
    weight = level.agg(((1 - r) / r).alias(f"{name}_weight"))
    return level.crossJoin(F.broadcast(weight)).withColumn(name, (F.col("bad") + F.col(f"{name}_weight") * m) / (n + F.col(f"{name}_weight")))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``(host, labelled, bad_share, deviation)`` from ``host`` and ``bad`` (boolean, null if unlabelled).

    Every host of the input gets a row. Bad shares are shrunk from the
    overall share to the suffix (last label), the registered domain (last two
    labels) and the host, so a host with few outcomes follows its domain, and
    one with none has its domain's share. Counts are summed per host first.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
    hosts = hosts.withColumns({"domain": _last_labels(F.col("host"), 2), "suffix": _last_labels(F.col("host"), 1)})
    both = [F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("suffix", "domain").agg(*both)
    suffixes = domains.groupBy("suffix").agg(*both)
    overall = suffixes.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 1) / (F.coalesce(F.sum("labelled"), F.lit(0)) + 2)).alias("overall"))
    suffixes = _shrunk(suffixes.crossJoin(F.broadcast(overall)), "overall", "suffix_mean").select("suffix", "suffix_mean")
    domains = _shrunk(domains.join(suffixes, "suffix"), "suffix_mean", "domain_mean").select("domain", "domain_mean")
    last = _shrunk(hosts.join(domains, "domain"), "domain_mean", "bad_share")
    size = F.col("labelled") + F.col("bad_share_weight")
    return last.select("host", "labelled", "bad_share", F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (size + 1)).alias("deviation"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Judge each row's url, adding ``host``, ``path``, ``rule``, ``verdict`` and ``bad_share``.

    Columns of these names are replaced. The longest rule that fits the host
    or a domain above it and starts the path decides. Its verdicts are the
    labelled outcomes of the host reputations, which decide for pages
    without a rule: ``block`` if the host's bad share, less its posterior
    deviation, is above one half. A null url, or one without ``://``, has an
    empty host and path and is judged like a host of that name. What is known
    of hosts goes to the pages while it is small, so a host with very many pages stays spread.
    """
    made = ("host", "path", "rule", "verdict", "bad_share")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in made]
    parts = pages.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    fits = broadcast_if_small(stored(host_rules(parts.select("host").distinct(), rules), "host-rules"))

    def ruled(rows: DataFrame) -> DataFrame:
        best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])))
        return rows.join(fits, "host", "left").withColumn("best", best).drop("rules")

    known = host_reputation(ruled(parts.select("host", "path")).select("host", (F.col("best.verdict") == "block").alias("bad")))
    known = broadcast_if_small(stored(known.select("host", "bad_share", "deviation"), "reputations"))
    suspect = F.col("bad_share") - DEVIATIONS * F.col("deviation") > BAD_SHARE
    return (ruled(parts).join(known, "host")
            .select(*kept, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.when(suspect, "block").otherwise("allow")).alias("verdict"), "bad_share"))
