"""Allow and block rules for web addresses, for long rule lists.

A rule is a host with its subdomains and a path prefix.  Written with the
host's labels reversed, everything a rule covers is one interval of sorted
keys, and intervals of two rules are nested or apart.  So one sorted sweep
over keys and rules together finds, for each key, the stack of rules open
there.  Hosts are swept first, then paths below each open rule host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LANES = 64


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the path, lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from the host's end up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``: a domain's key begins the
    keys of its subdomains, and of no other host."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def open_intervals(keys: DataFrame, prefixes: DataFrame, lanes: int = LANES) -> DataFrame:
    """For each row of ``keys(key, ...)`` the array ``open`` of those
    ``prefixes(key)`` that begin its key, shortest first.

    The sweep runs in ``lanes``: each holds all prefixes and a share of the
    keys, so a domain with most of the keys is spread evenly.  It carries
    the stack of the latest prefix forward and closes what a key has left.
    """
    prefixes = prefixes.select("key").distinct()
    begins = F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring(F.col("key"), F.lit(1), n))
    stacks = (prefixes.select("key", F.explode(begins).alias("outer"))
              .join(prefixes.select(F.col("key").alias("outer")), "outer")
              .groupBy("key").agg(F.sort_array(F.collect_list("outer")).alias("stack")))
    all_lanes = F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))
    events = (keys.withColumn("lane", F.pmod(F.xxhash64(*keys.columns), F.lit(lanes)).cast("int"))
              .unionByName(stacks.withColumn("lane", all_lanes), allowMissingColumns=True))
    sweep = Window.partitionBy("lane").orderBy("key", F.col("stack").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    latest = F.coalesce(F.last("stack", ignorenulls=True).over(sweep), F.array().cast("array<string>"))
    return (events.withColumn("latest", latest).where(F.col("stack").isNull())
            .withColumn("open", F.filter("latest", lambda p: F.startswith(F.col("key"), p)))
            .select(*keys.columns, "open"))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host
    and all subdomains where the page's path starts with the rule's; the
    longest rule (host and path together, then host) wins, and of equal
    rules with different verdicts the alphabetically last, so ``block``
    beats ``allow``.  Pages that no rule fits, also those without an
    address, get a null rule and ``default``.  Columns of ``pages`` with
    these four names are replaced; repeated pages each keep their row.
    """
    pages = (pages.withColumn("_url", F.col(url)).withColumn("host", url_host(F.col("_url")))
             .withColumn("path", url_path(F.col("_url"))).drop("_url", "rule", "verdict"))
    rules = (rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .withColumn("domain", reversed_host(F.col("host"))))
    seen = pages.select("host", "path").distinct()
    hosts = open_intervals(seen.select("host").distinct().withColumn("key", reversed_host(F.col("host"))),
                           rules.select(F.col("domain").alias("key")))
    under = lambda domain, path: F.concat(domain, F.lit("\u0001"), path)
    below = (hosts.select("host", F.explode("open").alias("domain")).join(seen, "host")
             .select("host", "path", under(F.col("domain"), F.col("path")).alias("key")))
    named = rules.select(under(F.col("domain"), F.col("path")).alias("hit"), "verdict",
                         F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"))
    found = (open_intervals(below, named.select(F.col("hit").alias("key")))
             .select("host", "path", F.get("open", F.size("open") - 1).alias("hit"))
             .join(named, "hit").groupBy("host", "path")
             .agg(F.max(F.struct(F.length("rule"), "host_length", "rule", "verdict")).alias("best")))
    return (pages.join(found, ["host", "path"], "left")
            .withColumn("rule", F.col("best.rule"))
            .withColumn("verdict", F.coalesce("best.verdict", F.lit(default))).drop("best"))
