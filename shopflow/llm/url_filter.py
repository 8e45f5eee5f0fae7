"""Allow or block URLs by host and path rules, as a sort-merge range join.

A host written backwards, ``net.example.blog.``, starts with the keys of all its parent domains.  A
rule's host is therefore an interval of sorted keys, and the intervals of different rules are
nested or apart.  Rules and distinct hosts are sorted together; one sweep keeps a stack of the rules
whose interval is open and hands it to every host it passes.  URLs then take the longest rule of
their host that their path starts with.
"""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The hosts of one site are dealt to so many parts at most.
PARTS = 256
_RULES = "array<struct<length int, action string, rule string, path string>>"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL: the host between the first ``://`` and ``/``, ``?``, ``#`` or the
    end, A-Z lower-cased; the path from there to ``?``, ``#`` or the end.  Both are empty for null
    and for text without ``://``."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))
    return (_lower_ascii(F.regexp_extract(rest, r"^([^/?#]*)", 1)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(frames):
    """Hand every host the rules that are open at its key; rows come sorted by site, part and key."""
    open_rules: list[tuple[str, dict]] = []
    current = None
    for frame in frames:
        hosts, rules = [], []
        for site, part, key, host, rule in zip(*[frame[c] for c in ("site", "part", "key", "host", "rule")], strict=True):
            if (site, part) != current:
                current = site, part
                open_rules.clear()
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if host is None:
                open_rules.append((key, rule))
            elif open_rules:
                hosts.append(host)
                rules.append([r for _, r in open_rules])
        yield pd.DataFrame({"host": hosts, "rules": rules})


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: (id, host, path, rule, verdict).

    ``rules`` has the columns action ('allow' or 'block') and rule, a host and the start of a path
    such as ``example.net/en/``.  A rule fits its host and all subdomains if the URL's path starts
    with the rule's.  The longest fitting rule decides, and of equal ones 'block'; without any, the
    rule is null and the verdict is ``default``.  Null URLs have an empty host, which no rule fits.
    """
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    # The site is the key's first two labels. Its hosts are dealt to parts by their hash, so that a site
    # with many hosts is shared by many tasks. Every part gets all rules of its site, and those that name
    # its whole top-level domain.
    site = F.substring_index("key", ".", 2)
    hosts = (urls.where("host <> ''").select("host").distinct().withColumn("key", _key(F.col("host"))).withColumn("site", site)
             .withColumn("part", F.pmod(F.hash("host"), F.lit(PARTS))))
    rule_host = _lower_ascii(F.substring_index("rule", "/", 1))
    keyed = (rules.where("rule is not null").select(
        _key(rule_host).alias("key"),
        F.struct(F.length("rule").alias("length"), "action", "rule",
                 F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("path")).alias("rule")).distinct())
    whole = F.size(F.split("key", r"\.")) <= 2
    parts = hosts.select("site", "part").distinct()
    domains = parts.withColumn("key", F.concat(F.substring_index("site", ".", 1), F.lit(".")))
    spread = (keyed.where(~whole).withColumn("site", site).join(parts, "site").select("site", "part", "key", "rule")
              .unionByName(keyed.where(whole).join(domains, "key").select("site", "part", "key", "rule")))
    events = (hosts.select("site", "part", "key", "host", F.lit(None).cast(keyed.schema["rule"].dataType).alias("rule"))
              .unionByName(spread.withColumn("host", F.lit(None).cast("string"))))
    fitting = (events.repartition("site", "part").sortWithinPartitions("site", "part", "key", F.col("host").asc_nulls_first())
               .mapInPandas(_sweep, f"host string, rules {_RULES}"))
    best = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["path"])))
    return (urls.join(fitting, "host", "left").withColumn("best", best)
            .select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.action", F.lit(default)).alias("verdict")))
