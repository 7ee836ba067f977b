"""URL filters with redirect equivalence.

A page's own URL is judged by rules of a host and a path. Pages without a rule take over the
decisions of their aliases: URLs tied by redirects or canonical links, directly or through
others, are one resource, whether or not each is a page itself. If any of its URLs is allowed by a rule the resource is allowed,
else if any is blocked it is blocked, else it is allowed. Only column expressions, joins and
aggregates are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlor.operators.components import component_of
from parlor.operators.skew import split_join
from parlor.session import materialize


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str  # fits this host and its subdomains
    path: str  # and paths that start so


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
_CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_BASE = r"(?is)<base\b[^>]*\bhref\b[^>]*>"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, group), F.lit(""))


def host_of(url: Column) -> Column:
    """Between the first :// and the next /, ? or #, in lower case; empty for null or without ://."""
    return F.translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """From the host's end up to ? or #; empty for null or without ://."""
    return _part(url, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits (struct of rule and verdict), or null; on a tie, one that allows."""
    order = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "allow", r))
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in order]
    named = [F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")) for r in order]
    return F.coalesce(*[F.when(fit, name) for fit, name in zip(fits, named)], F.lit(None))


def _resource(url: Column) -> Column:
    """Name of a URL in the alias graph: scheme, fragment and a last slash make no difference."""
    return F.xxhash64(host_of(url), F.rtrim(path_of(url), F.lit("/")), _part(url, 3))


def _straight(path: Column) -> Column:
    """A path from the host on, with its . and .. steps taken."""
    step = lambda done, part: (
        F.when(part == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1))))
        .when(part == ".", done)
        .otherwise(F.concat(done, F.array(part)))
    )
    taken = F.array_join(F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step), "/")
    return F.when(path.contains("/."), F.concat(taken, F.when(path.rlike(r"/\.\.?\z"), "/").otherwise(""))).otherwise(path)


def _absolute(link: Column, url: Column) -> Column:
    """Where a link leads from ``url``; null if to no host, as with mailto:."""
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    own = F.regexp_extract(link, r"^[^?#]*", 0)
    folder = F.concat(F.lit("/"), F.regexp_extract(path_of(url), r"(?s)^/(.*/)", 1))
    path = F.when(own == "", path_of(url)).when(own.startswith("/"), own).otherwise(F.concat(folder, own))
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("#"), url)
        .when(~link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.concat(F.lit("http://"), host_of(url), _straight(path), F.substr(link, F.length(own) + 1)))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """Links between resources (a, b), from canonical links and refresh redirects in ``html``, with b's host and path."""
    href = r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
    canonical = F.regexp_extract(F.regexp_extract("html", _CANONICAL, 0), href, 1)
    refresh = F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    base = F.regexp_extract(F.regexp_extract("html", _BASE, 0), href, 1)
    targets = pages.where(F.col("url").contains("://")).select(
        "url", "html", F.explode(F.filter(F.array(canonical, refresh), lambda link: link != "")).alias("link")
    )
    based = targets.select("url", "link", F.coalesce(F.when(base != "", _absolute(base, F.col("url"))), "url").alias("base"))
    found = based.select("url", _absolute(F.col("link"), F.col("base")).alias("target")).where("target is not null")
    target = F.col("target")
    return found.select(_resource(F.col("url")).alias("a"), _resource(target).alias("b"), host_of(target).alias("host"), path_of(target).alias("path"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The pages with host, path, rule (its host and path, or null) and verdict, allow or block.

    A null URL, or one without ://, has an empty host and path, no aliases, and is allowed
    unless a rule fits. Repeated rows all get their verdict.
    """
    parts = pages.select(F.struct("*").alias("page"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "url")
    ruled = parts.withColumn("own", longest_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "resource", F.when(F.col("url").contains("://"), _resource(F.col("url")))
    ).drop("url")
    links = materialize(alias_links(pages))
    aliases = component_of(links.select("a", "b").where("a != b")).select(F.col("vertex").alias("resource"), "component")

    targets = links.select(F.col("b").alias("resource"), longest_rule(F.col("host"), F.col("path"), rules).alias("own"))
    named = ruled.select("resource", "own").unionByName(targets)
    decided = named.where("own is not null and resource is not null").groupBy("resource").agg(
        F.min("own.verdict").alias("verdict")  # allow comes before block
    )
    grouped = split_join(decided, aliases, "resource", "left").withColumn("component", F.coalesce("component", "resource"))
    by_component = grouped.groupBy("component").agg(F.min("verdict").alias("shared"))
    members = aliases.unionByName(decided.select("resource", F.col("resource").alias("component")).join(aliases, "resource", "left_anti"))
    inherited = materialize(split_join(members, by_component, "component").select("resource", "shared"))

    judged = split_join(ruled, inherited, "resource", "left")
    verdict = F.coalesce("own.verdict", "shared", F.lit("allow")).alias("verdict")
    kept = [F.col("page")[c].alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.select(*kept, "host", "path", F.col("own.rule").alias("rule"), verdict)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")
    return judge_urls(pages).drop("url", "html")
