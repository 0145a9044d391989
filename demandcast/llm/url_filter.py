"""URL filtering that follows pages to their aliases.

Rules allow or block hosts and paths.  A page that no rule names takes the
verdict of its aliases: the addresses that redirects and canonical links
connect it with, directly or through others.  One blocked alias blocks it,
unless a rule explicitly allows another one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.components import connected_components
from demandcast.llm.text import table
from demandcast.storage import new_run_dir


class Rule(NamedTuple):
    """``verdict``, allow or block, for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits; NULL if none does."""
    chosen = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))) \
            .otherwise(chosen)
    return chosen


def address(url: Column) -> Column:
    """A URL as a node of the alias graph: host in lower case, no fragment."""
    return F.concat(F.lower(F.regexp_extract(url, "^(.*?://)", 1)), host(url), F.regexp_extract(url, "://[^/?#]*([^#]*)", 1))


def _resolved(link: Column, url: Column) -> Column:
    """A link target as a full URL, given the page's own."""
    site = F.regexp_extract(url, "^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url, "^(.*?://[^/?#]*(?:/[^?#/]*)*/)", 1)
    return F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link) \
        .when(link.startswith("//"), F.concat(F.regexp_extract(url, "^(.*?:)//", 1), link)) \
        .when(link.startswith("/"), F.concat(site, link)) \
        .otherwise(F.concat(F.when(folder == "", F.concat(site, F.lit("/"))).otherwise(folder), link))


def alias_links(pages: DataFrame) -> DataFrame:
    """Links ``a, b`` from pages to the addresses that their canonical links and refresh redirects name."""
    canonical = F.regexp_extract("html", r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract("html", r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    targets = F.array(F.regexp_extract(canonical, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
                      F.regexp_extract(refresh, r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))
    return pages.where(F.col("url").contains("://")).select("url", F.explode(targets).alias("link")) \
        .where("link <> ''") \
        .select(address(F.col("url")).alias("a"), address(_resolved(F.col("link"), F.col("url"))).alias("b"))


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each page of ``page_id, url, html``.

    ``redirects``: further links ``a, b`` between addresses, such as those a
    crawler followed.  Pages without a rule and without a judged alias are
    allowed, and so are pages whose URL is NULL or has no host.
    """
    spark = pages.sparkSession
    folder = new_run_dir(spark, "url_filter")
    links = alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select(address(F.col("a")).alias("a"), address(F.col("b")).alias("b")))
    links.distinct().write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    own = matching_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")) \
        .withColumn("own", own)
    if links.isEmpty():
        return judged.select("page_id", "host", "path", "own.rule",
                             F.coalesce("own.verdict", F.lit("allow")).alias("verdict"))
    members = connected_components(links)
    verdict = matching_rule(host(F.col("node")), path(F.col("node")), rules)["verdict"]
    # The smaller of the two words is allow, which thus outranks block.
    groups = members.groupBy("component").agg(F.min(verdict).alias("alias_verdict"))
    aliases = members.join(groups, "component").select("node", "alias_verdict")
    return judged.join(aliases, address(F.col("url")) == F.col("node"), "left") \
        .select("page_id", "host", "path", "own.rule",
                F.coalesce("own.verdict", "alias_verdict", F.lit("allow")).alias("verdict"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page, under the default rules."""
    return judge(table(spark, folder, "pages"))
