"""Allow and block decisions for URLs, carried over to the aliases of a page.

A page has aliases where a redirect or a canonical link leads from one address
to another. Each rule fits a host with its subdomains and the start of a path;
the longest one decides. An address that no rule fits takes the decision of its
connected component: blocked if a rule blocks one of its aliases and none is
explicitly allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coop_analytics.llm.components import components
from coop_analytics.llm.text import LOWER, UPPER, read_table

#: (verdict, host, start of path)
RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]


def host_of(url: Column) -> Column:
    """What lies between the first :// and the next /, ? or #, with A-Z lower-cased; empty without ://."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #; empty without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, by host and then by path; NULL if none does."""
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, of, start in sorted(rules, key=lambda r: (len(r[1]), len(r[2]))):
        fits = F.concat(F.lit("."), host).endswith("." + of) & path.startswith(start)
        best = F.when(fits, F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(best)
    return best


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(a, b) for every page whose HTML names a canonical address or sends its reader to another one."""
    tag = lambda mark: F.regexp_extract(F.col(html), rf"(?is)<(?:link|meta)\b[^>]*{mark}[^>]*>", 0)
    canonical = F.regexp_extract(tag("canonical"), r"""(?is)href\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(tag("""http-equiv\\s*=\\s*["']?refresh"""), r"""(?is)url\s*=\s*["']?([^"'\s>]+)""", 1)
    links = pages.where(F.col(html).rlike("(?i)canonical|refresh")).select(
        F.col(url).alias("a"), F.explode(F.array(canonical, refresh)).alias("b")).where("b <> ''")
    return links.select("a", resolved(F.col("b"), F.col("a")).alias("b")).where("b IS NOT NULL")


def resolved(link: Column, page: Column) -> Column:
    """The whole address that ``link`` stands for on the page at ``page``; NULL if the page has no host to start from."""
    site = F.regexp_extract(page, r"(?s)^([^/?#]*://[^/?#]*)", 1)
    folder = F.regexp_extract(page, r"(?s)^[^/?#]*://[^/?#]*(/[^?#]*/|/)", 1)
    path = F.when(link.startswith("/"), link).when(link.rlike("^[?#]"), F.concat(path_of(page), link)).otherwise(
        F.concat(F.when(folder == "", "/").otherwise(folder), link))
    own = F.regexp_extract(path, r"(?s)^([^?#]*)", 1)
    # Dots in a path stand for its own folder or the one above.
    steps = F.aggregate(F.split(own, "/"), F.array().cast("array<string>"), lambda done, step: F.when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(step == ".", done).otherwise(
        F.concat(done, F.array(step))))
    inside = F.concat(site, F.array_join(steps, "/"), F.substr(path, F.char_length(own) + 1))
    return F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link).when(site == "", F.lit(None)).when(
        link.startswith("//"), F.concat(F.substring_index(site, "//", 1), link)).otherwise(inside)


def judge_urls(urls: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str, str]] = tuple(RULES), url: str = "url") -> DataFrame:
    """Every row of ``urls`` with host, path, rule and verdict (allow or block).

    ``links`` (a, b) are redirects and canonical links between addresses. An
    address without a rule and without a blocked alias is allowed. NULL and
    malformed addresses have an empty host and path, fit no rule, and have the
    aliases that ``links`` gives them. Repeated rows get equal verdicts. Columns
    of ``urls`` named host, path, rule or verdict are replaced.
    """
    group = components(links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")).withColumn("rule", fitting_rule(host_of(F.col("node")), path_of(F.col("node")), rules))
    allowed, blocked = (F.max((F.col("rule.verdict") == v).cast("int")) for v in ("allow", "block"))
    group = group.groupBy("component").agg(allowed.alias("allowed"), blocked.alias("blocked")).join(group, "component").where(
        "blocked = 1 AND coalesce(allowed, 0) = 0").select(F.col("node").alias("_u"), F.lit(True).alias("_alias_blocked"))
    out = urls.drop("_alias_blocked").withColumn("_u", F.col(url)).join(group, "_u", "left")
    out = out.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    out = out.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    passed_on = F.when(F.col("_alias_blocked"), "block").otherwise("allow")
    return out.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", passed_on)}).drop(
        "_u", "_rule", "_alias_blocked")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page, with the links that the pages themselves state."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages.select("page_id", "url"), page_links(pages)).select("page_id", "host", "path", "rule", "verdict")
