"""Allowing and blocking web pages by address rules, redirects and canonical links."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from fieldstack.llm.components import connected_components

RULES = "host string, path string, verdict string"
#: Parameters that name a visit, not a page.
VISIT_PARAMETERS = r"[?&](utm_\w+|ref|fbclid|gclid)=[^&]*"
_LINK = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def address_of(url: Column) -> Column:
    """What stays of a URL after the redirects that every site has: without scheme, ``www.``
    or ``m.``, visit parameters, fragment and last slash. Null without ``://``."""
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^#]*?(\?[^#]*)", 1), VISIT_PARAMETERS, "")
    address = F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.regexp_replace(query, r"^&", "?"))
    return F.when(url.contains("://"), address)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict, alias_group`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host
    and all subdomains where the path starts with the rule's; the longest rule wins. A page
    without a rule is blocked if an alias of it is: a page that it reaches, or that reaches
    it, by redirects or canonical links. An alias that a rule allows outweighs blocked ones.
    Null or malformed URLs have an empty host and path, no alias and the default verdict;
    null pages have no links, and repeated rows are judged alike.
    """
    pages = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                         address_of(F.col("url")).alias("address"), *_targets())
    ruled = pages.select("page_id", "host", "path", "address").join(_best_rules(pages, rules), ["host", "path"], "left")
    links = pages.select("address", F.explode(F.array("canonical", "refresh")).alias("target"))
    groups = connected_components(links.select(F.col("address").alias("a"), F.col("target").alias("b")))
    grouped = ruled.join(groups, ruled.address == groups.node, "left").select(
        "page_id", "host", "path", "rule", "own", F.coalesce("component", "address").alias("alias_group"))
    spread = (grouped.where("own is not null and alias_group is not null").groupBy("alias_group")
              .agg(F.min("own").alias("inherited")))  # "allow" comes before "block"
    return (grouped.join(spread, "alias_group", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("own", "inherited", F.lit(default)).alias("verdict"), "alias_group"))


def _targets() -> list[Column]:
    """Addresses that a page names as its canonical one and that it forwards to."""
    href = F.regexp_extract(F.regexp_extract("html", _LINK, 0), r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    forward = F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)

    return [address_of(absolute(F.col("url"), link)).alias(name) for name, link in (("canonical", href), ("refresh", forward))]


def absolute(url: Column, link: Column) -> Column:
    """The address that ``link`` means on the page at ``url``, as a browser resolves it; null
    for an empty link or one without a page's address to start from."""
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.concat(F.regexp_extract(path_of(url), r"(?s)^(.*)/", 1), F.lit("/"))
    full = (F.when(link == "", None).when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
            .when(link.startswith("//"), F.concat(F.lit("http:"), link))
            .when(site == "", None)
            .when(link.startswith("/"), F.concat(site, link))
            .when(link.startswith("?"), F.concat(site, path_of(url), link))
            .when(link.startswith("#"), url)
            .otherwise(F.concat(site, folder, link)))
    # "." is the folder itself and ".." the one above it; nothing is above the site.
    path = path_of(full)
    steps = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step)))))
    start = F.regexp_extract(full, r"(?s)^.*?://[^/?#]*", 0)
    tidy = F.concat(start, F.array_join(steps, "/"), full.substr(F.length(start) + F.length(path) + 1, F.length(full)))
    return F.when(path.rlike(r"/\.\.?(/|$)"), tidy).otherwise(full)


def _best_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of every host and path that has one."""
    places = pages.select("host", "path").where("host != ''").distinct()
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict",
                         F.concat("host", "path").alias("rule"))
    fits = (places.withColumn("rule_host", F.explode(endings)).join(rules, "rule_host")
            .where(F.col("path").startswith(F.col("rule_path"))))
    best = F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict"))
    return fits.groupBy("host", "path").agg(best.alias("x")).select(
        "host", "path", F.col("x.rule").alias("rule"), F.col("x.verdict").alias("own"))
