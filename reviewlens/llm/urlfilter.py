"""Allow and block rules for web addresses, carried over to equivalent addresses.

An address that redirects to another, or names it as its canonical address, is
the same page. Connected components over these links share one verdict: an
address without a rule of its own is allowed if any of its equivalents is
explicitly allowed, blocked if any is blocked, and allowed otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.components import connected_components, pinned

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """Holds for a host, all its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def _capitals_lowered(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")


def host_of(url: Column) -> Column:
    """Host (with a port, if given) in small letters; empty for null or without ``://``."""
    return F.coalesce(_capitals_lowered(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)), F.lit(""))


def path_of(url: Column) -> Column:
    """Path up to a query or fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, or null. The list is policy of a few hundred rules at most."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, rule.host + rule.path).otherwise(text)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def address(url: Column) -> Column:
    """What names the page behind a URL: host, path and query, but no scheme and no fragment. Null if there is no host."""
    key = F.concat(host_of(url), F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^#]*)", 1))
    return F.when(host_of(url) != "", key)


def plain_address(url: Column) -> Column:
    """The address that sites redirect the usual variants of a page's address to.

    Without ``www.`` or ``m.`` in front, ``.html`` or a slash at the end, and
    parameters that only say where a visitor came from.
    """
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.(?=[^.]+\.)", "")
    path = F.regexp_replace(path_of(url), r"(?:/index)?(?:\.html?|/)$", "")
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: ~p.rlike("^(?:ref|utm_[a-z]+|fbclid|gclid)(?:=|$)") & (p != "")), "&")
    return F.when(host != "", F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def declared_addresses(url: Column, html: Column) -> Column:
    """All addresses that a page names as canonical or sends its visitors on to, as an array."""
    tags = F.regexp_extract_all(html, F.lit(r"(?i)<(?:link|meta)\b[^<>]*>"), F.lit(0))
    scheme, site = F.substring_index(url, "://", 1), F.regexp_extract(url, r"^[^:]*://[^/?#]*", 0)

    def named(tag: Column) -> Column:
        return (F.when(tag.rlike(r"""(?i)^<link\b.*\brel\s*=\s*["']?canonical\b"""), F.regexp_extract(tag, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1))
                .when(tag.rlike(r"""(?i)^<meta\b.*\bhttp-equiv\s*=\s*["']?refresh\b"""), F.regexp_extract(tag, r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1)))

    def whole(target: Column) -> Column:
        return (F.when(target.contains("://"), target).when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
                .when(target.startswith("/"), F.concat(site, target))
                .otherwise(F.concat(site, F.regexp_extract(path_of(url), "^.*/", 0), target)))

    flat = F.transform(tags, lambda tag: F.regexp_replace(tag, r"\s+", " "))
    return F.transform(F.filter(F.transform(flat, named), lambda target: target != ""), whole)


def judge(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None, url: str = "url", html: str = "html",
          page_id: str = "page_id", variants: bool = False) -> DataFrame:
    """``page_id``, ``host``, ``path``, the page's own ``rule`` and the ``verdict`` for every row of ``pages``.

    ``redirects`` may add known redirects, as URLs in columns ``source`` and
    ``target``. With ``variants``, the usual variants of an address (see
    ``plain_address``) count as equivalent too, though no page says so. URLs that are null or have no host have no equivalents and are
    allowed. ``inherited`` says that the verdict came from an equivalent address.
    """
    links = pages.select(F.col(url).alias("source"), F.explode(declared_addresses(F.col(url), F.col(html))).alias("target")).where("target IS NOT NULL")
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    links = pinned(links, "urlfilter")

    def judged_by_rule(urls: DataFrame) -> DataFrame:
        # One step after the other, so that each expression is small and made once.
        located = pinned(urls.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url"))), "urlfilter")
        rule, own = matching_rule(F.col("host"), F.col("path"), rules)
        return pinned(located.select("*", rule.alias("rule"), own.alias("own"), address(F.col("url")).alias("address"),
                                     (plain_address if variants else address)(F.col("url")).alias("plain")), "urlfilter")

    judged = judged_by_rule(pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")))
    # Targets that are no pages themselves have rules too, and pass their verdicts on.
    ends = judged_by_rule(links.select(F.col("target").alias("url")))
    known = pinned(judged.select("address", "plain", "own").unionByName(ends.select("address", "plain", "own")).where("address IS NOT NULL").distinct(), "urlfilter")
    edges = known.select(F.col("address").alias("a"), F.col("plain").alias("b")).unionByName(
        links.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b")))
    groups = pinned(connected_components(edges), "urlfilter")
    verdicts = known.join(groups, F.col("address") == F.col("node")).where("own IS NOT NULL").groupBy("component").agg(F.min("own").alias("shared"))
    shared = pinned(groups.join(pinned(verdicts, "urlfilter"), "component").select("node", "shared"), "urlfilter")  # "allow" sorts before "block"
    return (judged.join(shared, F.col("address") == F.col("node"), "left")
            .select("page_id", "host", "path", "rule", F.coalesce("own", "shared", F.lit(ALLOW)).alias("verdict"),
                    (F.col("own").isNull() & F.col("shared").isNotNull()).alias("inherited")))
