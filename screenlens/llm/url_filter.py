"""URL filters that see through redirects and canonical links.

Pages that redirect to each other, or name each other as the canonical address,
are one resource under several addresses.  These links form a graph, and each
connected group of addresses shares its decision: a rule that blocks one alias
blocks all, unless a rule allows one of them explicitly.  An address with a rule
of its own always follows that rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.llm.components import connected_components
from screenlens.llm.scratch import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The address in a canonical link or a refresh instruction of a page.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""
#: Comments and scripts, whose content is no markup.
UNREAD = r"(?is)<!--.*?(-->|\z)|<script\b.*?(</script\b|\z)"


@dataclass(frozen=True)
class Rule:
    """Holds for a host with all its subdomains, and for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def host_of(url: Column) -> Column:
    """The host, A-Z in lower case; empty for NULL and addresses without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty for NULL and addresses without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """What a server is asked for: host, path and query.  NULL if there is no host."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(host_of(url) != "", F.concat(F.lit("http://"), host_of(url), path_of(url), query))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits; both NULL if none does."""
    out = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        out = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` parts applied, as in RFC 3986."""
    parts = F.split(path, "/")
    last = F.when(F.element_at(parts, -1).isin(".", ".."), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))

    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))  # the part before the first slash stays
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    joined = F.array_join(F.concat(F.aggregate(parts, F.array().cast("array<string>"), step), last), "/")
    return F.when(F.contains(path, F.lit("/.")), joined).otherwise(path)


def resolve(base: Column, target: Column) -> Column:
    """The address that ``target`` means on the page ``base``; NULL for other things than pages, such as ``mailto:``."""
    path, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    own = F.when(path_of(base) == "", "/").otherwise(path_of(base))
    folder = F.regexp_replace(own, r"[^/]*$", "")
    full = F.when(F.startswith(path, F.lit("/")), path).otherwise(F.concat(folder, path))
    site = F.concat(F.lit("http://"), host_of(base))
    whole = F.when(F.startswith(target, F.lit("//")), F.concat(F.lit("http:"), target))
    whole = whole.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
    return (
        F.when(whole.isNotNull(), F.concat(F.lit("http://"), host_of(whole), without_dots(path_of(whole)), F.regexp_extract(whole, r"(?s)^[^?#]*(.*)$", 1)))
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(F.startswith(target, F.lit("#")), base)
        .when(path == "", F.concat(site, path_of(base), rest))
        .otherwise(F.concat(site, without_dots(full), rest))
    )


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source, target``: the addresses that pages redirect to or call canonical.

    A relative target is resolved against the page's own address.  Links in
    comments and scripts count for nothing.
    """
    linking = pages.where(F.col(html).rlike(CANONICAL) | F.col(html).rlike(REFRESH))
    read = F.regexp_replace(html, UNREAD, " ")
    targets = F.array(*[F.regexp_extract(read, pattern, 1) for pattern in (CANONICAL, REFRESH)])
    rows = linking.select(F.col(url).alias("source"), F.explode(targets).alias("target")).where("target <> ''")
    target = F.replace("target", F.lit("&amp;"), F.lit("&"))
    return rows.select("source", resolve(F.col("source"), target).alias("target"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url") -> DataFrame:
    """The columns of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``links`` has ``source`` and ``target`` addresses of one resource each.
    ``rules`` become one expression, so they should be hundreds at most.  Pages
    without a rule take the decision of their aliases, and without one they are
    allowed, as are NULL and empty addresses.  Every row stays, repeated ones
    too; columns of ``pages`` named like the new ones are replaced.
    """
    ends = links.select(address_of(F.col("source")).alias("a"), address_of(F.col("target")).alias("b"))
    groups = connected_components(ends)
    ruled = groups.withColumn("verdict", matching_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"])
    decided = ruled.groupBy("component").agg(F.min("verdict").alias("_shared"))  # allow comes before block
    aliases = groups.join(decided.where("_shared is not null"), "component").select("node", "_shared")
    aliases = Scratch(pages.sparkSession).save(aliases.withColumnRenamed("node", "_address"))

    kept = pages.select([c for c in pages.columns if c not in ("host", "path", "rule", "verdict")])
    parts = kept.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url)), "_address": address_of(F.col(url))})
    own = parts.withColumn("_own", matching_rule(F.col("host"), F.col("path"), rules)).join(aliases, "_address", "left")
    verdict = F.coalesce(F.col("_own.verdict"), "_shared", F.lit("allow"))
    return own.withColumns({"rule": F.col("_own.rule"), "verdict": verdict}).drop("_address", "_own", "_shared")


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """The decision on every page's address."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge_urls(pages.select("page_id", "url"), page_links(pages)).select("page_id", "host", "path", "rule", "verdict")
