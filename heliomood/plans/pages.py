"""Jobs over raw web pages (`pages`: page_id, url, html)."""

from __future__ import annotations

import html as characters
from urllib.parse import urldefrag, urljoin, urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliomood.session import read_table

# Protocol, host, port and path of an address; user names before the host are skipped.
ADDRESS = r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]/?#]+\]|[^:/?#\s\[\]]+)(?::([0-9]{1,5}))?(/[^?#]*)?(?:[?#].*)?$"

HIDDEN = r"(?is)<!--.*?-->|<(script|style|form)\b.*?</\1\s*>"
BLOCK = r"(?i)</?(?:p|div|h[1-6]|ul|ol|li|table|tr|br|hr|blockquote|pre|section|article|header|footer|title)\b[^>]*>"
TAG = r"</?[A-Za-z!][^>]*>"
# An opening link tag; its attribute values may hold any character.
ANCHOR = r"""(?is)<a(?=[\s/])(?:"[^"]*"|'[^']*'|[^>"'])*>"""
# Links that lead to no page.
NO_PAGE = r"(?i)^\s*(mailto|javascript):"


@F.pandas_udf(T.StringType())
def _decoded(texts: pd.Series) -> pd.Series:
    return texts.map(characters.unescape, na_action="ignore")


def decoded(text: Column) -> Column:
    """``text`` with the characters that its named and numeric references stand for; only texts with an ampersand leave the JVM."""
    return F.when(text.contains("&"), _decoded(F.when(text.contains("&"), text))).otherwise(text)


def plain_text(html: Column) -> Column:
    """Visible text of a page: blocks on lines of their own, white space collapsed."""
    text = F.regexp_replace(F.regexp_replace(html, HIDDEN, " "), r"\s+", " ")
    text = F.regexp_replace(F.regexp_replace(text, BLOCK, "\n"), TAG, "")
    text = F.regexp_replace(decoded(text), "[ \u00a0]+", " ")
    return F.trim(F.regexp_replace(text, r" ?\n\s*", "\n"), F.lit(" \n"))


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(page_id, text): the plain text of every page, ready for the text operators; null without html."""
    return read_table(spark, tables_dir, "pages").select("page_id", plain_text(F.col("html")).alias("text"))


def attribute(tag: Column, name: str) -> Column:
    """Value of an attribute of an HTML tag, null if it isn't there."""
    # Whole attributes are skipped one by one, so that the name isn't found inside another one's value.
    value = r"""(?:"[^"]*"|'[^']*'|[^\s"'>]+)"""
    pattern = rf"""(?is)^<[a-z][^\s/>]*(?:[\s/]+(?!{name}[\s=/>])[^\s=/>]+(?:\s*=\s*{value})?)*[\s/]+{name}(?=[\s=/>])(?:\s*=\s*({value}))?"""
    found = F.regexp_extract(tag, pattern, 1)
    bare = F.when(found.rlike("""^["']"""), F.substring(found, F.lit(2), F.length(found) - 2)).otherwise(found)
    return F.when(tag.rlike(pattern), decoded(bare))


@F.pandas_udf(T.StructType([T.StructField("target", T.StringType()), T.StructField("external", T.BooleanType())]))
def _resolved(pages: pd.Series, links: pd.Series) -> pd.DataFrame:
    """Each link as an absolute address without its fragment, and whether it leaves the page's domain; null if it has no such address."""
    rows = []
    for page, link in zip(pages, links):
        try:
            target = urldefrag(urljoin(page or "", link.strip())).url
            there, here = urlsplit(target), urlsplit(page or "")
            own = target == urldefrag(page or "").url
            rows.append((None, None) if own or not there.scheme else (target, there.hostname != here.hostname))
        except (ValueError, AttributeError):  # an address that can't be read, or no link
            rows.append((None, None))
    return pd.DataFrame(rows, columns=["target", "external"], dtype=object)


def link_graph(pages: DataFrame) -> DataFrame:
    """(page_id, target, title, rel, external): the pages that each page (page_id, url, html) links to, each once.

    Links are made absolute and lose their fragment; those to the page itself
    are left out. title and rel are those of the first link to a target;
    external links lead to another domain.
    """
    tags = pages.select("page_id", "url", F.posexplode(F.regexp_extract_all("html", F.lit(ANCHOR), F.lit(0))).alias("place", "tag"))
    links = tags.select("page_id", "url", "place", "tag", attribute(F.col("tag"), "href").alias("href")).where(
        F.col("href").isNotNull() & ~F.col("href").rlike(NO_PAGE))
    found = links.withColumn("to", _resolved("url", "href")).where("to.target IS NOT NULL")
    first = F.min(F.struct("place", attribute(F.col("tag"), "title").alias("title"), attribute(F.col("tag"), "rel").alias("rel")))
    return found.groupBy("page_id", F.col("to.target").alias("target"), F.col("to.external").alias("external")).agg(
        first.alias("first")).select("page_id", "target", "first.title", "first.rel", "external")


def url_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages by protocol, domain, port and number of path segments; addresses that can't be read have nulls."""
    def part(n: int) -> Column:
        return F.when(F.col("url").rlike(ADDRESS), F.regexp_extract("url", ADDRESS, n))

    protocol = F.lower(part(1))
    port = F.when(part(3) != "", part(3).cast("int")).when(protocol == "http", 80).when(protocol == "https", 443)
    depth = F.size(F.filter(F.split(part(4), "/"), lambda s: s != ""))
    parsed = read_table(spark, tables_dir, "pages").select(
        protocol.alias("protocol"), F.lower(part(2)).alias("domain"), port.alias("port"),
        F.when(part(4).isNotNull(), depth).alias("depth"))
    return parsed.groupBy("protocol", "domain", "port", "depth").agg(F.count(F.lit(1)).alias("pages"))
