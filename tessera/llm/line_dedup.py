"""Drop lines that many pages of the same site share, such as menus and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIDDEN = r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->"
BLOCK_TAGS = r"(?i)</?(?:p|div|li|ul|ol|dl|dt|dd|h[1-6]|br|hr|tr|td|th|table|nav|header|footer|article|section|main|body|html|form|pre|blockquote)\b[^>]*>"


def html_lines(html: Column) -> Column:
    """The visible text of a page, one line per block of markup."""
    visible = F.regexp_replace(html, HIDDEN, "\n")
    return F.regexp_replace(F.regexp_replace(visible, BLOCK_TAGS, "\n"), r"<[^>]*>", "")


def host_of(url: Column) -> Column:
    """The lower-case host of a URL without port or user, empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def drop_boilerplate(pages: DataFrame, host: str, text: str, max_share: float = 0.05, min_pages: int = 3) -> DataFrame:
    """Remove from ``text`` the lines that more than ``max_share`` of their host's pages hold.

    Adds ``n_lines`` (lines with text) and ``n_removed``. A line counts once
    per page, without surrounding white space; it must be on ``min_pages``
    pages at least, so that small sites keep their text. Empty lines go. Null
    text has no lines and stays null; null hosts form one host; repeated rows
    count as pages; an empty table gives an empty one.

    A host has at most its mean number of lines per page divided by
    ``max_share`` such lines, so its list stays small however many pages it
    has, and pages need not be taken apart and put together again.
    """
    lines = F.filter(F.transform(F.split(F.col(text), r"\r?\n"), F.trim), lambda x: x != "")
    site = F.coalesce(F.col(host), F.lit("")).alias("_host")
    found = pages.select(site, F.array_distinct(F.coalesce(lines, F.array().cast("array<string>"))).alias("_lines"))
    totals = found.groupBy("_host").agg(F.count(F.lit(1)).alias("_pages"))
    shared = (found.select("_host", F.explode("_lines").alias("_line"))
              .groupBy("_host", F.xxhash64("_line").alias("_line")).agg(F.count(F.lit(1)).alias("_with"))
              .filter(F.col("_with") >= min_pages)
              .join(totals, "_host").filter(F.col("_with") > F.col("_pages") * max_share)
              .groupBy("_host").agg(F.collect_set("_line").alias("_shared")))
    joined = pages.select("*", site).join(shared, "_host", "left").withColumn("_lines", lines)
    kept = F.when(F.col("_shared").isNull(), F.col("_lines")).otherwise(
        F.filter("_lines", lambda x: ~F.array_contains("_shared", F.xxhash64(x))))
    count = lambda c: F.greatest(F.coalesce(F.size(c), F.lit(0)), F.lit(0)).cast("long")
    columns = [F.array_join("_kept", "\n").alias(c) if c == text else F.col(f"`{c}`") for c in pages.columns]
    return joined.withColumn("_kept", kept).select(
        *columns, count("_lines").alias("n_lines"), (count("_lines") - count("_kept")).alias("n_removed"))
