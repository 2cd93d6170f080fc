"""Removal of lines that a site repeats on many of its pages: menus, footers, notices.

Method: site-relative frequency. For each site, the number of pages that have a line is divided
by the number of its pages. Lines above ``MAX_SHARE`` are dropped from the site's pages, on small
sites too if the share is clear enough.

Lines are compared without spaces around them, by their MD5 digest; blank lines stay. Pages
without a site count as one site, a null text stays null, and repeated rows count as pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.tables import saved

#: A line on a larger share of a site's pages is boilerplate.
MAX_SHARE = 0.05
#: ... if it is on so many pages at least: fewer may be copies of one page.
FEWEST_PAGES = 3
#: On fewer pages than this, a line may exceed the share by chance. It is boilerplate only if the
#: lower confidence bound of its share (Wilson's, one-sided 95 %) is above ``MAX_SHARE`` too.
SURE_PAGES, DEVIATIONS = 10, 1.645


def _digest(line):
    return F.unhex(F.md5(F.trim(line)))


def _lower_bound(n, pages):
    """The least share that ``n`` of ``pages`` still speak for."""
    square = DEVIATIONS**2
    return (n + square / 2 - DEVIATIONS * F.sqrt(n * (pages - n) / pages + square / 4)) / (pages + square)


def boilerplate_lines(pages: DataFrame, site: str, text: str, max_share: float = MAX_SHARE, fewest_pages: int = FEWEST_PAGES) -> DataFrame:
    """The boilerplate of each site that has any: (site, lines), an array of digests.

    A site has at most (lines per page) / ``max_share`` such lines, however large it is.
    """
    pages = pages.select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.col(text).alias("text"))
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), _digest))
    counts = pages.select("site", F.explode(lines).alias("line")).groupBy("site", "line").agg(F.count("*").alias("n"))
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    often = counts.where(F.col("n") >= fewest_pages).join(totals, "site").where(F.col("n") > max_share * F.col("pages"))
    often = often.where((F.col("n") >= SURE_PAGES) | (_lower_bound(F.col("n"), F.col("pages")) > max_share))
    return often.groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(pages: DataFrame, site: str = "source", text: str = "text", max_share: float = MAX_SHARE, fewest_pages: int = FEWEST_PAGES) -> DataFrame:
    """All rows and columns of ``pages``, with the boilerplate gone from ``text``."""
    found = saved(boilerplate_lines(pages, site, text, max_share, fewest_pages), "boilerplate")
    found = found.select(F.col("site").alias("_site"), F.col("lines").alias("_lines"))
    kept = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda x: (F.trim(x) == "") | ~F.array_contains("_lines", _digest(x))), "\n")
    joined = pages.join(found, F.coalesce(F.col(site).cast("string"), F.lit("")) == F.col("_site"), "left")
    return joined.withColumn(text, F.when(F.col("_lines").isNull(), F.col(text)).otherwise(kept)).select(*pages.columns)


def cleaned_documents(spark, sf_dir: str) -> DataFrame:
    """All documents without the boilerplate of their source."""
    return drop_boilerplate(spark.read.parquet(f"{sf_dir}/documents.parquet"))
