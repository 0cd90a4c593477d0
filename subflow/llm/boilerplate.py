"""Lines that a web site repeats on many of its pages.

Navigation, notices and footers are common on one site and unknown elsewhere,
so a line is judged by its share of its own site's pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subflow.llm.storage import stored

# A line on more than this share of a site's pages is boilerplate, unless it is
# on one page only.
RATIO = 0.1
LEAST_PAGES = 2
# Sites with more than one page in so many are dealt to several tasks.
PARTS = 1_000

# Scripts and comments that never close run to the end, as in browsers.  No
# pattern looks at a character more than a few times, whatever a page holds.
UNSEEN = r"(?is)<(script|style|template|noscript)\b(?:.*?</\1\s*>|.*)|<!--(?:.*?-->|.*)"
LINE_ENDS = (
    r"(?i)\n|</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|"
    r"li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^<>]*>"
)
TAG = r"<[^<>]*>"


def page_lines(html: Column) -> Column:
    """Visible lines of a page, trimmed, without empty ones."""
    lines = F.split(F.regexp_replace(F.coalesce(html, F.lit("")), UNSEEN, ""), LINE_ENDS)
    return F.filter(F.transform(lines, lambda x: F.btrim(F.regexp_replace(x, TAG, ""), F.lit(" \t\r\f"))), lambda x: x != "")


def drop_boilerplate(pages: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Text of every page without the boilerplate lines of its site.

    A site is the host of ``url``.  Returns ``page_id``, ``host``, ``text``,
    ``n_lines`` and ``n_dropped`` for each row of ``pages``.  A line counts once
    a page.  Pages without a readable host keep all lines; a NULL or empty page
    has none.  Rows that repeat count as pages.  Tags that never close stay as
    text, up to the next tag.

    Lines are counted by hash and combined before the shuffle.  A site has few
    boilerplate lines (at most the mean number of lines a page, divided by
    ``ratio``), so they travel to its pages as one array.  Large sites, of which
    there are fewer than ``PARTS``, are split by a hash of the page and their
    array goes to every part.
    """
    host = F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host")
    rows = pages.select("page_id", host, F.xxhash64("page_id", "url").alias("place"), page_lines(F.col("html")).alias("lines"))
    seen = rows.where("host is not null").select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line"))
    common = seen.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
    totals = stored(pages.select(host).where("host is not null").groupBy("host").agg(F.count("*").alias("pages")), "site-sizes")
    part_pages = (totals.agg(F.sum("pages")).first()[0] or 0) // PARTS + 1
    parts = F.ceil(F.col("pages") / part_pages).cast("int")
    dropped = (
        common.join(totals, "host").where(F.col("n") > ratio * F.col("pages"))
        .groupBy("host", parts.alias("parts")).agg(F.collect_list("line").alias("dropped"))
        .select("host", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "dropped")
    )
    large = totals.where(F.col("pages") > part_pages).select("host", parts.alias("parts"))
    dealt = rows.join(F.broadcast(large), "host", "left").withColumn("part", F.expr("int(coalesce(pmod(place, parts), 0))"))
    kept = F.expr("if(dropped is null, lines, filter(lines, x -> not array_contains(dropped, xxhash64(x))))")
    return (
        dealt.join(dropped, ["host", "part"], "left").withColumn("kept", kept)
        .select("page_id", "host", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("n_lines"),
                (F.size("lines") - F.size("kept")).alias("n_dropped"))
    )
