"""Removal of lines that a site repeats on many of its pages.

A navigation bar or a disclaimer stands on many otherwise different pages of a
site.  A line is judged by its share of them, so the same words stay where they
are rare, and a page that was copied many times keeps its own lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestkit.llm.tables import written

MAX_RATIO = 0.01
MIN_PAGES = 3
#: A line on more than this share of a site's different texts is boilerplate
#: whatever else those pages hold.
COMMON = 0.5
#: So many word triples stand for the rest of a page.
SKETCH = 15
#: Pages that differ in less than this share of their text are near copies.
LEAST_REST = 1 / 9


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _site(site: Column) -> list[Column]:
    return [F.coalesce(site.cast("string"), F.lit("")).alias("_site"), site.isNull().alias("_none")]


def _sketch(text: Column) -> Column:
    """The smallest hashes of the text's word triples; near copies share most."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    # the outer transform holds the words, so that they are split once
    triples = F.transform(
        F.array(words),
        lambda held: F.transform(held, lambda word, i: F.xxhash64(word, F.get(held, i + 1), F.get(held, i + 2))),
    )
    return F.slice(F.sort_array(F.array_distinct(triples[0])), 1, SKETCH)


def _weighed_lines(named: DataFrame, shared: DataFrame) -> DataFrame:
    """``_site``, ``_none``, ``_line`` and ``_weight`` of shared lines, for every page they stand on.

    What a page has besides shared lines tells whether it is a page of its own.
    If ``n`` pages have most of that in common, each weighs ``1 / n``.  Pages
    with next to nothing besides shared lines are left out.
    """
    lines = _lines(F.col("_text"))
    rest = F.filter(lines, lambda line: ~F.array_contains("_shared", F.xxhash64(line)))
    found = (
        named.join(shared, ["_site", "_none"])
        .withColumn("_rest", F.array_join(rest, "\n"))
        .filter(F.length("_rest") < F.length("_text"))
        .filter(F.length("_rest") >= F.lit(LEAST_REST) * F.length("_text"))
        .select(
            "_site",
            "_none",
            "_id",
            F.array_intersect(F.transform(lines, lambda line: F.xxhash64(line)), "_shared").alias("_lines"),
            _sketch(F.col("_rest")).alias("_sketch"),
        )
    )
    pages = written(found.dropDuplicates(["_id"]), "sketches")
    parts = pages.select("_id", F.explode("_sketch").alias("_part"), F.xxhash64("_site", "_none").alias("_at"))
    common = parts.groupBy("_at", "_part").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    counts = parts.join(common, ["_at", "_part"], "left").groupBy("_id").agg(
        F.sort_array(F.collect_list(F.coalesce("_n", F.lit(1)))).alias("_counts")
    )
    middle = F.get("_counts", F.floor(F.size("_counts") / 2).cast("int"))
    weights = counts.select("_id", (1 / middle).alias("_weight"))
    return pages.join(weights, "_id").select("_site", "_none", F.explode("_lines").alias("_line"), "_weight")


def boilerplate_lines(docs: DataFrame, site: str, text: str, max_ratio: float, min_pages: int) -> DataFrame:
    """Per site (``_site``, ``_none``), the hashes of its boilerplate lines.

    Lines over the ratio ``r`` fill more than ``r`` of the site's pages each,
    so a site has fewer than (mean lines per page) / ``r`` of them.
    """
    named = docs.select(*_site(F.col(site)), F.col(text).alias("_text"))
    named = named.withColumn("_id", F.xxhash64("_site", "_none", "_text"))
    worded = F.filter(_lines(F.col("_text")), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashes = F.array_distinct(F.transform(worded, lambda line: F.xxhash64(line)))
    # equal texts of a site are one page
    texts = written(named.select("_site", "_none", "_id", hashes.alias("_lines")).dropDuplicates(["_id"]), "pages")
    pages = texts.groupBy("_site", "_none").agg(F.count(F.lit(1)).alias("_pages"))

    def frequent(rows: DataFrame, on: Column) -> DataFrame:
        counted = rows.groupBy("_site", "_none", "_line").agg(on.alias("_on")).filter(F.col("_on") >= min_pages)
        return counted.join(pages, ["_site", "_none"]).filter(F.col("_on") > F.lit(max_ratio) * F.col("_pages"))

    seen = texts.select("_site", "_none", F.explode("_lines").alias("_line"))
    common = F.when(F.col("_on") > F.lit(COMMON) * F.col("_pages"), F.col("_line"))
    shared = frequent(seen, F.count(F.lit(1))).groupBy("_site", "_none").agg(
        F.collect_set("_line").alias("_shared"), F.collect_set(common).alias("_common")
    )
    shared = written(shared, "shared")
    weighed = frequent(_weighed_lines(named, shared.drop("_common")), F.round(F.sum("_weight"), 6))
    lines = weighed.select("_site", "_none", "_line").union(shared.select("_site", "_none", F.explode("_common")))
    return lines.groupBy("_site", "_none").agg(F.collect_set("_line").alias("_boilerplate"))


def drop_boilerplate(
    docs: DataFrame,
    site: str = "source",
    text: str = "text",
    dropped: str = "n_dropped_lines",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Drop from each text the lines found on over ``max_ratio`` of its site's
    different texts, and on ``min_pages`` of them at least; ``dropped`` counts
    the lines.

    A line counts once per page, however often the page repeats it, and once
    for all copies of a page.  Near copies count about once together for a
    line, but singly for the size of the site.  Pages with next to nothing
    besides shared lines can't be told from near copies; they count only for
    lines on more than half of the site's different texts, which always go.  Lines without a word are
    neither counted nor dropped.  Pages with a null site
    form a site of their own.  A null text stays null with 0 dropped lines; a
    text of boilerplate alone becomes empty.
    """
    found = written(boilerplate_lines(docs, site, text, max_ratio, min_pages), "boilerplate")
    named = docs.drop(dropped)
    on = (F.coalesce(named[site].cast("string"), F.lit("")) == found["_site"]) & (named[site].isNull() == found["_none"])
    before = _lines(F.col(text))
    after = F.filter(before, lambda line: ~F.array_contains(F.col("_boilerplate"), F.xxhash64(line)))
    hit = F.col("_boilerplate").isNotNull() & F.col(text).isNotNull()
    return (
        named.join(found, on, "left")
        .withColumn("_kept", F.when(hit, after))
        .withColumn(dropped, F.when(hit, F.size(before) - F.size("_kept")).otherwise(0).cast("long"))
        .withColumn(text, F.when(F.col(dropped) > 0, F.array_join("_kept", "\n")).otherwise(F.col(text)))
        .drop("_kept", "_site", "_none", "_boilerplate")
    )
