"""Mixing sources to target weights.

Each source has a weight and may be repeated a bounded number of times.  The
mix fills the sources like connected vessels: all rise with their weights,
one that reaches its bound stays there, and what it leaves is shared by the
others.  Documents are then repeated as whole copies, plus a seeded part of
the source for the fraction that remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.llm.tables import written

WORDS = r"[^\x20\x09-\x0D]+"
#: A source's documents fall into this many ranges of their seeded order.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and a positive ``weight``.

    Targets are ``level * weight``, at most ``max_epochs * source_size``, and
    sum to ``total`` (or to all bounds, if those are less).  Each pass clamps
    the sources that the level found so far overfills and spreads the rest
    over the others; one row per pass comes to the driver.
    """
    bound = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= bound
        clamped, weight = sources.agg(
            F.sum(F.when(full, bound).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if not weight:
            return sources.withColumn("target", bound)
        risen = (total - clamped) / weight
        if risen <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(bound, F.col("weight") * F.lit(level)))
        level = risen


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: float = 2.0,
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
    seed: int = 17,
    whole: bool = False,
) -> DataFrame:
    """How much of each document a mix takes.

    ``docs`` has ``key``, ``source`` and ``size`` (words); ``weights`` has one
    row per source with ``weight``.  The mix holds ``share`` times all words.
    Returns ``docs`` with ``source_size``, ``target`` and ``taken``: words
    taken from the document, repeats counted.

    A source that is to give 1.4 times its size gives each document once and,
    in seeded order, documents worth 0.4 times its size once more; the last of
    these gives only the words still missing.  With ``whole`` it is taken whole
    or not at all, whichever is nearer to the target, so that no text needs to
    be cut.  The order depends on ``seed``
    and the key alone, so reruns agree.  Rows with equal keys share one place
    in the order and are taken alike.  Null is a source like any other; null
    sizes count as 0; no documents give no rows.
    """
    place = F.xxhash64(F.lit(seed), F.col(key))
    sized = written(
        docs.select(
            F.col(key).alias("_key"),
            F.coalesce(F.col(source).cast("string"), F.lit("")).alias("_source"),
            F.col(source).isNull().alias("_none"),
            F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_size"),
            place.alias("_place"),
            F.shiftright(place, 64 - RANGE_BITS).alias("_range"),
        ),
        "mixing",
    )
    by = ["_source", "_none"]
    per_range = sized.groupBy(*by, "_range").agg(F.sum("_size").alias("_words"))
    totals = per_range.groupBy(*by).agg(F.sum("_words").alias("source_size"))
    weighted = totals.join(
        weights.select(
            F.coalesce(F.col(source).cast("string"), F.lit("")).alias("_source"),
            F.col(source).isNull().alias("_none"),
            F.col("weight").cast("double"),
        ),
        by,
    )
    sources = written(weighted, "mixing")
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = fill_targets(sources, share * words, max_epochs).select(*by, "source_size", "target")
    targets = targets.withColumn(
        "_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("_part", F.round(F.col("target") - F.col("_whole") * F.col("source_size")).cast("long"))

    def crossing(rows: DataFrame, order: list[str], words: str) -> DataFrame:
        """The row of each source in which the running sum reaches ``_part``;
        ``_part`` becomes what is still missing there."""
        running = F.sum(words).over(Window.partitionBy(*by).orderBy(*order))
        summed = rows.withColumn("_before", running - F.col(words))
        return summed.filter(
            (F.col("_before") < F.col("_part")) & (F.col("_part") <= F.col("_before") + F.col(words))
        ).withColumn("_part", F.col("_part") - F.col("_before"))

    # first the range that holds the cut, then the document within that range
    ranges = crossing(per_range.join(targets, by), ["_range"], "_words").select(*by, "_range", "_part")
    inside = sized.join(ranges, [*by, "_range"]).groupBy(*by, "_place", "_key", "_part").agg(
        F.sum("_size").alias("_words")
    )
    cuts = crossing(inside, ["_place", "_key"], "_words").select(
        *by, F.struct("_place", "_key").alias("_cut"), (F.col("_part") / F.col("_words")).alias("_share")
    )
    plan = written(targets.join(cuts, by, "left"), "mixing")

    at = F.struct(place.alias("_place"), F.col(key).alias("_key"))
    amount = F.coalesce(F.col(size), F.lit(0)).cast("long")
    share_taken = F.round("_share") if whole else F.col("_share")
    extra = (
        F.when(F.col("_cut").isNull(), 0)
        .when(at < F.col("_cut"), amount)
        .when(at == F.col("_cut"), F.round(amount * share_taken))
        .otherwise(0)
    )
    named = docs.drop("source_size", "target", "taken")
    on = (F.coalesce(named[source].cast("string"), F.lit("")) == plan["_source"]) & (
        named[source].isNull() == plan["_none"]
    )
    return (
        named.join(plan, on, "left")
        .withColumn("taken", (F.col("_whole") * amount + extra).cast("long"))
        .drop("_source", "_none", "_whole", "_part", "_cut", "_share")
    )


def repeated(mixed: DataFrame, text: str = "text", size: str = "size") -> DataFrame:
    """Write the mix out: each document once per repetition.

    A document taken for ``taken`` words comes in whole copies of ``size``
    words and, if words remain, one copy cut after them.
    """
    whole = F.when(F.col(size) > 0, F.floor(F.col("taken") / F.col(size))).otherwise(0)
    rest = F.when(F.col(size) > 0, F.col("taken") % F.col(size)).otherwise(0).cast("int")
    copies = F.concat(
        F.array_repeat(F.lit(0), whole.cast("int")), F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<int>"))
    )
    pieces = F.split(F.col(text), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    skipped = F.when(F.col(text).rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.concat_ws("", F.slice(pieces, F.lit(1), F.col("_words") + skipped))
    return (
        mixed.withColumn("_words", F.explode(copies))
        .withColumn(text, F.when(F.col("_words") == 0, F.col(text)).otherwise(cut))
        .drop("_words")
    )
