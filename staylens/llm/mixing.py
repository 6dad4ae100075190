"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. Its documents are all taken as many whole times
as fit into the target. The rest comes from a sample: each document draws a random number,
whose odds are divided by the odds of its inclusion, and the documents with the smallest
ratios are taken until their words fill what is left of the target, passing over those that are
larger than what is left. One more document, the one closest in size, may close the last gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SOURCE_WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
RATIO_BINS = 4096
TYPICAL_WORDS = 256


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target`` to rows of (source, source_size, weight).

    The targets sum to ``share`` of all sizes and are in proportion to the weights, but none is
    above ``most`` times its source's size; what a source can't take goes to the others by weight.
    """
    if not 0 <= share <= most:
        raise ValueError("share must lie between 0 and the most copies of a document")
    # Sources reach their limit in this order; the level is what one unit of weight gets once
    # all sources before this one have reached theirs.
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    limit = F.col("source_size") * most
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    return (
        sources.withColumn("_level", level)
        .withColumn("_final", F.min(F.when(F.col("_level") * F.col("weight") <= limit, F.struct(F.col("source_size") / F.col("weight"), "_level"))).over(everything)["_level"])
        .withColumn("target", F.least(limit, F.coalesce(F.col("_final") * F.col("weight"), limit)).cast("double"))
        .drop("_level", "_final")
    )


def _taken_in_order(drawn: DataFrame) -> DataFrame:
    """Adds ``_sampled``: whether a row and all before it in its source's ranking fit into ``_left``."""
    # Running totals come from the bins first, so a source that holds most rows is still spread out.
    bins = drawn.groupBy("_source", "_bin").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("_source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select(
        F.col("_source").alias("_of"), F.col("_bin").alias("_in"), F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before")
    )
    in_bin = Window.partitionBy("_source", "_bin").orderBy("_ratio", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return (
        drawn.join(bins, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_bin") == F.col("_in")))
        .withColumn("_sampled", (F.col("_before") + F.sum("size").over(in_bin) <= F.col("_left")) & (F.col("size") > 0))
        .drop("_of", "_in", "_before")
    )


def take_by_targets(sized: DataFrame, targets: DataFrame, seed: int = 7, preference: Column | None = None) -> DataFrame:
    """Adds ``copies``, how often each row of (doc_id, source, size, ...) is taken.

    ``targets`` has source, source_size and target. ``preference`` multiplies a document's odds
    of being in the sample; without it, all documents of a source have the same odds, which differ
    between sources. The result depends on the rows and the seed alone. Documents without words
    get the whole copies of their source. Both inputs are read more than once.
    """
    rest = F.col("target") - F.col("_whole") * F.col("source_size")
    plan = (
        targets.withColumn("_whole", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
        .withColumn("_rest", F.greatest(rest, F.lit(0.0)))
        .select(F.col("source").alias("_source"), "source_size", "target", "_whole", "_rest")
    )
    share = F.least(F.greatest(F.col("_rest") / F.greatest("source_size", F.lit(1)), F.lit(1e-12)), F.lit(1 - 1e-12))
    luck = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 12) + 0.5) / float(1 << 52)
    # Rows are binned by their own odds: those of inclusion would send all of a source to one bin where next to nothing is left.
    odds = luck / (1 - luck) / (F.lit(1.0) if preference is None else preference)
    drawn = (
        sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .withColumns({"_ratio": odds / (share / (1 - share)), "_bin": F.floor(odds / (1 + odds) * RATIO_BINS)})
    )
    # What doesn't fit into the rest of a target is passed over, and the smaller documents after it are tried again.
    tried, ranked = drawn.withColumn("_left", F.col("_rest")), None
    while True:
        tried = _taken_in_order(tried).checkpoint()
        got = tried.groupBy("_source").agg(F.sum(F.when(F.col("_sampled"), F.col("size")).otherwise(0)).alias("_got"))
        tried = tried.join(got.withColumnRenamed("_source", "_of"), F.col("_source").eqNullSafe(F.col("_of")))
        tried = tried.withColumn("_left", F.col("_left") - F.col("_got")).drop("_of", "_got")
        fits = ~F.col("_sampled") & (F.col("size") > 0) & (F.col("size") <= F.col("_left"))
        settled = tried.where(~fits)
        ranked = settled if ranked is None else ranked.union(settled)
        tried = tried.where(fits).drop("_sampled")
        if tried.isEmpty():
            break
    ranked = ranked.drop("_left")
    gaps = ranked.groupBy("_source", "_rest").agg(F.coalesce(F.sum(F.when(F.col("_sampled"), F.col("size"))), F.lit(0)).alias("_got"))
    gaps = gaps.select(F.col("_source").alias("_of"), (F.col("_rest") - F.col("_got")).alias("_gap"))
    open_rows = ranked.where(~F.col("_sampled") & (F.col("size") > 0)).join(gaps, F.col("_source").eqNullSafe(F.col("_of")))
    closing = (
        open_rows.where(F.abs(F.col("size") - F.col("_gap")) < F.col("_gap"))
        .groupBy("_of")
        .agg(F.min(F.struct(F.abs(F.col("size") - F.col("_gap")).alias("off"), "_ratio", "doc_id")).alias("_last"))
    )
    last = F.coalesce((F.col("_last._ratio") == F.col("_ratio")) & F.col("_last.doc_id").eqNullSafe(F.col("doc_id")), F.lit(False))
    return ranked.join(closing, F.col("_source").eqNullSafe(F.col("_of")), "left").withColumn(
        "copies", F.col("_whole") + (F.col("_sampled") | (last & (F.col("size") > 0))).cast("int")
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple = SOURCE_WEIGHTS,
    share: float = SHARE,
    most: int = MOST_COPIES,
    seed: int = 7,
) -> DataFrame:
    """How many words of each document a mix takes.

    Columns: doc_id, size, source_size, target, taken, copies and text_id, which is xxhash64 of the text and tells
    rows with the same doc_id apart.

    ``weights`` go to the sources in code-point order, NULL last, and repeat. A size is the number
    of words between ASCII white space; a NULL text has none. The odds of a document to be in a source's
    sample grow with the square root of its size, as long texts teach more about context. An empty table gives an empty result.
    Sizes are stored in the checkpoint folder, so texts are read once.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    sized = documents.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("text_id")).checkpoint()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    )
    taken = take_by_targets(sized, source_targets(sources, share, most), seed, F.sqrt(F.greatest("size", F.lit(1)) / TYPICAL_WORDS))
    words = (F.col("copies") * F.col("size")).alias("taken")
    return taken.select("doc_id", "size", "source_size", "target", words, "copies", "text_id")


def mixed_documents(documents: DataFrame, **mix) -> DataFrame:
    """The rows of ``documents`` as often as ``mix_sources`` takes them, with the same columns."""
    taken = mix_sources(documents, **mix).groupBy("doc_id", "text_id").agg(F.max("copies").cast("int").alias("_copies"))
    taken = taken.where("_copies > 0").select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text"), "_copies")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text"))
    repeated = documents.join(taken, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return repeated.select(documents.columns)
