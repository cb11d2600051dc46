"""Mix sources to target weights: how many words of each document a training mix takes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratalog.llm.tables import work_table

WORD = r"[^\x20\x09-\x0D]+"

#: The random key's leading bits that number its range within a source (2^12 ranges).
#: Running sums need one range in one task.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Each source's target in words, from its total ``source_size`` (one row a ``_source``).

    Sources in code-point order (null last) weigh ``weights``, repeating. They share
    ``share`` times all words by weight. No target exceeds ``max_epochs`` times its
    source; what is cut off there goes to the others by weight, until none exceeds it.

    With sources in ascending order of limit over weight, the limited ones come first,
    so running sums find them: a source is limited if an even share of what the earlier
    ones leave over reaches its limit. The table has one row a source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size") * float(max_epochs)
    ranked = (sizes.withColumn("_weight", weight).withColumn("_ratio", limit / F.col("_weight"))
              .withColumn("_left", F.sum("source_size").over(everything) * float(share)
                          - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
              .withColumn("_level", F.col("_left") / F.sum("_weight").over(after)))
    # Levels only fall from the first source that isn't limited on, so it has the highest.
    open_level = F.max(F.when(F.col("_level") < F.col("_ratio"), F.col("_level"))).over(everything)
    return (ranked.withColumn("_open", open_level)
            .select("_source", "source_size", F.when(F.col("_level") >= F.col("_ratio"), limit)
                    .otherwise(F.least(limit, F.col("_open") * F.col("_weight"))).alias("target")))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17, range_bits: int = RANGE_BITS) -> DataFrame:
    """How many words the mix takes of every document.

    ``documents`` has ``doc_id``, ``source`` and ``text``. Documents of a source stand in
    the order of a random key, a hash of ``seed``, id and text. The mix goes round this
    order until the source's target (see :func:`source_targets`) is met, to the word: so
    every document is taken a whole number of times, those before the cut once more, and
    the one at the cut in part. A source's ranges of the key are summed first; only then
    do running sums go through single ranges, so a hot source is spread over many tasks.

    Returns ``doc_id, row_id, source, size, source_size, target, taken``, one row a
    document; ``row_id`` is a hash of id and text.
    A null text has size 0. Repeated rows are documents of their own; equal ones may
    swap places. Null sources form one source. An empty table gives an empty result.
    """
    # A null source has a key of its own, so that plain joins and windows keep it.
    source_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    sized = (documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              source_key.alias("_source"), F.xxhash64("doc_id", "text").alias("row_id"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("_key"))
             .withColumn("_range", F.shiftrightunsigned("_key", 64 - range_bits)))
    sized = work_table(sized, "mix-sizes")
    ranges = sized.groupBy("_source", "_range").agg(F.sum("size").alias("_size"), F.min("source").alias("source"))
    sources = ranges.groupBy("_source").agg(F.sum("_size").alias("source_size"), F.min("source").alias("source"))
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranges.select("_source", "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
               .join(source_targets(sources, weights, share, max_epochs), "_source"))
    inside = (Window.partitionBy("_source", "_range").orderBy("_key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    rounds = F.floor(F.col("target") / F.col("source_size"))
    rest = F.round(F.col("target") - rounds * F.col("source_size")).cast("long")
    partly = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before") - F.col("_inside")))
    return (sized.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(offsets, ["_source", "_range"])
            .select("doc_id", "row_id", "source", "size", "source_size", "target",
                    F.when(F.col("size") == 0, F.lit(0)).otherwise(rounds * F.col("size") + partly)
                    .cast("long").alias("taken")))


def mixed_documents(documents: DataFrame, **options: float) -> DataFrame:
    """``documents`` as the mix repeats and leaves them out, all columns kept.

    Documents stay whole: the one at a source's cut is there once more if at least half of
    it fits. ``options`` are those of :func:`mix_sources`. Rows that repeat id and text are
    all taken as often as the one that is taken most.
    """
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = (mix_sources(documents, **options).where("taken > 0").select("row_id", copies.alias("copies"))
             .groupBy("row_id").agg(F.max("copies").alias("copies")).where("copies > 0"))
    rows = documents.select(F.xxhash64("doc_id", "text").alias("row_id"), F.struct(*[f"`{c}`" for c in documents.columns]).alias("row"))
    return rows.join(taken, "row_id").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
