"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key, divided by its quality weight
(Efraimidis-Spirakis).  Within a source, documents in the order of their keys
are a weighted random order, so taking them until the source's word budget is
met is a weighted sample.  A budget above the source's size first takes whole
epochs, and the order only decides who is taken once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumtone.llm.stages import written

WORD = r"[^\x20\x09-\x0D]+"
#: Characters that prose has few of; their share lowers a document's weight.
MARKS = "#$%&*|!<>{}[]=^~_\\"


def quality_weight(text: Column) -> Column:
    """A weight from 0.05 to 1: the share of a text's characters that are no marks, to the fourth power."""
    plain = F.length(F.translate(text, MARKS, "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.05), F.coalesce(F.pow(plain, F.lit(4.0)), F.lit(0.05)))


def key_bin(key: Column, docs: Column) -> Column:
    """The bin of a key among those of `docs` documents, in the order of the keys.

    Bins are even in the key's logarithm.  Whatever the weights, a bin then
    expects less than the square root of `docs`: the logarithm of an
    exponential key has a density of at most 1/e, and its weight only shifts it.
    """
    return F.floor(F.log(F.greatest(key, F.lit(1e-300))) * F.ceil(F.sqrt(docs)))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: int) -> DataFrame:
    """Word targets of the sources in `sizes` (source, source_size, ...).

    Sources by code point, null last, get `weights` in turn.  Together the
    targets are `share` times all words; none is above `epochs` times its
    source's size, and what that cuts off goes to the others by weight.  The
    common level of target per weight follows from running sums over the
    sources in the order in which they meet their limit.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(epochs))
    ordered = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", weight)
        .withColumn("met", F.coalesce(F.sum(limit).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share)) - F.col("met")) / F.col("open"))
        # It rises as long as sources are cut off at their limits, and falls again after the last of them.
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)))
        .drop("weight", "met", "open", "level")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    epochs: int = 2,
    seed: int = 17,
    weight: Column | None = None,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    carry: Sequence[str] = (),
) -> DataFrame:
    """How many words of each document a mix takes, repeats counted.

    Returns one row per row of `docs`: the id, the columns named in `carry`,
    size (words), source_size, target (words that its source should give) and
    taken (0, 1, 2, ... up to `epochs` times the size).  Documents are taken whole; the last one goes in
    if that brings the source nearer to its target.

    Null and empty texts have size 0 and are taken 0 times over.  A null
    source is a source of its own.  Rows that repeat an id and text are taken
    one by one, in a fixed order.  The draw depends only on id, text and seed,
    so reruns agree, and texts with equal or null ids draw on their own.  An
    empty table gives an empty result.

    A source is never gathered in one task.  Its keys are spread over bins;
    sums of the bins give each bin's place in the order, and running sums stay
    within a bin.
    """
    key = F.struct(F.col(id), F.col("size"), *carry)
    # Empty texts are never taken; a number of their own keeps those with equal ids out of one bin.
    own = F.when(F.coalesce(F.length(F.col(text)), F.lit(0)) == 0, F.monotonically_increasing_id())
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id), F.col(text), own), 11) + 0.5) / F.lit(float(1 << 53))
    drawn = written(
        docs.select(
            F.col(id),
            *carry,
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            (quality_weight(F.col(text)) if weight is None else weight).alias("weight"),
            draw.alias("draw"),
        ).select(id, *carry, "source", "size", "weight", (-F.log("draw") / F.col("weight")).alias("key")),
        "mixing",
    )
    sources = drawn.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    sources = source_targets(sources, weights, share, epochs)
    sources = sources.withColumn("passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
    binned = drawn.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        "d.*", "source_size", "target", "passes",
        key_bin(F.col("key"), F.col("docs")).alias("bin"),
    )
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (
        binned.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
        .select("source", "bin", F.coalesce(F.sum("bin_size").over(before), F.lit(0)).alias("bin_start"))
    )
    within = Window.partitionBy("source", "bin").orderBy("key", key).rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("bin_start") + F.col("in_bin")
    more = end - F.col("size") / 2 <= F.col("target") - F.col("passes") * F.col("source_size")
    return (
        binned.withColumn("in_bin", F.sum("size").over(within)).alias("b")
        .join(bins.alias("o"), F.col("b.source").eqNullSafe(F.col("o.source")) & (F.col("b.bin") == F.col("o.bin")))
        .select(
            F.col(id), *carry, "size", "source_size", "target",
            (F.col("size") * (F.col("passes") + F.when(more & (F.col("passes") < epochs), 1).otherwise(0))).cast("long").alias("taken"),
        )
    )
