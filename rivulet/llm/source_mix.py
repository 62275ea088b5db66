"""Mixing sources to target weights by weighted sampling without replacement.

Every document gets an exponential sampling key divided by its quality weight
(Efraimidis and Spirakis): taking documents by ascending key draws a weighted
sample, and any budget is met by a prefix of that order.  A source whose target
exceeds its size first gives whole epochs, then a prefix for the rest.

A prefix needs only the key where it ends.  Sizes are summed per source and
slice of the key range, the slice holding the end is found from those sums, and
only its documents are ordered.  Each document then compares its own key with
its source's end, so texts are never shuffled and a source of any size is read
by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.rows import BLANKS, documents, stored

#: Slices of the key range in which a source's sizes are summed.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for NULL."""
    blanks = F.regexp_replace(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), f"[{BLANKS}]+", " ")), "[^ ]+", "")
    return F.when(text.rlike(f"[^{BLANKS}]"), F.length(blanks) + 1).otherwise(0).cast("long")


def quality_weight(text: Column) -> Column:
    """From 0.1 to 1: the share of letters and white space in the text."""
    text = F.coalesce(text, F.lit(""))
    other = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.greatest(F.lit(0.1), 1 - F.coalesce(F.try_divide(other, F.length(text)), F.lit(0.0)))


def sampling_key(weight: Column, seed: int) -> Column:
    """In [0, 1), ascending with an exponential variable divided by ``weight``.
    The variable comes from a hash of id and text, so reruns agree."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 11)
    uniform = (bits.cast("double") + 0.5) / float(1 << 53)
    return 1 - F.pow(uniform, 1 / weight)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most_epochs: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in ascending order, NULL last, take ``weights`` in turn and share
    ``total_share`` of all sizes by weight.  No target exceeds ``most_epochs``
    times its source's size; what a source can't take is shared by the others.
    """
    # Below some level per weight every source gets weight * level, and above it
    # its maximum.  Sources reach their maximum in the order of most / weight.
    in_order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))  # one row per source
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
        "most", F.col("source_size") * float(most_epochs))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("budget", F.sum("source_size").over(everything) * float(total_share)).withColumn(
        "level", F.try_divide(F.col("budget") - F.coalesce(F.sum("most").over(filling), F.lit(0.0)),
                              F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))))
    # The first source that its share doesn't fill sets the level for all after it.
    free = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)
    return rows.select("source", "source_size", F.least("most", F.coalesce(free["level"] * F.col("weight"), "most")).alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5, most_epochs: float = 2,
        seed: int = 0) -> DataFrame:
    """``docs`` as the column ``doc`` with ``size`` (words), ``source_size``,
    its source's ``target`` and ``taken``, the words that the mix takes of the
    document, repeats counted.

    A document is taken once per whole epoch, and once more if its key lies
    before the end of its source's sample; the document at the end gives only
    the words still missing.  Rows equal in id and text share those.  NULL is a
    source of its own, and a document without words is taken with none.
    """
    source = F.col("source")
    sized = docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"),
                        sampling_key(quality_weight(F.col("text")), seed).alias("key"))
    keyed = stored(sized.select("source", "size", "key"), "sampling_keys").withColumn(
        "slice", F.floor(F.col("key") * SLICES))
    slices = stored(keyed.groupBy("source", "slice").agg(F.sum("size").alias("size")), "key_slices")
    sources = source_targets(slices.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, most_epochs)
    sources = sources.withColumn("target_words", F.round("target").cast("long")).withColumn(
        "epochs", F.coalesce(F.expr("try_divide(target_words, source_size)"), F.lit(0)).cast("long")).withColumn(
        "rest", F.col("target_words") - F.col("epochs") * F.col("source_size"))
    sources = stored(sources, "source_targets")

    ahead = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = _join(slices.withColumn("before", F.coalesce(F.sum("size").over(ahead), F.lit(0))), sources.select("source", "rest"))
    ends = ends.filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest")))
    last = keyed.join(ends.select(source.alias("of"), F.col("slice").alias("at"), "before", "rest"),
                      source.eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    last = last.groupBy("source", "key", "before", "rest").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    within = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    last = last.withColumn("missing", F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(within), F.lit(0)))
    last = last.filter((F.col("missing") > 0) & (F.col("missing") <= F.col("size"))).select(
        "source", F.col("key").alias("end"), F.floor(F.col("missing") / F.col("n")).alias("part"))
    decided = stored(_join(sources.drop("target_words", "rest"), last, "left"), "source_samples")

    extra = F.when(F.col("key") < F.col("end"), F.col("size")).when(F.col("key") == F.col("end"), F.col("part")).otherwise(0)
    return _join(sized, decided).select(
        "doc", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.coalesce(extra, F.lit(0))).alias("taken"))


def _join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Joins on ``source``, where NULL equals NULL."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each time that a
    document is taken.  The last document of a source's sample is cut after
    the words it gives."""
    whole = F.floor(F.col("taken") / F.col("size"))
    part = F.col("taken") - whole * F.col("size")
    times = F.concat(F.array_repeat(F.lit(-1).cast("long"), whole.cast("int")), F.filter(F.array(part), lambda n: n > 0))
    copies = mix(docs, **options).filter("taken > 0").select("doc", F.explode(times).alias("words"))
    text = F.col("doc.text")
    words = F.split(text, f"(?<=[^{BLANKS}])(?=[{BLANKS}])")  # each with the white space before it
    cut = F.when(F.col("words") < 0, text).otherwise(F.array_join(F.slice(words, 1, F.greatest("words", F.lit(1)).cast("int")), ""))
    return copies.select(F.col("doc").withField("text", cut).alias("doc")).select("doc.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mix(documents(spark, folder)).select("doc.doc_id", "size", "source_size", "target", "taken")
