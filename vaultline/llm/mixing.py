"""Mix sources to target weights by systematic sampling, with DataFrame operations only.

Every document of a source is expected in the mix the same number of times: the
source's target divided by its size.  The documents of a source are laid out in
order of size, each as long as its expected copies, and one random offset per
source shifts a grid of whole numbers over them; a document is taken once for
each number that falls on it.  Ordering by size makes each source's taken words
land near its target; of a few offsets drawn, the one that lands nearest is used,
which matters for sources of a few dozen documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.stats import group_ranks, null_safe_join
from vaultline.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
DRAWS = 16


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0,
                   max_copies: float = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code-point order, NULL last, take the weights in turn.  They
    share ``share`` of all sizes in proportion to weight; a target stops at
    ``max_copies`` times its source's size, and the others share the excess.
    All targets are then ``least(cap, level * weight)`` for one level: the
    largest level found when the sources with the lowest caps per weight are
    filled first.  The windows run over one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    cap = F.col("source_size") * float(max_copies)
    filled = Window.orderBy(cap / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    spent = F.coalesce(F.sum(cap).over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * float(share)
    levels = totals.withColumn("level", (total - spent) / open_weight)
    return levels.select("source", "source_size",
                         F.least(cap, F.max("level").over(everything) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, size: Column | None = None, id_column: str = "doc_id", source_column: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = 1.0, max_copies: int = MAX_COPIES,
                seed: int = 11) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, copies.

    ``size`` defaults to the number of words of ``text``.  A source without
    words has the target 0 and is not taken.  Rows without an id or source are
    mixed like others; repeated rows are rows of their own; an empty table gives
    an empty result.  The same rows and seed give the same mix.
    """
    checkpoint_root(docs.sparkSession)
    size = word_count(F.col("text")) if size is None else size
    # Three short columns per document, written once so that texts are read once.
    sized = docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                        size.alias("size")).checkpoint()
    spread = F.xxhash64("doc_id", F.lit(seed))
    ranked = group_ranks(sized, ["source"], [F.col("size"), spread, F.col("doc_id")])
    placed = null_safe_join(ranked, source_targets(sized, weights, share, max_copies), ["source"])
    expected = F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(max_copies)))

    def copies(offset: Column) -> Column:
        below, above = (F.floor((F.col("__rank") + k) * expected + offset) for k in (0, 1))
        # Rounding may add a copy where a document is taken max_copies times; it cannot be taken more often.
        return F.least(above - below, F.lit(max_copies))

    offsets = [F.pmod(F.xxhash64("source", F.lit(seed), F.lit(k)), F.lit(1 << 30)) / (1 << 30) for k in range(DRAWS)]
    missed = [F.struct(F.abs(F.sum(copies(x) * F.col("size")) - F.max("target")).alias("by"), F.max(x).alias("offset"))
              for x in offsets]
    nearest = placed.groupBy("source").agg(F.array_min(F.array(*missed))["offset"].alias("offset"))
    return null_safe_join(placed, nearest, ["source"]).select(
        "doc_id", "size", "source_size", "target", copies(F.col("offset")).cast("int").alias("copies"))


def document_mix(spark, data_dir: str) -> DataFrame:
    """The words that a mix of all sources, as large as the corpus, takes from each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"))
