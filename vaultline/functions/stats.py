"""Distributed statistics that Spark has no single built-in for.

* ``exact_quantiles``: linear-interpolated quantiles per group (the
  ``percentile_cont`` definition) from a range-partitioned sort, so no group,
  however large, is handled by one task; ``exact_quantiles_from_histogram``
  for pre-aggregated value counts.
* ``global_rank`` / ``global_ntile`` / ``global_quantiles``: ranks, tiles
  and quantiles over a whole table without a single-partition window.  The table is range-sorted across many tasks, each row gets its
  position inside its partition, and per-partition offsets (one small row
  per partition) turn those into global ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other (NULL is a group of its own)."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how) if keys else attach_one_row(left, r)
    return out.drop(*[f"__r_{k}" for k in keys])


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row result (a global aggregate) to every row.

    The aggregate is computed first and its values become typed literals:
    a handful of scalars reach the driver, and the main plan needs no join.
    """
    row = one_row.first()
    values = row.asDict() if row is not None else {f.name: None for f in one_row.schema.fields}
    return df.withColumns({f.name: F.lit(values[f.name]).cast(f.dataType) for f in one_row.schema.fields})


def value_histogram(df: DataFrame, keys: list[str], value: Column | str, name: str = "v") -> DataFrame:
    """(keys..., v, c): how often each non-NULL value occurs per group."""
    v = F.col(value) if isinstance(value, str) else value
    return df.select(*keys, v.cast("double").alias(name)).where(F.col(name).isNotNull()).groupBy(
        *keys, name).agg(F.count("*").alias("c"))


def _covers(rank: Column) -> Column:
    """The histogram row whose values occupy the 0-based position ``rank``."""
    return (F.col("cum") - F.col("c") <= rank) & (rank < F.col("cum"))


def exact_quantiles_from_histogram(hist: DataFrame, keys: list[str], probs: dict[str, float]) -> DataFrame:
    """Quantiles per group from a (keys..., v, c) histogram of value counts.

    Suited to inputs whose values take few distinct values (processing
    times in milliseconds, whole-number scores): a group's histogram rows are
    ordered in one window task.
    """
    grp = Window.partitionBy(*keys)
    run = grp.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = hist.withColumn("cum", F.sum("c").over(run)).withColumn("n", F.sum("c").over(grp))
    aggs = []
    for name, p in probs.items():
        pos = (F.col("n") - 1) * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.max(F.when(_covers(lo), F.col("v"))).alias(f"__{name}_lo"),
            F.max(F.when(_covers(hi), F.col("v"))).alias(f"__{name}_hi"),
            F.max(pos - lo).alias(f"__{name}_f"),
        ]
    g = h.groupBy(*keys).agg(*aggs)
    return g.select(*keys, *_interpolated(probs))


def _interpolated(probs: dict[str, float]) -> list[Column]:
    return [(F.col(f"__{n}_lo") + F.col(f"__{n}_f") * (F.col(f"__{n}_hi") - F.col(f"__{n}_lo"))).alias(n)
            for n in probs]


def group_ranks(df: DataFrame, keys: list[str], order: list[Column], checkpoint: bool = True,
                tie_break: Column | None = None) -> DataFrame:
    """Add ``__rank`` (0-based position within its group in ``order``) and ``__n`` (group size).

    The table is range-partitioned on (group keys, order, ``tie_break``)
    across many tasks, so a group holding a third of all rows is split like
    any other data; a row's rank is its position in its partition plus the
    group's rows in earlier partitions, taken from one small row per
    (partition, group).  ``order`` must make rows unique within a group, or
    ties must not matter to the caller.
    """
    full = [*order, tie_break] if tie_break is not None else list(order)
    s = df.orderBy(*[F.asc_nulls_first(k) for k in keys], *full).withColumn("__mid", F.monotonically_increasing_id())
    if checkpoint:
        from vaultline.session import checkpoint_root

        checkpoint_root(df.sparkSession)
        s = s.checkpoint(eager=True)
    s = s.withColumn("__part", F.shiftright("__mid", 33))
    pg = s.groupBy("__part", *keys).agg(F.count("*").alias("__cnt"), F.min("__mid").alias("__first"))
    over_parts = Window.partitionBy(*keys).orderBy("__part")
    pg = pg.select("__part", *keys, "__first",
                   F.coalesce(F.sum("__cnt").over(over_parts.rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)).alias("__off"),
                   F.sum("__cnt").over(Window.partitionBy(*keys)).alias("__n"))
    r = null_safe_join(s, pg, ["__part", *keys])
    return r.withColumn("__rank", F.col("__off") + F.col("__mid") - F.col("__first")).drop(
        "__mid", "__part", "__off", "__first")


def exact_quantiles(df: DataFrame, keys: list[str], value: Column | str | None, probs: dict[str, float],
                    hist: DataFrame | None = None, checkpoint: bool = True) -> DataFrame:
    """Per group: ``{name: quantile}`` columns, linear interpolation between order statistics.

    Ranks come from ``group_ranks`` (a range-partitioned sort), so no group,
    however large, is handled by one task; only the rows at the needed ranks
    are aggregated.  With ``hist`` (a value-count histogram) the histogram
    method is used instead.
    """
    if hist is not None:
        return exact_quantiles_from_histogram(hist, keys, probs)
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(*keys, v.cast("double").alias("v")).where(F.col("v").isNotNull())
    r = group_ranks(vals, keys, [F.col("v")], checkpoint, tie_break=F.rand(29))
    aggs, wanted = [], None
    for name, p in probs.items():
        pos = (F.col("__n") - 1) * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        hit = (F.col("__rank") == lo) | (F.col("__rank") == hi)
        wanted = hit if wanted is None else wanted | hit
        aggs += [F.max(F.when(F.col("__rank") == lo, F.col("v"))).alias(f"__{name}_lo"),
                 F.max(F.when(F.col("__rank") == hi, F.col("v"))).alias(f"__{name}_hi"),
                 F.max(pos - lo).alias(f"__{name}_f")]
    g = r.where(wanted).groupBy(*keys).agg(*aggs)
    return g.select(*keys, *_interpolated(probs))


def neighbour(ranked: DataFrame, keys: list[str], cols: list[str], step: int, prefix: str) -> DataFrame:
    """Attach ``cols`` of the row ``step`` ranks away in the same group (lead for +1, lag for -1).

    An equi-join on (group keys, rank): every join key is unique, so no key
    is hot whatever the group sizes.
    """
    other = ranked.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                          (F.col("__rank") - step).alias("__k_rank"),
                          *[F.col(c).alias(f"{prefix}{c}") for c in cols])
    cond = F.col("__rank") == F.col("__k_rank")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__k_{k}"))
    return ranked.join(other, cond, "left").drop("__k_rank", *[f"__k_{k}" for k in keys])


def median_of(df: DataFrame, value: Column | str, name: str = "median") -> DataFrame:
    """One-row median (mean of the two middle values when the count is even)."""
    return exact_quantiles(df, [], value, {name: 0.5})


def global_rank(df: DataFrame, order: list[Column], checkpoint: bool = True) -> DataFrame:
    """Add ``__rank`` (0-based position in ``order`` over the whole table) and ``__n`` (row count).

    The table is range-partitioned by the sort across many tasks; each row's
    position inside its partition plus the row counts of the partitions
    before it (one small row per partition, broadcast) gives its global rank.
    The sorted table is checkpointed so positions and per-partition counts
    come from one materialised sort.  The order must be total.
    """
    s = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id())
    if checkpoint:
        from vaultline.session import checkpoint_root

        checkpoint_root(df.sparkSession)
        s = s.checkpoint(eager=True)
    s = s.withColumn("__part", F.shiftright("__mid", 33)).withColumn(
        "__local", F.col("__mid") - F.shiftleft(F.col("__part"), 33))
    counts = s.groupBy("__part").agg(F.count("*").alias("__cnt"))
    # One row per partition: the running total is small enough for a single-task window.
    offsets = counts.select(
        "__part",
        (F.sum("__cnt").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
        F.sum("__cnt").over(Window.partitionBy()).alias("__n"),
    ).fillna(0, ["__off"])
    r = s.join(F.broadcast(offsets), "__part")
    return r.withColumn("__rank", F.col("__off") + F.col("__local")).drop("__mid", "__part", "__local", "__off")


def global_ntile(df: DataFrame, order: list[Column], tiles: int, name: str, checkpoint: bool = True) -> DataFrame:
    """Add ``name`` = NTILE(tiles) over the whole table in ``order`` (earlier tiles one larger when uneven)."""
    r = global_rank(df, order, checkpoint)
    rank = F.col("__rank")
    base = F.floor(F.col("__n") / tiles)
    extra = F.col("__n") % tiles
    big = extra * (base + 1)
    tile = F.when(rank < big, F.floor(rank / (base + 1)) + 1).otherwise(
        extra + F.floor((rank - big) / F.greatest(base, F.lit(1))) + 1)
    return r.withColumn(name, tile.cast("int")).drop("__rank", "__n")


def global_quantiles(df: DataFrame, value: Column | str, probs: dict[str, float], checkpoint: bool = True) -> DataFrame:
    """One row of exact quantiles over the whole table (linear interpolation), from a distributed rank."""
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(v.cast("double").alias("v")).where(F.col("v").isNotNull())
    # A random second key spreads runs of equal values over several range partitions; the value at a
    # given rank does not depend on how ties are ordered, and the sort is materialised once.
    r = global_rank(vals, [F.col("v"), F.rand(17)], checkpoint)
    aggs = []
    for name, p in probs.items():
        pos = (F.col("__n") - 1) * F.lit(float(p))
        aggs += [F.max(F.when(F.col("__rank") == F.floor(pos), F.col("v"))).alias(f"__{name}_lo"),
                 F.max(F.when(F.col("__rank") == F.ceil(pos), F.col("v"))).alias(f"__{name}_hi"),
                 F.max(pos - F.floor(pos)).alias(f"__{name}_f")]
    g = r.agg(*aggs)
    return g.select(*[(F.col(f"__{n}_lo") + F.col(f"__{n}_f") * (F.col(f"__{n}_hi") - F.col(f"__{n}_lo"))).alias(n)
                      for n in probs])


def business_day_index(spark, start, end, holidays: DataFrame | None = None) -> DataFrame:
    """Calendar (date, bd_index): the running count of business days (weekdays not in ``holidays``)
    up to and including each date.  One row per calendar day of the range, so it is safe to broadcast."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
                                 .alias("date"))
    if holidays is not None:
        days = days.join(F.broadcast(holidays.select(F.col(holidays.columns[0]).cast("date").alias("date"),
                                                     F.lit(True).alias("__holiday")).distinct()), "date", "left")
    else:
        days = days.withColumn("__holiday", F.lit(None).cast("boolean"))
    is_bd = (~F.dayofweek("date").isin(1, 7)) & F.col("__holiday").isNull()
    # One row per day of the range: a single ordered window over it is small.
    run = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("date", F.sum(is_bd.cast("int")).over(run).alias("bd_index"))


def business_days_between(df: DataFrame, start_col: str, end_col: str, calendar: DataFrame,
                          name: str = "business_days") -> DataFrame:
    """Add ``name``: business days from ``start_col`` to ``end_col``, both ends included (prefix sums, two equi-joins)."""
    cal = F.broadcast(calendar)
    e = cal.select(F.col("date").alias("__e"), F.col("bd_index").alias("__ei"))
    # The day before a start date carries the count of business days strictly before it.
    prev = cal.select(F.date_add("date", 1).alias("__s"), F.col("bd_index").alias("__pi"))
    d = df.withColumn("__s", F.to_date(start_col)).withColumn("__e", F.to_date(end_col))
    j = d.join(e, "__e", "left").join(prev, "__s", "left")
    count = F.col("__ei") - F.coalesce(F.col("__pi"), F.lit(0))
    return j.withColumn(name, F.when(F.col("__e") >= F.col("__s"), count)).drop("__s", "__e", "__ei", "__pi")
