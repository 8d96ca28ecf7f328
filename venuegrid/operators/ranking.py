"""Ordering helpers: first row per group and a distributed global rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuegrid.session import require_checkpoint_dir


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per group of ``keys``, the row that sorts first by ``order``.

    ``order`` lists never-null sort components, ascending. The winner is found
    with ``min(struct(order..., row))``: an aggregation, so rows are combined
    map-side before the shuffle and a hot key (a chain with a third of all
    rows) reaches its reducer as one partial row per map task instead of all
    its rows. Exact repeated rows tie on everything and collapse to one.
    """
    payload = [c for c in df.columns if c not in keys]
    ordered = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*payload).alias("_row"),
    )
    return (
        df.groupBy(*keys)
        .agg(F.min(ordered).alias("_best"))
        .select(*keys, "_best._row.*")
    )


def nulls_last(c: Column) -> Column:
    """Sort component that puts nulls after every value (ascending)."""
    return F.when(c.isNull(), F.lit(1)).otherwise(F.lit(0))


def newest_first(ts: Column) -> Column:
    """Sort component for a timestamp, newest first (pair it with ``nulls_last``)."""
    return F.coalesce(-F.unix_micros(ts), F.lit(0))


def global_rank(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    rank_col: str = "rank",
) -> DataFrame:
    """Add SQL ``RANK()`` over the whole DataFrame without a one-partition window.

    ``order`` lists (column, descending) pairs; nulls sort last on every key.
    rank = 1 + the number of rows that sort strictly before the row, so fully
    tied rows share a rank.

    Plan: count rows per distinct sort key (an aggregation, skew-safe); sort
    those keys with a range shuffle; checkpoint them so the partition layout is
    fixed; add a running count inside each partition and the total of all
    earlier partitions (a table with one row per partition, which is what is
    broadcast); join the ranks back on the sort key. Nothing is collected to
    the driver and no task sees more than its range.
    """
    require_checkpoint_dir(df.sparkSession)
    # The input is read twice (key counts, then the join back); materialise it once.
    df = df.checkpoint(eager=True)
    names = [c for c, _ in order]
    sort_cols = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in order]
    counts = df.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    local = counts.orderBy(*sort_cols).withColumn("_pid", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("_pid").orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, -1)
    running = local.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))

    totals = local.groupBy("_pid").agg(F.sum("_n").alias("_tot"))
    offsets = totals.select(
        "_pid",
        F.coalesce(
            F.sum("_tot").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    ranks = running.join(F.broadcast(offsets), "_pid").select(
        *[F.col(c).alias(f"_k_{c}") for c in names],
        (F.col("_off") + F.col("_before") + 1).alias(rank_col),
    )
    cond = [df[c].eqNullSafe(ranks[f"_k_{c}"]) for c in names]
    return df.join(ranks, cond, "inner").select(*[df[c] for c in df.columns], ranks[rank_col])
