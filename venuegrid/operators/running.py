"""Running aggregates over an order, spread over many tasks however large a group is."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuegrid.session import require_checkpoint_dir

#: How the totals of two stretches of rows combine; a null stands for no rows.
COMBINE: dict[Callable, Callable[[Column, Column], Column]] = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.bit_xor: lambda a, b: F.coalesce(a.bitwiseXOR(b), a, b),
    F.min: F.least,
    F.max: F.greatest,
}


def running(df: DataFrame, within: str, order: Sequence[str], totals: Mapping[str, tuple[Callable, Column]], before: bool = False) -> DataFrame:
    """``df`` with running totals in ``order`` among the rows equal in ``within``.

    ``totals`` maps each new column to (aggregate, column), with an aggregate
    of ``COMBINE``. A row counts towards its own totals unless ``before`` is
    set. Rows are range-partitioned by their order and totalled inside each
    partition; a group cut by partition borders carries its totals over. Each
    border cuts one group, which bounds the totals that are broadcast.
    ``within`` must hold no nulls.
    """
    require_checkpoint_dir(df.sparkSession)
    placed = df.repartitionByRange(within, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    so_far = Window.partitionBy(within, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    earlier = Window.partitionBy(within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(within, "_part").agg(*[kind(c).alias(name) for name, (kind, c) in totals.items()])
    carried = parts.select(within, "_part", F.count(F.lit(1)).over(earlier).alias("_earlier"), *[kind(name).over(earlier).alias(f"_{name}") for name, (kind, _) in totals.items()])
    carried = F.broadcast(carried.filter("_earlier > 0"))
    summed = placed.select("*", *[kind(c).over(so_far).alias(name) for name, (kind, c) in totals.items()])
    return summed.join(carried, [within, "_part"], "left").select(
        *df.columns, *[COMBINE[kind](F.col(name), F.col(f"_{name}")).alias(name) for name, (kind, _) in totals.items()])
