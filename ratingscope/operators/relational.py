"""Relational building blocks shared by the jobs.

Each function takes and returns DataFrames and is written so that Catalyst
plans it with partial (map-side) aggregation, bounded top-k and pushed-down
filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions.text import col_of
from ratingscope.session import cut_lineage


def average_by(df: DataFrame, key: str | Sequence[str], value: str,
               avg_name: str = "avg_value", count_name: str | None = None) -> DataFrame:
    """Mean of the non-null ``value`` per key, keys with no value left out.

    The aggregation is partial: every task reduces its rows to one
    (sum, count) per key before the shuffle, so a key holding a large share
    of all rows moves only one record per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counted = count_name or "__rated"
    out = (df.groupBy(*keys)
           .agg(F.avg(value).alias(avg_name), F.count(value).alias(counted))
           .where(F.col(counted) > 0))
    return out if count_name else out.drop(counted)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based position.

    ``order`` must be a total order (end it with a unique key) so the result
    is deterministic; ties never extend ``k``. The limit is planned as
    ``TakeOrderedAndProject`` (a bounded heap per task), and the ranking
    window then runs over at most ``k`` rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with their 1-based position.

    Planned with a partial ``WindowGroupLimit`` before the shuffle, so each
    task forwards at most ``k`` rows per group even when one group is huge.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w).cast("bigint"))
            .where(F.col(rank_name) <= k))


def first_record_per_key(df: DataFrame, key: str, order: Sequence[str],
                         payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` columns, nulls first.

    Expressed as ``min(struct(...))``, an ordinary aggregate with map-side
    combining, rather than a ranking window that would sort every row of a
    key in one task.
    """
    payload = [c for c in (payload or []) if c not in order]
    fields = list(order) + payload
    picked = df.groupBy(key).agg(F.min(F.struct(*fields)).alias("__first"))
    return picked.select(key, *[F.col("__first")[c].alias(c) for c in fields])


def union_tagged(tag_column: str = "source", **frames: DataFrame) -> DataFrame:
    """Concatenate differently shaped frames, marking each row's origin."""
    out = None
    for tag, frame in frames.items():
        tagged = frame.select(F.lit(tag).alias(tag_column), *frame.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def sorted_bag(columns: Sequence[str], alias: str) -> Column:
    """Aggregate expression: the group's rows as a sorted array of structs."""
    return F.sort_array(F.collect_list(F.struct(*columns))).alias(alias)


def cogroup(left: DataFrame, right: DataFrame, key: str, left_bag: str, right_bag: str,
            how: str = "full") -> DataFrame:
    """One row per key with the bag of each side's rows.

    ``how="full"`` keeps keys of either side (missing side: empty array);
    ``how="left"`` keeps keys that occur on the left. Keys compare with plain
    equality, so null keys of the two sides never meet.
    """
    lb = left.groupBy(key).agg(sorted_bag(left.columns, left_bag))
    rb = right.groupBy(key).agg(sorted_bag(right.columns, right_bag))
    joined = lb.join(rb, key, how)
    return joined.select(
        key,
        F.coalesce(F.col(left_bag), F.array().cast(lb.schema[left_bag].dataType)).alias(left_bag),
        F.coalesce(F.col(right_bag), F.array().cast(rb.schema[right_bag].dataType)).alias(right_bag),
    )


def flatten_bags(groups: DataFrame, left_bag: str, right_bag: str) -> DataFrame:
    """Each group's left rows paired with each of its right rows, as two struct columns named ``left`` and ``right``.

    A group with an empty bag gives no rows, so flattening a cogroup is the
    inner join of its two sides.
    """
    return (groups.select(F.explode(left_bag).alias("left"), right_bag)
            .select("left", F.explode(right_bag).alias("right")))


def contains_text(column: str | Column, text: str) -> Column:
    """Case-sensitive literal substring test; null never matches."""
    return col_of(column).contains(text)


def dense_index(values: DataFrame, column: str, index_name: str = "position") -> DataFrame:
    """Assign the distinct values of ``column`` the positions 0..n-1 in ascending order.

    The distinct values are range-partitioned and sorted; within a task the
    position is the row number carried by ``monotonically_increasing_id``
    and across tasks an offset from the per-task counts (one row per task, a
    bounded broadcast). The numbered values are checkpointed so every later
    use sees the same assignment.
    """
    ordered = (values.select(column).where(F.col(column).isNotNull()).distinct()
               .repartitionByRange(column).sortWithinPartitions(column))
    tagged = ordered.select(column, F.monotonically_increasing_id().alias("__mid"))
    tagged = tagged.select(column, F.shiftright("__mid", 33).alias("__part"),
                           (F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))).alias("__local"))
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__part", (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n"))
                            .alias("__offset"))
    return (tagged.join(F.broadcast(offsets), "__part")
            .select(column, (F.col("__offset") + F.col("__local")).alias(index_name)))
