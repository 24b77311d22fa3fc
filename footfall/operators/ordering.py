"""Rankings and running totals for groups that are too large for one task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    last,
    lit,
    max_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from footfall.scratch import materialize
from footfall.session import get_shuffle_partitions

MAX_BANDS = 10_000


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_cols: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in the column ``rank``.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles only ``n`` rows per task.
    If ``n`` exceeds the threshold for that optimization, groups are first salted and limited per salt value.
    """

    def take_top_n(input_df: DataFrame, *salt: Column) -> DataFrame:
        window = Window.partitionBy(*group_cols, *salt).orderBy(*order_cols)
        return input_df.withColumn(rank, row_number().over(window)).filter(
            col(rank) <= n
        )

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = take_top_n(
            df, pmod(F.hash(*df.columns), lit(get_shuffle_partitions(spark)))
        )
    return take_top_n(df)


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, Column],
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add running sums per group, including the current row, without a window over a whole group.

    ``sums`` maps each output column name to the non-null expression to sum. If ``previous`` lists
    columns, the struct ``previous`` holds their values from the preceding row, and is null in a group's first row.
    ``group_cols``, which may be empty, and ``order_cols`` must be non-null and together form a unique key.

    Rows are range-partitioned and summed per partition. Only a group that spans a partition boundary
    needs an offset, so there are fewer offsets than partitions and they can be broadcast.
    """
    range_partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *group_cols, *order_cols
    )
    partitioned = materialize(
        range_partitioned.withColumns({"slice": spark_partition_id(), "whole": lit(0)})
    )
    group_cols = group_cols or ["whole"]
    partition_cols = ["slice", *group_cols]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    partition_aggs = []
    offset_cols = []
    output_cols = {}
    for name, value in sums.items():
        partition_aggs.append(F.sum(value).alias(name))
        offset_cols.append(F.sum(name).over(preceding_window).alias(name))
        output_cols[name] = F.sum(value).over(running_window) + coalesce(
            col("carry")[name], lit(0)
        )
    if previous:
        partition_aggs.append(
            max_by(struct(*previous), struct(*order_cols)).alias("previous")
        )
        offset_cols.append(last("previous").over(preceding_window).alias("previous"))
        output_cols["previous"] = coalesce(
            lag(struct(*previous)).over(partition_window), "carry.previous"
        )

    offsets = (
        partitioned.groupBy(partition_cols)
        .agg(*partition_aggs)
        .select(
            *partition_cols,
            struct(*offset_cols).alias("carry"),
            count("*").over(preceding_window).alias("earlier"),
        )
        .filter(col("earlier") > 0)
        .drop("earlier")
    )
    return (
        partitioned.join(broadcast(offsets), partition_cols, "left")
        .withColumns(output_cols)
        .drop("slice", "whole", "carry")
    )


def with_cumulative_totals(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Add the count and sum of the group's values less than or equal to each row's value, and the group totals.

    The columns are ``n_at_most``, ``sum_at_most``, ``n_all`` and ``sum_all``. The number of groups must be small
    and fixed, and values must be finite doubles. The input is scanned three times.

    Values are bucketed into bands at approximate quantiles and sorted only within their band. A value frequent
    enough to skew a band is itself a split point, and each split point gets its own band that needs no sorting.
    """
    n_bands = min(2 * get_shuffle_partitions(df.sparkSession), MAX_BANDS)
    quantiles = df.approxQuantile(
        value_col, [band / n_bands for band in range(1, n_bands)], 0.25 / n_bands
    ) or [0.0]
    splits = sorted(
        {
            -math.inf,
            *quantiles,
            *[math.nextafter(quantile, math.inf) for quantile in quantiles],
            math.inf,
        }
    )
    # Adding zero normalizes -0.0 to 0.0; Bucketizer would otherwise place it below 0.0.
    bucketed = Bucketizer(
        splits=[split + 0.0 for split in splits], inputCol=value_col, outputCol="band"
    ).transform(df.withColumn(value_col, col(value_col) + 0.0))

    group_window = Window.partitionBy(group_col)
    band_stats = bucketed.groupBy(group_col, "band").agg(
        count("*").alias("n"), F.sum(value_col).alias("sum")
    )
    totals = band_stats.select(
        group_col,
        "band",
        *[
            F.sum(name).over(group_window.orderBy("band")).alias(f"{name}_at_most")
            for name in ("n", "sum")
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_all") for name in ("n", "sum")],
    )
    salt = when(col(value_col).isin(quantiles), F.hash(*df.columns))
    band_window = Window.partitionBy(group_col, "band", "salt")
    running_window = band_window.orderBy(value_col)
    full_band_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_cols = {
        name: col(name)
        - (F.sum(term).over(full_band_window) - F.sum(term).over(running_window))
        for name, term in (("n_at_most", lit(1)), ("sum_at_most", col(value_col)))
    }
    joined = bucketed.join(broadcast(totals), [group_col, "band"]).withColumn(
        "salt", salt
    )
    return joined.withColumns(cumulative_cols).drop("band", "salt")
