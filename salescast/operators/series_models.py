"""A table of forecast models, one per series, that follows the sales feed.

Three tables stand below one folder: ``records`` (the latest record per key, by week),
``years`` (what each year adds to the model of a series) and ``models``. New records
change the models through the years they touch: only these are computed again, from their
weeks and those of the year before, however long the history is. Sums are exact decimals, so
an updated model equals one that is built at once.

Every step replaces whole partitions by what ``records`` holds. So the same records
change nothing when they come again, and an update that was stopped is completed by
repeating it with the same ``update_id``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.columns import MONEY
from salescast.operators.current import latest_per_key
from salescast.operators.series import SEASON, SERIES
from salescast.sources.schemas import SALES_SCHEMA
from salescast.sources.tables import _nullable
from salescast.sources.tables_io import (
    STORE_BUCKETS,
    path_exists,
    read_week_buckets,
    upsert_week_buckets,
    write_partitions,
    write_table,
    written_weeks,
)

YEAR_BACK = 7 * SEASON
#: Days after a changed amount on which a change, or the one a week before it, uses that amount.
REACH = [0, 7, YEAR_BACK, YEAR_BACK + 7]
_SCHEMA = _nullable(SALES_SCHEMA)


def yearly_parts(current: DataFrame) -> DataFrame:
    """What each year of each series adds to its model.

    A change is the amount less that of 364 days earlier; a link is a change with one seven
    days before it. Years whose amounts have all been withdrawn keep a row of zeros, which
    replaces what they held before.
    """
    in_order = Window.partitionBy(*SERIES).orderBy(F.unix_date("date"))

    def back(column: str, days: int) -> Column:
        return F.max(column).over(in_order.rangeBetween(-days, -days))

    rows = (current.select(*SERIES, "date", F.when(F.col("weekly_sales") > 0, F.col("weekly_sales").cast(MONEY)).alias("y"))
            .withColumn("w", F.col("y") - back("y", YEAR_BACK)).withColumn("v", back("w", 7)))
    link, day = F.col("w").isNotNull() & F.col("v").isNotNull(), F.when(F.col("y").isNotNull(), F.col("date"))

    def total(product: Column) -> Column:
        return F.coalesce(F.sum(product), F.lit(0).cast("decimal(38,4)"))

    return rows.groupBy(*SERIES, F.year("date").alias("year")).agg(
        F.count("y").alias("n_weeks"), F.max(day).alias("last_date"), F.max_by("w", day).alias("last_change"),
        F.count(F.when(link, 1)).alias("n_links"), total(F.col("w") * F.col("w")).alias("squares"),
        total(F.when(link, F.col("w") * F.col("w"))).alias("ww"), total(F.col("w") * F.col("v")).alias("wv"),
        total(F.when(link, F.col("v") * F.col("v"))).alias("vv"))


def models_from_parts(parts: DataFrame) -> DataFrame:
    """One model per series with amounts: the slope ``phi`` of each change on that of the
    week before, and the variance of what it leaves."""
    sums = parts.groupBy(*SERIES).agg(
        F.sum("n_weeks").alias("n_weeks"), F.max("last_date").alias("last_date"),
        F.max_by("last_change", "last_date").cast("double").alias("last_change"), F.sum("n_links").alias("n_links"),
        *(F.sum(c).cast("double").alias(c) for c in ("squares", "ww", "wv", "vv"))).where("n_weeks > 0")
    left = F.greatest(F.expr("ww - 2 * phi * wv + phi * phi * vv"), F.lit(0.0))
    return (sums.withColumn("phi", F.expr("wv / nullif(squares, 0D)"))
            .withColumn("variance", F.when(F.col("phi").isNotNull() & (F.col("n_links") >= 2), left / F.col("n_links")))
            .select(*SERIES, "n_weeks", "last_date", "last_change", "n_links", "phi", "variance"))


def update_models(spark: SparkSession, folder: str, records: DataFrame, update_id: str,
                  store_buckets: int = STORE_BUCKETS) -> DataFrame:
    """Bring new, late and corrected ``records`` into the models below ``folder``.

    The first call builds the tables. ``update_id`` names these records; repeat a stopped
    update under the same name. Returns the written models.
    """
    merged = upsert_week_buckets(spark, f"{folder}/records", f"{folder}/staging-{update_id}", records, _SCHEMA, latest_per_key, store_buckets)
    touched = written_weeks(spark, merged).select(F.explode(F.array(*(F.date_add("date", d) for d in REACH))).alias("date"))
    years = [r.year for r in touched.select(F.year("date").alias("year")).distinct().collect()]
    if years:
        first = [F.make_date(F.lit(y), F.lit(1), F.lit(1)) for y in years]
        needed = reduce(or_, (F.col("date").between(F.date_sub(d, max(REACH)), F.make_date(F.lit(y), F.lit(12), F.lit(31)))
                              for y, d in zip(years, first)))
        current = read_week_buckets(spark, f"{folder}/records", _SCHEMA).where(needed)
        write_partitions(yearly_parts(current).where(F.col("year").isin(years)), f"{folder}/years", ["year"])
    if path_exists(spark, f"{folder}/years"):
        parts = spark.read.parquet(f"{folder}/years")
    else:
        parts = yearly_parts(spark.createDataFrame([], _SCHEMA))
    write_table(models_from_parts(parts), f"{folder}/models")
    return spark.read.parquet(f"{folder}/models")
