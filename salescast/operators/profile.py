"""Table profiles: shapes, column profiles, numeric descriptions, box-plot
numbers, outliers and correlations.

Wide rows are turned into a long (column_name, value) table with
``unpivot`` so that one aggregation covers every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.operators.quantiles import approx_quantiles, quantiles_of, value_counts
from salescast.session import new_work_path

DESCRIBE_COLUMNS = ["store", "dept", "weekly_sales", "temperature", "fuel_price", "cpi",
                    "unemployment", "size"]
BOX_COLUMNS = ["weekly_sales", "temperature", "fuel_price", "cpi", "unemployment", "size"]
CORRELATION_COLUMNS = ["store", "dept", "weekly_sales", "is_holiday", "temperature",
                       "fuel_price", "cpi", "unemployment", "size"]


def long_values(df: DataFrame, columns: list[str], ids: list[str] | None = None) -> DataFrame:
    """Unpivot ``columns`` (cast to double) to (ids..., column_name, value)."""
    ids = ids or []
    wide = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot(ids, columns, "column_name", "value")


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """(table_name, n_rows, n_columns) of one table, repeats included."""
    return df.agg(F.count("*").alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = table_shape(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Type and present/missing counts of every column of one table, from a
    single aggregation."""
    counts = df.agg(F.count("*").alias("_n"), *[F.count(c).alias(c) for c in df.columns])
    meta = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    stacked = counts.select(
        "_n",
        F.inline(F.array(*[
            F.struct(F.lit(pos).alias("position"), F.lit(col).alias("column_name"),
                     F.lit(dtype).alias("data_type"), F.col(col).alias("n_non_null"))
            for pos, col, dtype in meta
        ])),
    )
    return stacked.select(
        F.lit(name).alias("table_name"), "column_name", F.col("position").cast("int"),
        "data_type", "n_non_null", (F.col("_n") - F.col("n_non_null")).alias("n_null"),
    )


def column_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = column_profile(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def _quartiles_wide(counts: DataFrame) -> DataFrame:
    """(column_name, n, p25, p50, p75) with exact quantiles."""
    found: dict[tuple[str, int], list[float]] = {}
    for r in quantiles_of(counts, [0.25, 0.5, 0.75]).collect():
        found.setdefault((r.column_name, r.n), []).append(r.quantile)
    return counts.sparkSession.createDataFrame(
        [(*column, *quartiles) for column, quartiles in found.items()],
        "column_name string, n long, p25 double, p50 double, p75 double")


def counts_of(merged: DataFrame, columns: list[str], counts: DataFrame | None = None) -> DataFrame:
    """How often each value of ``columns`` occurs: taken from ``counts`` if these are known
    already, perhaps with those of other columns, or else counted."""
    if counts is None:
        return value_counts(long_values(merged, columns))
    return counts.where(F.col("group").isin(columns))


def describe_numeric(merged: DataFrame, columns: list[str] | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of numeric columns.

    Values are counted once; all else is computed from the counts."""
    columns = columns or DESCRIBE_COLUMNS
    counts = counts_of(merged, columns, counts).withColumnRenamed("group", "column_name")
    total = counts.groupBy("column_name").agg(
        F.sum("n").alias("_n"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    spread = counts.join(F.broadcast(total), "column_name").groupBy("column_name", "_n", "mean", "min", "max").agg(
        F.sum(F.col("n") * F.pow(F.col("value") - F.col("mean"), 2)).alias("squares"))
    quart = _quartiles_wide(counts.withColumnRenamed("column_name", "group"))
    names = merged.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(spread, "column_name", "left").join(quart, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).alias("n"), "mean", F.expr("sqrt(squares / nullif(n - 1, 0))").alias("std"),
        "min", "p25", "p50", "p75", "max")


def _fences(quart: DataFrame) -> DataFrame:
    iqr = F.col("p75") - F.col("p25")
    return quart.select(
        "column_name", "n",
        F.col("p25").alias("q1"), F.col("p50").alias("median"), F.col("p75").alias("q3"),
        (F.col("p25") - 1.5 * iqr).alias("lo_fence"),
        (F.col("p75") + 1.5 * iqr).alias("hi_fence"),
    )


def _whiskers(counts: DataFrame, fences: DataFrame) -> DataFrame:
    """Whiskers and outlier counts from a broadcast of the per-column fences
    (one row per column). ``counts`` has column_name, value and n."""
    v = F.col("value")
    inside = v.between(F.col("lo_fence"), F.col("hi_fence"))
    return (
        counts.join(F.broadcast(fences.select("column_name", "lo_fence", "hi_fence")), "column_name")
        .groupBy("column_name")
        .agg(
            F.min(F.when(inside, v)).alias("lo_whisker"),
            F.max(F.when(inside, v)).alias("hi_whisker"),
            F.coalesce(F.sum(F.when(~inside, F.col("n"))), F.lit(0)).alias("n_outliers"),
        )
    )


def _per_column(columns: list[str], fences: DataFrame, whiskers: DataFrame) -> DataFrame:
    """One row for each of ``columns``; one without values has counts of 0."""
    names = fences.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(fences, "column_name", "left").join(whiskers, "column_name", "left")
            .fillna(0, ["n", "n_outliers"]))


def box_stats(merged: DataFrame, columns: list[str] | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Box-plot numbers: quartiles, 1.5 IQR fences, whiskers, outlier counts."""
    columns = columns or BOX_COLUMNS
    counts = counts_of(merged, columns, counts)
    fences = _fences(_quartiles_wide(counts))
    return _per_column(columns, fences, _whiskers(counts.withColumnRenamed("group", "column_name"), fences)).select(
        "column_name", "n", "q1", "median", "q3", "lo_fence", "hi_fence",
        "lo_whisker", "hi_whisker", "n_outliers")


def approx_box_stats(merged: DataFrame, columns: list[str] | None = None,
                     accuracy: int = 10_000) -> DataFrame:
    """Box-plot numbers from approximate quartiles, in two passes and with no
    step on the driver. Quartile ranks are within n/accuracy of exact."""
    columns = columns or BOX_COLUMNS
    path = new_work_path(merged.sparkSession, "box-columns")
    merged.select(*columns).write.parquet(path)
    long_df = long_values(merged.sparkSession.read.parquet(path), columns).where("value IS NOT NULL")
    q = approx_quantiles(long_df, [0.25, 0.5, 0.75], accuracy=accuracy).select(
        "column_name", "n",
        F.col("quantiles")[0].alias("p25"), F.col("quantiles")[1].alias("p50"),
        F.col("quantiles")[2].alias("p75"))
    fences = _fences(q)
    return _per_column(columns, fences, _whiskers(long_df.withColumn("n", F.lit(1)), fences)).select(
        "column_name", "n", "q1", "median", "q3", "lo_fence", "hi_fence",
        "lo_whisker", "hi_whisker")


def iqr_outliers(merged: DataFrame, columns: list[str] | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Every (row, column) value strictly outside its column's 1.5 IQR fences.

    Merged rows are written once, for the quartiles and the outliers. With ``counts`` they
    are read for the outliers alone, so they are not written."""
    columns = columns or BOX_COLUMNS
    ids = ["store", "dept", "date"]
    rows = merged
    if counts is None:
        path = new_work_path(merged.sparkSession, "box-columns")
        merged.select(*ids, *columns).write.parquet(path)
        rows = merged.sparkSession.read.parquet(path)
    fences = _fences(_quartiles_wide(counts_of(rows, columns, counts)))
    v = F.col("value")
    return (
        long_values(rows, columns, ids).where(v.isNotNull())
        .join(F.broadcast(fences.select("column_name", "lo_fence", "hi_fence")), "column_name")
        .where((v < F.col("lo_fence")) | (v > F.col("hi_fence")))
        .select("store", "dept", "date", "column_name", "value")
    )


def approx_group_quantiles(rows: DataFrame, group: str, value: str,
                           probs: list[float], names: list[str],
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``value`` per ``group`` with one partial
    aggregation; each result is an actual value of the group."""
    v = F.col(value)
    q = rows.where(v.isNotNull()).groupBy(group).agg(
        F.count(v).alias("n"), F.percentile_approx(v, list(probs), accuracy).alias("_q"))
    return q.select(group, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def correlation_matrix(merged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered column pair, pairwise complete.

    Rows are grouped by their null pattern (which columns are present);
    real data has only a handful of patterns. Pass one computes per pattern
    the count, means and extremes of the present columns; pass two the
    centred co-moments of every column pair. For a pair, the patterns where
    both columns are present are combined with the parallel update of
    Chan et al. (1979), so each correlation uses exactly the rows where both
    values exist. Null when fewer than two such rows or a column is
    constant on them. Only per-pattern summaries reach the driver.
    """
    columns = columns or CORRELATION_COLUMNS
    k = len(columns)
    data = merged.select(*[F.col(c).cast("double").alias(c) for c in columns])
    mask = sum(F.when(F.col(c).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
               for i, c in enumerate(columns))
    data = data.withColumn("_mask", mask)
    first = data.groupBy("_mask").agg(
        F.count("*").alias("_n"),
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(columns)],
        *[F.min(c).alias(f"_lo{i}") for i, c in enumerate(columns)],
        *[F.max(c).alias(f"_hi{i}") for i, c in enumerate(columns)],
    ).collect()
    means = merged.sparkSession.createDataFrame(
        [(r["_mask"], *[r[f"_m{i}"] for i in range(k)]) for r in first],
        "_mask int, " + ", ".join(f"_m{i} double" for i in range(k)))
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    centred = [F.col(c) - F.col(f"_m{i}") for i, c in enumerate(columns)]
    second = {r["_mask"]: r for r in data.join(F.broadcast(means), "_mask").groupBy("_mask").agg(
        *[F.sum(centred[i] * centred[j]).alias(f"_c{i}_{j}") for i, j in pairs]).collect()}

    def combined(i: int, j: int):
        both = [r for r in first if r["_mask"] >> i & 1 and r["_mask"] >> j & 1]
        n = sum(r["_n"] for r in both)
        if n < 2:
            return None
        mi = sum(r["_n"] * r[f"_m{i}"] for r in both) / n
        mj = sum(r["_n"] * r[f"_m{j}"] for r in both) / n

        def comoment(a, b, ma, mb):
            key = f"_c{min(a, b)}_{max(a, b)}"
            return sum(second[r["_mask"]][key] + r["_n"] * (r[f"_m{a}"] - ma) * (r[f"_m{b}"] - mb)
                       for r in both)

        def constant(a):
            return min(r[f"_lo{a}"] for r in both) == max(r[f"_hi{a}"] for r in both)

        if constant(i) or constant(j):
            return None
        cxx, cyy = comoment(i, i, mi, mi), comoment(j, j, mj, mj)
        if cxx <= 0 or cyy <= 0:
            return None
        return comoment(i, j, mi, mj) / (cxx * cyy) ** 0.5

    out = []
    for i, j in pairs:
        c = combined(i, j)
        out.append((columns[i], columns[j], c))
        if i != j:
            out.append((columns[j], columns[i], c))
    return merged.sparkSession.createDataFrame(out, "col_x string, col_y string, corr double")


def table_preview(sales: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` feed records in arrival order, numbered from 1.

    ``orderBy(...).limit(n)`` plans as a distributed top-k: each partition
    keeps its first n rows and only those are merged.
    """
    order = [F.asc_nulls_first(c) for c in
             ["received_at", "store", "dept", "date", "weekly_sales"]]
    top = sales.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("row_num"), *sales.columns)
