"""Correlations, distribution tests and summary statistics over DataFrames.

Spark reduces each test to one row of statistics per group in a single
aggregation; p-values are computed on those rows afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliomood.functions import pvalues as pv


def pearson(x, y) -> Column:
    """Pearson correlation over rows where both are non-null; null when n < 2 or a side is constant."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def pearson_pairs(df: DataFrame, pairs: dict[str, tuple[str, str]], name_col: str = "measure",
                  value_col: str = "r") -> DataFrame:
    """One row per named pair: Pearson r and the number n of complete pairs, in one pass."""
    aggs = []
    for name, (x, y) in pairs.items():
        aggs += [pearson(x, y).alias(f"r_{name}"), F.regr_count(F.col(y), F.col(x)).alias(f"n_{name}")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias(name_col), F.col(f"r_{name}").alias(value_col), F.col(f"n_{name}").alias("n"))
        for name in pairs
    ]))
    return wide.select(rows.alias("_r")).select("_r.*")


def average_rank(value_col: str, by: list[str] | None = None) -> Column:
    """Rank of the value from 1 with ties sharing the mean of their ranks."""
    by = by or []
    w = (Window.partitionBy(*by) if by else Window).orderBy(value_col)
    ties = Window.partitionBy(*by, value_col)
    return F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0


def spearman_pairs(df: DataFrame, pairs: dict[str, tuple[str, str]], name_col: str = "pair") -> DataFrame:
    """Spearman rho with two-sided p (Student t, n - 2 degrees of freedom) for named column pairs.

    Each pair uses its own complete rows. rho and p are null when n < 3 or a
    side is constant; p is 0 when |rho| = 1.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias(name_col), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        for name, (x, y) in pairs.items()
    ])).alias("_p")).select("_p.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    ranked = long.select(name_col, average_rank("x", [name_col]).alias("rx"), average_rank("y", [name_col]).alias("ry"))
    stats = ranked.groupBy(name_col).agg(pearson("rx", "ry").alias("rho"), F.count(F.lit(1)).alias("n"))
    names = F.explode(F.array(*[F.lit(n) for n in pairs])).alias(name_col)
    stats = df.sparkSession.range(1).select(names).join(stats, name_col, "left") \
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    rho = F.when(F.col("n") >= 3, F.col("rho"))
    t = rho * F.sqrt(F.try_divide(F.col("n") - 2, 1 - rho * rho))
    p = (F.when(rho.isNull(), F.lit(None))
         .when(F.abs(rho) >= 1.0, F.lit(0.0))
         .otherwise(pv.t_two_sided_col(t, (F.col("n") - 2).cast("double"))))
    return stats.select(name_col, rho.alias("rho"), p.alias("p"), "n")


def uniform_cdf(x: Column, lo: float, hi: float) -> Column:
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), (x - F.lit(lo)) / F.lit(hi - lo)))


def ks_uniform(df: DataFrame, value_col: str, lo: float, hi: float, by: list[str]) -> DataFrame:
    """One-sample Kolmogorov-Smirnov test of each group's values against Uniform(lo, hi).

    Returns (by..., n, d, p) with the exact two-sided p-value.
    """
    if not lo < hi:
        raise ValueError("need lo < hi")
    w = Window.partitionBy(*by).orderBy(value_col)
    f = uniform_cdf(F.col(value_col), lo, hi)
    x = (df.where(F.col(value_col).isNotNull())
         .withColumn("_i", F.row_number().over(w))
         .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*by))))
    gap = F.greatest(F.col("_i") / F.col("_n") - f, f - (F.col("_i") - 1) / F.col("_n"))
    g = x.groupBy(*by).agg(F.first("_n").cast("long").alias("n"), F.max(gap).alias("d"))
    return g.withColumn("p", pv.ks_one_sample_p_col(F.col("n").cast("double"), F.col("d")))


def _with_constant_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_k", F.lit(0))


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach a one-row table of totals to every row (broadcast join on a constant key)."""
    return _with_constant_key(df).join(F.broadcast(_with_constant_key(totals)), "_k").drop("_k")


def ks_two_sample(df: DataFrame, value_col: str, sample_col: str, first) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test between rows where sample_col == first and the others.

    One row (n1, n2, d, p); d is the largest gap between the two empirical
    distribution functions, p = Q((e + 0.12 + 0.11 / e) d) with
    e = sqrt(n1 n2 / (n1 + n2)); both null when a sample is empty. The
    cumulative counts run over one row per distinct value.
    """
    s1 = F.coalesce((F.col(sample_col) == F.lit(first)), F.lit(False)).cast("long")
    v = df.where(F.col(value_col).isNotNull()).select(F.col(value_col).alias("_v"), s1.alias("_s1"))
    totals = v.agg(F.coalesce(F.sum("_s1"), F.lit(0)).alias("n1"),
                   F.coalesce(F.sum(1 - F.col("_s1")), F.lit(0)).alias("n2"))
    per_value = v.groupBy("_v").agg(F.sum("_s1").alias("_c1"), F.sum(1 - F.col("_s1")).alias("_c2"))
    w = Window.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cum = attach_totals(per_value.select("_v", F.sum("_c1").over(w).alias("_k1"),
                                         F.sum("_c2").over(w).alias("_k2")), totals)
    gap = F.abs(F.try_divide(F.col("_k1"), F.col("n1")) - F.try_divide(F.col("_k2"), F.col("n2")))
    d = cum.agg(F.max(gap).alias("d"))
    out = attach_totals(totals, d)
    ok = (F.col("n1") > 0) & (F.col("n2") > 0)
    return out.select(
        "n1", "n2", F.when(ok, F.col("d")).alias("d"),
        F.when(ok, pv.ks_two_sample_p_col(F.col("n1").cast("double"), F.col("n2").cast("double"),
                                          F.col("d"))).alias("p"))


def histogram(df: DataFrame, value_col: str, k: int = 10) -> DataFrame:
    """k bins of width (max - min + 1e-6) / k from the minimum; empty bins kept with count 0.

    Returns (bin, lower, upper, count); the bin grid is ``spark.range(k)``.
    """
    vals = df.where(F.col(value_col).isNotNull()).select(F.col(value_col).cast("double").alias("_x"))
    bounds = vals.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi")).withColumn(
        "_w", (F.col("_hi") - F.col("_lo") + F.lit(1e-6)) / F.lit(k))
    binned = attach_totals(vals, bounds).select(
        F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")).cast("int").alias("bin"))
    counts = binned.where(F.col("bin").between(0, k - 1)).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = attach_totals(df.sparkSession.range(k).select(F.col("id").cast("int").alias("bin")), bounds)
    return grid.join(counts, "bin", "left").select(
        "bin", (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def central_moments(df: DataFrame, value_col: str) -> DataFrame:
    """(n, m2, m3, m4, skewness, kurtosis) in population form; shape is null when m2 = 0."""
    x = df.where(F.col(value_col).isNotNull()).select(F.col(value_col).cast("double").alias("_x"))
    mean = x.agg(F.avg("_x").alias("_m"))
    dev = attach_totals(x, mean).select((F.col("_x") - F.col("_m")).alias("_d"))
    m = dev.agg(F.count(F.lit(1)).alias("n"), F.avg(F.pow("_d", 2)).alias("m2"),
                F.avg(F.pow("_d", 3)).alias("m3"), F.avg(F.pow("_d", 4)).alias("m4"))
    ok = F.col("m2") > 0
    return m.select("n", "m2", "m3", "m4",
                    F.when(ok, F.col("m3") / F.pow("m2", 1.5)).alias("skewness"),
                    F.when(ok, F.col("m4") / F.pow("m2", 2) - 3).alias("kurtosis"))


def location_spread(df: DataFrame, value_col: str, by: list[str]) -> DataFrame:
    """Per group: n, mean, harmonic mean over positive values, population and sample variance, stdev."""
    x = F.col(value_col)
    pos = F.when(x > 0, x)
    return df.where(x.isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"),
        F.try_divide(F.count(pos), F.sum(1.0 / pos)).alias("hmean"),
        F.var_pop(x).alias("var_pop"), F.var_samp(x).alias("var_samp"), F.stddev_pop(x).alias("stdev"))


def fleiss_kappa(df: DataFrame, group_col: str, votes_col: str) -> DataFrame:
    """Fleiss' kappa per group of tasks whose votes are arrays of counts per category.

    n = the most frequent vote total in the group (ties to the larger); tasks
    with another total or a null count are excluded and counted. Returns
    (group, tasks, excluded, raters, kappa); n = 1 gives 1.0, a zero denominator null.
    """
    total = F.aggregate(F.col(votes_col), F.lit(0).cast("long"), lambda a, v: a + v)
    t = df.select(group_col, F.col(votes_col).alias("_v"), total.alias("_n"))
    mode = (t.where(F.col("_n").isNotNull()).groupBy(group_col, "_n").agg(F.count(F.lit(1)).alias("_c"))
            .groupBy(group_col).agg(F.max_by("_n", F.struct("_c", "_n")).alias("raters")))
    t = t.join(mode, group_col, "left")
    kept = t.where(F.col("_n") == F.col("raters"))
    n = F.col("raters").cast("double")
    p_i = F.try_divide(F.aggregate("_v", F.lit(0.0), lambda a, v: a + v * v) - n, n * (n - 1))
    per_task = kept.select(group_col, "raters", "_v", p_i.alias("_pi"))
    cats = per_task.select(group_col, "raters", F.posexplode("_v").alias("_j", "_nij"))         .groupBy(group_col, "raters", "_j").agg(F.sum("_nij").alias("_sj"))
    sizes = per_task.groupBy(group_col).agg(F.count(F.lit(1)).alias("tasks"), F.avg("_pi").alias("_pbar"))
    pe = cats.join(sizes, group_col).groupBy(group_col).agg(
        F.sum(F.pow(F.col("_sj") / (F.col("tasks") * F.col("raters")), 2)).alias("_pe"))
    excluded = t.groupBy(group_col).agg(
        F.count_if(~F.coalesce(F.col("_n") == F.col("raters"), F.lit(False))).alias("excluded"),
        F.first("raters").alias("raters"))
    out = excluded.join(sizes, group_col, "left").join(pe, group_col, "left")
    kappa = (F.when(F.col("raters") == 1, F.lit(1.0))
             .otherwise(F.try_divide(F.col("_pbar") - F.col("_pe"), 1 - F.col("_pe"))))
    return out.select(group_col, F.coalesce("tasks", F.lit(0)).cast("long").alias("tasks"),
                      F.col("excluded").cast("long").alias("excluded"),
                      F.col("raters").cast("long").alias("raters"), kappa.alias("kappa"))


def contingency_tests(df: DataFrame, row_col: str, col_col: str) -> DataFrame:
    """Chi-squared and G (log-likelihood ratio) tests of independence of two columns.

    Expected counts come from the margins; empty cells count (observed 0).
    Returns one row: chi2, g, df, p_chi2, p_g, n, rows, cols.
    """
    cells = df.groupBy(row_col, col_col).agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy(row_col).agg(F.sum("o").alias("r"))
    cols = cells.groupBy(col_col).agg(F.sum("o").alias("c"))
    total = cells.agg(F.sum("o").alias("n"), F.count_distinct(row_col).alias("rows"),
                      F.count_distinct(col_col).alias("cols")).withColumn("_k", F.lit(0))
    joined = (cells.join(rows, row_col).join(cols, col_col)
              .withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k"))
    e = F.col("r") * F.col("c") / F.col("n")
    # Empty cells add their expected count to chi-squared; over all cells the
    # expected counts sum to n, so the empty cells add n minus the observed cells' sum.
    s = joined.agg(
        (F.sum((F.col("o") - e) * (F.col("o") - e) / e) + F.first("n") - F.sum(e)).alias("chi2"),
        (2 * F.sum(F.col("o") * F.log(F.col("o") / e))).alias("g"),
        F.first("rows").alias("rows"), F.first("cols").alias("cols"), F.first("n").alias("n"),
    )
    dof = ((F.col("rows") - 1) * (F.col("cols") - 1)).cast("long")
    return s.select(
        "chi2", "g", dof.alias("df"),
        pv.chi2_sf_col(F.col("chi2"), dof.cast("double")).alias("p_chi2"),
        pv.chi2_sf_col(F.col("g"), dof.cast("double")).alias("p_g"),
        F.col("n").cast("long").alias("n"), F.col("rows").cast("long").alias("rows"),
        F.col("cols").cast("long").alias("cols"))


def quantile_type7(value_col: str, p: float) -> Column:
    """Interpolated quantile (Hyndman-Fan type 7), exact."""
    return F.percentile(F.col(value_col), F.lit(p))


def five_number_summary(df: DataFrame, value_col: str) -> list[Column]:
    return [quantile_type7(value_col, q).alias(name) for name, q in
            (("min", 0.0), ("q1", 0.25), ("median", 0.5), ("q3", 0.75), ("max", 1.0))]
