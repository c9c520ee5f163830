"""Distribution statistics as distributed DataFrame operators.

Everything here works from a frequency table, one row per group and distinct
value, so repeated values cost nothing.  Running totals over that table use a
range-wise prefix sum: the table is staged in ranges of group and value, a
window sums within each range in its own task, and a small table of range
totals supplies the offset of every range.  No step puts a whole group into
one task or on the driver, and only per-group summaries (a few numbers per
group) are ever joined back.

Groups are given by ``by``, a list of column names.  Nulls are ignored and an
empty group gives no rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.sources.staging import run_folder, stage_parquet

# Points per chunk of an evenly spaced grid; each chunk's running total runs in one task.
GRID_CHUNK = 1 << 16


def _attach(df: DataFrame, small: DataFrame, by: list[str]) -> DataFrame:
    """Attach per-group summary columns of ``small`` (one row per group) to ``df``.

    With no grouping the summary is a single row of a few scalars, which is
    read once and added as literals instead of joining every row to it.
    """
    if by:
        return df.join(small, by)
    rows = small.collect()
    if not rows:
        return df.limit(0).select(*df.columns, *[
            F.lit(None).cast(f.dataType).alias(f.name) for f in small.schema.fields])
    row = rows[0]
    return df.select(*df.columns, *[
        _literal(row[f.name], f.dataType).alias(f.name) for f in small.schema.fields])


def _literal(value, data_type: T.DataType) -> Column:
    """A literal column of ``data_type`` holding a collected summary value."""
    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(data_type, T.MapType):
        if not value:
            return F.create_map().cast(data_type)
        pairs = []
        for k, v in value.items():
            pairs += [_literal(k, data_type.keyType), _literal(v, data_type.valueType)]
        return F.create_map(*pairs).cast(data_type)
    if isinstance(data_type, T.ArrayType):
        if not value:
            return F.array().cast(data_type)
        return F.array(*[_literal(v, data_type.elementType) for v in value]).cast(data_type)
    return F.lit(value).cast(data_type)


def attach_summary(df: DataFrame, summary: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Attach the columns of a per-group summary (one row per group) to every row of ``df``."""
    return _attach(df, summary, list(by or []))


def frequencies(df: DataFrame, value_col: str, by: list[str] | None = None,
                value_name: str = "value", weight_col: str | None = None) -> DataFrame:
    """(by..., value, n): how many non-null observations have each distinct value.

    With ``weight_col`` each row stands for that many observations, so counts
    taken earlier (for example per machine, before a join) can be merged.
    """
    by = list(by or [])
    n = F.sum(weight_col).cast("bigint") if weight_col else F.count("*")
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*by, F.col(value_col).alias(value_name))
        .agg(n.alias("n"))
    )


def prefix_sum(df: DataFrame, by: list[str] | None, order_col: str, weight_col: str,
               out_col: str, total_col: str | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``weight_col`` over rows at or before this one in
    ``order_col`` order, within each group.  Equal ``order_col`` values get the same total.
    ``total_col`` names a further column for the sum over the whole group.
    """
    by = list(by or [])
    ranged = df.repartitionByRange(*by, order_col).withColumn("_r", F.spark_partition_id())
    work = stage_parquet(ranged, run_folder(df.sparkSession, "ranges"))
    inside = Window.partitionBy(*by, "_r").orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = work.withColumn("_local", F.sum(weight_col).over(inside))
    totals = work.groupBy(*by, "_r").agg(F.sum(weight_col).alias("_t"))
    before = Window.partitionBy(*by).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    whole = [F.sum("_t").over(Window.partitionBy(*by)).alias(total_col)] if total_col else []
    offsets = totals.select(*by, "_r", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"), *whole)
    out = local.join(offsets, [*by, "_r"])
    return out.withColumn(out_col, F.col("_local") + F.col("_off")).drop("_r", "_local", "_off")


def with_cumulative(freq: DataFrame, by: list[str] | None = None, value: str = "value") -> DataFrame:
    """Frequency table with ``cum_n`` (values at or below) and ``total`` (values in the group)."""
    by = list(by or [])
    return prefix_sum(freq, by, value, "n", "cum_n", total_col="total")


def ecdf(df: DataFrame, value_col: str, by: list[str] | None = None) -> DataFrame:
    """(by..., value, n, cum_n, cdf): share of observations at or below each distinct value."""
    by = list(by or [])
    cum = with_cumulative(frequencies(df, value_col, by), by)
    return cum.select(*by, "value", "n", "cum_n",
                      (F.col("cum_n") / F.col("total")).alias("cdf"))


def _share_at_least(cum_n: Column, total: Column, p: float) -> Column:
    f = Fraction(str(p))
    return cum_n * F.lit(f.denominator) >= total * F.lit(f.numerator)


def tail_threshold(cum: DataFrame, p: float, by: list[str] | None = None) -> DataFrame:
    """(by..., n, threshold): smallest observed value whose share at or below it is at least ``p``.

    ``cum`` is a ``with_cumulative`` table.  The comparison is exact (rational
    ``p``), and the result is an observed value, not an interpolated one.
    """
    by = list(by or [])
    return (
        cum.where(_share_at_least(F.col("cum_n"), F.col("total"), p))
        .groupBy(*by).agg(F.first("total").alias("n"), F.min("value").alias("threshold"))
    )


def medians(freq: DataFrame, by: list[str]) -> DataFrame:
    """(by..., median): the middle value of each group of a frequency table, or the mean of the middle two."""
    cum = with_cumulative(freq.select(*by, "value", "n"), by)
    holds = lambda rank: (F.col("cum_n") >= rank) & (F.col("cum_n") - F.col("n") < rank)
    middle = cum.where(holds(F.expr("(total + 1) div 2")) | holds(F.expr("total div 2 + 1")))
    return middle.groupBy(*by).agg(((F.min("value") + F.max("value")) / 2).alias("median"))


def grid_index_expr(value: str, lo: str, hi: str, points: str, integral: bool) -> Column:
    """First grid index i with (value - lo) * (points - 1) <= i * (hi - lo); 0 if hi = lo.

    For integral values the ceiling division runs in exact long arithmetic.
    """
    num = f"(({value}) - ({lo})) * (({points}) - 1)"
    span = f"(({hi}) - ({lo}))"
    if integral:
        idx = f"({num} div {span}) + CASE WHEN {num} % {span} > 0 THEN 1 ELSE 0 END"
    else:
        idx = f"CAST(ceil({num} / {span}) AS BIGINT)"
    return F.expr(f"CAST(CASE WHEN {span} = 0 THEN 0 ELSE {idx} END AS BIGINT)")


def grid_ecdf(df: DataFrame, value_col: str, points: int | str, by: list[str] | None = None,
              chunk: int = GRID_CHUNK) -> DataFrame:
    """(by..., i, x, cdf): the CDF at ``points`` evenly spaced points from min to max.

    ``points`` is a number or the name of a column holding each group's number
    of points.  x_i = min + i * (max - min) / (points - 1); cdf_i is the share of
    values v with (v - min) * (points - 1) <= i * (max - min).  If min = max every
    cdf is 1.

    Equal values are counted first, so the work on the data is one aggregation
    and only distinct values meet their group's summary.  The grid is cut into
    chunks of ``chunk`` points, each with a start marker: a running total over the distinct indices of a chunk (its own
    task) plus the chunk's offset (from a small table of chunk totals) gives the
    CDF at each index, and each index row is expanded into the run of grid
    points up to the next index.  Grid rows are generated, never joined or
    windowed, and no task holds more than one chunk.
    """
    by = list(by or [])
    values = df.where(F.col(value_col).isNotNull())
    g = F.col(points) if isinstance(points, str) else F.lit(points).cast("bigint")
    integral = isinstance(df.schema[value_col].dataType, (T.LongType, T.IntegerType, T.ShortType))
    counted = values.groupBy(*by, value_col).agg(F.count("*").alias("_m"), F.max(g).cast("bigint").alias("_p"))
    stats = counted.groupBy(*by).agg(
        F.min(value_col).alias("_lo"), F.max(value_col).alias("_hi"),
        F.sum("_m").alias("_n"), F.max("_p").alias("_g"))
    tagged = _attach(counted.select(*by, value_col, "_m"), stats, by)
    idx = grid_index_expr(f"`{value_col}`", "_lo", "_hi", "_g", integral)
    counts = tagged.groupBy(*by, idx.alias("i")).agg(F.sum("_m").alias("_c"))
    c = F.lit(chunk).cast("bigint")
    last_chunk = F.floor((F.col("_g") - 1) / c).cast("bigint")
    starts = stats.select(*by, F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)).alias("_k")).select(
        *by, (F.col("_k") * c).alias("i"), F.lit(0).cast("bigint").alias("_c"))
    marks = counts.unionByName(starts).groupBy(*by, "i").agg(F.sum("_c").alias("_c")).withColumn(
        "_k", F.floor(F.col("i") / c).cast("bigint"))
    before = Window.partitionBy(*by).orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    offsets = marks.groupBy(*by, "_k").agg(F.sum("_c").alias("_t")).select(
        *by, "_k", F.coalesce(F.sum("_t").over(before), F.lit(0)).cast("bigint").alias("_off"))
    inside = Window.partitionBy(*by, "_k").orderBy("i")
    running = marks.select(
        *by, "_k", "i",
        F.sum("_c").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.lead("i").over(inside).alias("_next"))
    joined = _attach(running.join(offsets, [*by, "_k"]), stats, by)
    stop = F.coalesce(F.col("_next"), F.least(F.col("_g"), (F.col("_k") + 1) * c)) - 1
    cdf = (F.col("_off") + F.col("_cum")) / F.col("_n")
    expanded = joined.select(*by, "_lo", "_hi", "_g", cdf.alias("cdf"),
                             F.explode(F.sequence(F.col("i"), stop)).alias("i"))
    span = F.col("_hi") - F.col("_lo")
    x = F.col("_lo").cast("double") + (F.col("i") * span) / (F.col("_g") - 1)
    return expanded.select(*by, "i", x.alias("x"), "cdf")


def block_means(cum: DataFrame, size: int = 100, by: list[str] | None = None) -> DataFrame:
    """(by..., block, n, mean): means of consecutive runs of ``size`` sorted values.

    ``cum`` is a ``with_cumulative`` table.  A distinct value covers the 0-based
    ranks [cum_n - n, cum_n); it is exploded to the blocks it touches and weighted
    by the overlap, so no global row number is needed.  The last block holds the
    rest and no block is empty.
    """
    by = list(by or [])
    s = F.lit(size).cast("bigint")
    start = F.col("cum_n") - F.col("n")
    end = F.col("cum_n") - 1
    blocks = cum.select(*by, "value", start.alias("_a"), end.alias("_z"),
                        F.explode(F.sequence(F.floor(start / s).cast("bigint"),
                                             F.floor(end / s).cast("bigint"))).alias("block"))
    overlap = (F.least(F.col("_z"), F.col("block") * s + s - 1)
               - F.greatest(F.col("_a"), F.col("block") * s) + 1)
    weighted = blocks.select(*by, "block", overlap.alias("_w"), "value")
    return weighted.groupBy(*by, "block").agg(
        F.sum("_w").alias("n"), (F.sum(F.col("_w") * F.col("value")) / F.sum("_w")).alias("mean"))


def histogram(df: DataFrame, value_col: str, bins: int | str, by: list[str] | None = None) -> DataFrame:
    """(by..., bin, lo, hi, n, fraction, density): equal-width histogram, empty bins included.

    Bins span min to max (widened by 0.5 each way if they are equal); they are
    half-open except the last, which includes the maximum.  ``bins`` is a
    number or the name of a column holding each group's bin count.
    density = n / (N * width), so the bars have unit area.
    """
    by = list(by or [])
    values = df.where(F.col(value_col).isNotNull())
    b = F.col(bins) if isinstance(bins, str) else F.lit(bins)
    stats = values.groupBy(*by).agg(
        F.min(value_col).cast("double").alias("_mn"), F.max(value_col).cast("double").alias("_mx"),
        F.count("*").alias("_n"), F.max(b).cast("bigint").alias("_b"))
    same = F.col("_mn") == F.col("_mx")
    stats = stats.select(
        *by, "_n", "_b",
        F.when(same, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(same, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"))
    tagged = _attach(values.select(*by, value_col), stats, by)
    v = F.col(value_col).cast("double")
    k = F.least(F.col("_b") - 1,
                F.floor((v - F.col("_lo")) * F.col("_b") / (F.col("_hi") - F.col("_lo"))).cast("bigint"))
    counts = tagged.groupBy(*by, k.alias("bin")).agg(F.count("*").alias("n"))
    all_bins = stats.select(*by, "_n", "_b", "_lo", "_hi",
                            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_b") - 1)).alias("bin"))
    w = (F.col("_hi") - F.col("_lo")) / F.col("_b")
    out = all_bins.join(counts, [*by, "bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return out.select(
        *by, "bin",
        (F.col("_lo") + F.col("bin") * w).alias("lo"),
        (F.col("_lo") + (F.col("bin") + 1) * w).alias("hi"),
        F.col("n").cast("bigint").alias("n"),
        (F.col("n") / F.col("_n")).alias("fraction"),
        (F.col("n") / (F.col("_n") * w)).alias("density"),
    )


def kernel_density(df: DataFrame, value_col: str, points: int = 100,
                   by: list[str] | None = None, bandwidth: float | None = None) -> DataFrame:
    """(by..., i, x, density): Gaussian kernel density on ``points`` evenly spaced points.

    Bandwidth h = sample standard deviation * N^(-1/5) (Scott's rule); the grid
    runs from min - 3h to max + 3h.  Each distinct value is expanded to the grid
    points and weighted by its count, then summed per point; the grid is a
    generated sequence, not a join.  No rows for a group with N < 2 or h = 0.
    A fixed ``bandwidth`` replaces Scott's rule.
    """
    by = list(by or [])
    values = df.where(F.col(value_col).isNotNull())
    stats = values.groupBy(*by).agg(
        F.count("*").alias("_n"), F.stddev_samp(value_col).alias("_sd"),
        F.min(value_col).cast("double").alias("_mn"), F.max(value_col).cast("double").alias("_mx"))
    scott = F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    stats = stats.withColumn("_h", scott if bandwidth is None else F.lit(float(bandwidth)))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_h") > 0))
    freq = frequencies(values, value_col, by)
    tagged = _attach(freq, stats.select(*by, "_n", "_h", "_mn", "_mx"), by)
    x = (F.col("_mn") - 3 * F.col("_h")) + F.col("i") * (
        F.col("_mx") - F.col("_mn") + 6 * F.col("_h")) / F.lit(points - 1)
    grid = tagged.select(*by, "value", "n", "_n", "_h", "_mn", "_mx",
                         F.explode(F.sequence(F.lit(0).cast("bigint"),
                                              F.lit(points - 1).cast("bigint"))).alias("i"))
    grid = grid.withColumn("x", x)
    z = (F.col("x") - F.col("value")) / F.col("_h")
    contrib = F.col("n") * F.exp(-(z * z) / 2)
    out = grid.groupBy(*by, "i").agg(
        F.first("x").alias("x"), F.sum(contrib).alias("_s"),
        F.first("_n").alias("_n"), F.first("_h").alias("_h"))
    norm = F.col("_n") * F.col("_h") * F.lit((2 * 3.141592653589793) ** 0.5)
    return out.select(*by, "i", "x", (F.col("_s") / norm).alias("density"))


def exact_percentiles(cum: DataFrame, percents: list[int], by: list[str] | None = None) -> DataFrame:
    """(by..., n, p<k>...): linearly interpolated percentiles from a ``with_cumulative`` table.

    Percentile p of n sorted values sits at 0-based rank (n - 1) * p / 100; the
    two neighbouring order statistics are found by their rank ranges in the
    frequency table and interpolated.  Only those few values per group are
    gathered, never the group itself.
    """
    by = list(by or [])
    stats = cum.groupBy(*by).agg(F.first("total").alias("_N"))
    pos = {p: (F.col("_N") - 1) * F.lit(p) for p in percents}
    lo = {p: F.floor(pos[p] / 100).cast("bigint") for p in percents}
    hi = {p: lo[p] + F.when(pos[p] % 100 > 0, 1).otherwise(0) for p in percents}
    ranks = F.array_distinct(F.array(*[r for p in percents for r in (lo[p], hi[p])]))
    stats = stats.select(*by, "_N", ranks.alias("_ranks"),
                         *[lo[p].alias(f"_lo{p}") for p in percents],
                         *[hi[p].alias(f"_hi{p}") for p in percents],
                         *[((pos[p] % 100) / 100.0).alias(f"_f{p}") for p in percents])
    tagged = _attach(cum.select(*by, "value", "n", "cum_n"), stats.select(*by, "_ranks"), by)
    first_rank = F.col("cum_n") - F.col("n")
    hits = tagged.select(*by, "value", F.explode(F.filter(
        "_ranks", lambda r: (r >= first_rank) & (r < F.col("cum_n")))).alias("_rank"))
    at = hits.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("_rank", "value"))).alias("_m"))
    both = stats.join(at, by) if by else _attach(stats, at, by)
    out = [*by, F.col("_N").alias("n")]
    for p in percents:
        v_lo = F.element_at("_m", F.col(f"_lo{p}")).cast("double")
        v_hi = F.element_at("_m", F.col(f"_hi{p}")).cast("double")
        out.append((v_lo + (v_hi - v_lo) * F.col(f"_f{p}")).alias(f"p{p}"))
    return both.select(*out)


PERCENTILE_FENCES = "percentile"
TUKEY_FENCES = "tukey"


def box_summary(cum: DataFrame, by: list[str] | None = None, fences: str = PERCENTILE_FENCES,
                k: float = 1.5) -> DataFrame:
    """(by..., n, q1, median, q3, whisker_lo, whisker_hi) from a ``with_cumulative`` table.

    Fences are the 5th and 95th percentiles, or q1 - k * IQR and q3 + k * IQR.
    whisker_lo is the smallest observation at or above the low fence, lowered
    to q1 if above it; whisker_hi the largest at or below the high fence,
    raised to q3 if below it.
    """
    by = list(by or [])
    pct = exact_percentiles(cum, [5, 25, 50, 75, 95], by)
    if fences == TUKEY_FENCES:
        iqr = F.col("p75") - F.col("p25")
        f_lo, f_hi = F.col("p25") - k * iqr, F.col("p75") + k * iqr
    else:
        f_lo, f_hi = F.col("p5"), F.col("p95")
    box = pct.select(*by, "n", F.col("p25").alias("q1"), F.col("p50").alias("median"),
                     F.col("p75").alias("q3"), f_lo.alias("_flo"), f_hi.alias("_fhi"))
    v = F.col("value").cast("double")
    inner = _attach(cum.select(*by, "value"), box.select(*by, "_flo", "_fhi"), by).groupBy(*by).agg(
        F.min(F.when(v >= F.col("_flo"), v)).alias("_wlo"),
        F.max(F.when(v <= F.col("_fhi"), v)).alias("_whi"))
    both = box.join(inner, by) if by else _attach(box, inner, by)
    return both.select(*by, "n", "q1", "median", "q3",
                       F.least("_wlo", "q1").alias("whisker_lo"),
                       F.greatest("_whi", "q3").alias("whisker_hi"))


def box_outliers(cum: DataFrame, box: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(by..., value, side, n): distinct observations beyond the whiskers and their counts."""
    by = list(by or [])
    tagged = _attach(cum.select(*by, "value", "n"), box.select(*by, "whisker_lo", "whisker_hi"), by)
    v = F.col("value").cast("double")
    side = F.when(v < F.col("whisker_lo"), F.lit("low")).when(v > F.col("whisker_hi"), F.lit("high"))
    return tagged.select(*by, v.alias("value"), side.alias("side"), "n").where(F.col("side").isNotNull())


def band_shares(df: DataFrame, value_col: str, width: int = 10,
                by: list[str] | None = None) -> DataFrame:
    """(by..., band, n, percent): share of values in each fixed-width band.

    band = floor(v / width) * width, so with width 10 the value 100 is a band of
    its own; percent is 100 * n over the group's non-null values.
    """
    by = list(by or [])
    values = df.where(F.col(value_col).isNotNull())
    band = (F.floor(F.col(value_col) / F.lit(width)) * F.lit(width)).cast("bigint")
    counts = values.groupBy(*by, band.alias("band")).agg(F.count("*").alias("n"))
    totals = values.groupBy(*by).agg(F.count("*").alias("_total"))
    return _attach(counts, totals, by).select(
        *by, "band", "n", (F.lit(100) * F.col("n") / F.col("_total")).alias("percent"))


def approx_quantiles(df: DataFrame, value_col: str, fractions: list[float], rank_error: float,
                     by: list[str] | None = None) -> DataFrame:
    """(by..., n, q0, q1, ...): observed values within ``rank_error`` of each fraction's rank.

    Uses Spark's mergeable quantile sketch, so memory per group is bounded by
    the accuracy, not by the group's size.  The sketch's relative rank error is
    1 / accuracy; the accuracy is set ten times finer than the error allowed.
    """
    by = list(by or [])
    accuracy = int(round(10 / rank_error))
    out = df.where(F.col(value_col).isNotNull()).groupBy(*by).agg(
        F.count("*").alias("n"),
        F.percentile_approx(value_col, list(fractions), accuracy).alias("_q"))
    return out.select(*by, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(fractions))])


def approx_distinct(df: DataFrame, item_col: str, by: list[str], rsd: float = 0.01) -> DataFrame:
    """(by..., distinct): HyperLogLog++ estimate of distinct non-null items per group."""
    return df.groupBy(*by).agg(F.approx_count_distinct(item_col, rsd).alias("distinct"))
