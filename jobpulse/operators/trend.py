"""Posting-volume series and the short-term trend score.

Everything starts from per-bucket counts, which are tiny next to the posts.  Trailing sums are
built by fanning each bucket's count out to the buckets that look back on it and re-aggregating
(explode and regroup), which is distributed; a global ``Window.orderBy`` would run the whole
series in one task.

The score follows a Beta-Bernoulli update: the share ``m`` of the 19 history buckets above the
history mean fits a Beta prior by moments (alpha = 15 m, beta = 15 (1 - m); 25 and 25 when no
bucket is above the mean), the current bucket adds one observation, and the published value is
beta / (alpha + beta), the complement of the posterior mean, so a busy bucket lowers it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.timefmt import bucket_index, bucket_time, significant_12

HISTORY = 19
HORIZONS = 20


def bucket_counts(posts: DataFrame, seconds: int = 5) -> DataFrame:
    """(bucket_start, n): posts per epoch-aligned bucket; empty buckets have no row."""
    return (posts.groupBy(bucket_index(F.col("event_time"), seconds).alias("b"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(bucket_time(F.col("b"), seconds).alias("bucket_start"), "n"))


def lag_counts(counts: DataFrame, lags: int = HORIZONS, seconds: int = 5) -> DataFrame:
    """(bucket_start, c): for every active bucket, the array of counts of itself (c[0]) and of
    the ``lags - 1`` buckets before it, zero where empty."""
    fanned = counts.select(bucket_index(F.col("bucket_start"), seconds).alias("b"), "n",
                           F.explode(F.sequence(F.lit(0), F.lit(lags - 1))).alias("d"))
    sums = [F.sum(F.when(F.col("d") == d, F.col("n"))).alias(f"c{d}") for d in range(lags)]
    per_target = (fanned.groupBy((F.col("b") + F.col("d")).alias("t")).agg(*sums)
                  .where(F.col("c0").isNotNull()))
    return per_target.select(
        bucket_time(F.col("t"), seconds).alias("bucket_start"),
        F.array(*[F.coalesce(F.col(f"c{d}"), F.lit(0)).cast("bigint") for d in range(lags)])
        .alias("c"))


def _running(c: Column, upto: int) -> Column:
    total = F.lit(0).cast("bigint")
    for i in range(upto + 1):
        total = total + F.get(c, i)
    return total


def trailing_counts(counts: DataFrame, horizons: int = HORIZONS, seconds: int = 5) -> DataFrame:
    """(bucket_start, horizon, n): posts in [b - size * h, b + size) for h in 0..horizons-1."""
    return trailing_of(lag_counts(counts, horizons, seconds), horizons)


def trailing_of(lagged: DataFrame, horizons: int = HORIZONS) -> DataFrame:
    """The same from :func:`lag_counts`."""
    running = F.array(*[_running(F.col("c"), h) for h in range(horizons)])
    return lagged.select("bucket_start", F.posexplode(running).alias("horizon", "n"))


def horizon_vector(counts: DataFrame, horizons: int = HORIZONS, seconds: int = 5) -> DataFrame:
    """(bucket_start, h0..h19): the trailing counts of each active bucket side by side."""
    lagged = lag_counts(counts, horizons, seconds)
    return lagged.select("bucket_start",
                         *[_running(F.col("c"), h).alias(f"h{h}") for h in range(horizons)])


def horizon_deltas(counts: DataFrame, horizons: int = HORIZONS, seconds: int = 5) -> DataFrame:
    """(bucket_start, lag, n): trailing totals differenced back to per-bucket counts."""
    lagged = lag_counts(counts, horizons, seconds)
    return lagged.select("bucket_start", F.posexplode("c").alias("lag", "n"))


def trend_baseline(counts: DataFrame, history: int = HISTORY, seconds: int = 5) -> DataFrame:
    """(bucket_start, n, mean, k, cur): history mean of the previous buckets, how many of them
    and whether the current one exceed it."""
    return baseline_of(lag_counts(counts, history + 1, seconds), history)


def baseline_of(lagged: DataFrame, history: int = HISTORY) -> DataFrame:
    """The same from :func:`lag_counts`.  Comparisons are ``history * c > sum`` in integers."""
    c = F.col("c")
    s = F.lit(0).cast("bigint")
    for i in range(1, history + 1):
        s = s + F.get(c, i)
    k = F.lit(0)
    for i in range(1, history + 1):
        k = k + F.when(F.get(c, i) * history > F.col("s"), 1).otherwise(0)
    return (lagged.withColumn("s", s)
            .select("bucket_start", F.get(c, 0).alias("n"),
                    (F.col("s") / F.lit(float(history))).alias("mean"),
                    k.cast("int").alias("k"),
                    F.when(F.get(c, 0) * history > F.col("s"), 1).otherwise(0).cast("int")
                    .alias("cur")))


def trend_prior(baseline: DataFrame, history: int = HISTORY) -> DataFrame:
    """Adds the Beta prior (alpha, beta) fitted from m = k / history."""
    m = F.col("k") / F.lit(float(history))
    flat = F.col("k") == 0
    return baseline.withColumns({
        "alpha": F.when(flat, F.lit(25.0)).otherwise(15.0 * m),
        "beta": F.when(flat, F.lit(25.0)).otherwise(15.0 * (1.0 - m)),
    })


def trend_posterior(prior: DataFrame) -> DataFrame:
    """(bucket_start, n, probability, sd, up) after one Bernoulli update with ``cur``."""
    a = F.col("alpha") + F.col("cur")
    b = F.col("beta") + 1 - F.col("cur")
    p = b / (a + b)
    sd = F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))
    return prior.select("bucket_start", "n", p.alias("probability"), sd.alias("sd"),
                        F.when(p >= 0.5, 1).otherwise(0).cast("int").alias("up"))


def trend(counts: DataFrame, history: int = HISTORY, seconds: int = 5) -> DataFrame:
    """The trend score of every active bucket, from bucket counts."""
    return trend_posterior(trend_prior(trend_baseline(counts, history, seconds), history))


def trend_of(lagged: DataFrame) -> DataFrame:
    """The trend score of every active bucket, from :func:`lag_counts`."""
    return trend_posterior(trend_prior(baseline_of(lagged)))


def backtest(counts: DataFrame, seconds: int = 5) -> DataFrame:
    """(band, buckets, rose, mean_probability, rose_share): for each tenth of predicted probability, how
    many buckets were followed by one with more posts.  The newest bucket has no next one yet."""
    next_bucket = F.make_dt_interval(secs=F.lit(seconds))
    after = counts.select((F.col("bucket_start") - next_bucket).alias("bucket_start"), F.col("n").alias("after"))
    newest = counts.agg(F.max("bucket_start")).scalar()
    rose = F.coalesce("after", F.lit(0)) > F.col("n")
    return (trend(counts, seconds=seconds).where(F.col("bucket_start") < newest)
            .join(after, "bucket_start", "left")
            .groupBy(F.floor(F.col("probability") * 10).cast("int").alias("band"))
            .agg(F.count(F.lit(1)).alias("buckets"), F.count_if(rose).alias("rose"),
                 F.avg("probability").alias("mean_probability"))
            .withColumn("rose_share", F.col("rose") / F.col("buckets")))


def trend_message(probability: Column, n: Column) -> Column:
    return F.concat(F.lit("probability: "), significant_12(probability),
                    F.lit("current count:"), n.cast("string"))


def trend_messages(posterior: DataFrame) -> DataFrame:
    """(bucket_start, message): ``probability: <p>current count:<n>``."""
    return posterior.select("bucket_start",
                            trend_message(F.col("probability"), F.col("n")).alias("message"))


def state_trend_board(posterior: DataFrame, states: DataFrame) -> DataFrame:
    """All states coloured by the latest score: pct, then green = 255 pct / 100, red = 255 - green.

    The latest score is a scalar subquery, so no join with the states is needed.
    """
    latest = posterior.agg(F.max_by("probability", "bucket_start")).scalar()
    pct = F.floor(F.lit(100.0) * latest).cast("int")
    green = F.lit(255.0) * pct / F.lit(100.0)
    return states.select("state", pct.alias("pct"), (F.lit(255.0) - green).alias("red"),
                         green.alias("green"), F.lit(0.0).alias("blue"))


def count_report(counts: DataFrame, seconds: int = 5, minute: int = 60) -> DataFrame:
    """(bucket_start, label, n): each active bucket's own count (batch) and the count of the
    trailing minute ending with it (minute)."""
    lagged = lag_counts(counts, minute // seconds, seconds)
    minute_n = _running(F.col("c"), minute // seconds - 1)
    batch = counts.select("bucket_start", F.lit("batch").alias("label"), "n")
    rolling = lagged.select("bucket_start", F.lit("minute").alias("label"), minute_n.alias("n"))
    return batch.unionByName(rolling)


def running_total(posts: DataFrame) -> DataFrame:
    """(n): the number of posts."""
    return posts.agg(F.count(F.lit(1)).alias("n"))
