"""Request telemetry over the service's access log: counts, latency buckets, rates, quantiles.

Lines shipped twice share an ``event_id`` and count once.  Timestamps are
instants; all window arithmetic goes through epoch microseconds, so results do
not depend on the session time zone.

Sliding five-minute windows every 15 seconds put each event in 20 windows.  In
batch the events are first reduced to one row per 15-second slot and label set
(map-side combine), and only those slot rows are fanned out to their 20
windows, so the fan-out is bounded by time and labels rather than by events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.numeric import known
from hourcast.functions.timecols import floor_instant

# Latency bucket upper bounds in seconds (the service's histogram), then +Inf.
BUCKET_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.0, 5.0, 10.0]
WINDOW_SECONDS = 300
SLIDE_SECONDS = 15
LABELS = ["method", "path", "status"]


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per event_id (lines with equal event_id are copies)."""
    return log.dropDuplicates(["event_id"])


def request_counts(log: DataFrame) -> DataFrame:
    """Count of distinct requests per method, path and status, labels taken exactly as stored."""
    return distinct_events(log).groupBy(*LABELS).agg(F.count(F.lit(1)).alias("count"))


def bucket_counts(duration: Column) -> list[Column]:
    """Cumulative counts at each bound, the last (+Inf) being the count of known durations."""
    return [F.count_if(duration <= F.lit(b)) for b in BUCKET_BOUNDS] + [F.count(duration)]


def latency_histogram(log: DataFrame) -> DataFrame:
    """Cumulative latency buckets, sum and count per method and path (known durations only)."""
    ev = distinct_events(log).where(F.col("duration_s").isNotNull())
    d = F.col("duration_s")
    return ev.groupBy("method", "path").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(d).alias("sum_s"),
        F.array(*bucket_counts(d)).alias("buckets"),
    )


def _slot_windows(slot_start: Column) -> Column:
    """Starts of the 20 windows containing a 15-second slot."""
    per = WINDOW_SECONDS // SLIDE_SECONDS
    return F.transform(
        F.sequence(F.lit(0), F.lit(per - 1)),
        lambda k: F.timestamp_micros(F.unix_micros(slot_start) - k * F.lit(SLIDE_SECONDS * 1_000_000)),
    )


def _window_end(start: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(WINDOW_SECONDS * 1_000_000))


def request_rate(log: DataFrame) -> DataFrame:
    """Requests per second over sliding 5-minute windows every 15 s, per method, path and status."""
    ev = distinct_events(log).select(*LABELS, floor_instant("ts", SLIDE_SECONDS).alias("slot"))
    return rates_of_slots(ev.groupBy("slot", *LABELS).agg(F.count(F.lit(1)).alias("n")))


def rates_of_slots(per_slot: DataFrame) -> DataFrame:
    """Rates per sliding window from the number ``n`` of requests in each 15-second ``slot`` and label set."""
    fanned = per_slot.select(F.explode(_slot_windows(F.col("slot"))).alias("window_start"), *LABELS, "n")
    agg = fanned.groupBy("window_start", *LABELS).agg(F.sum("n").alias("count"))
    return agg.select(
        "window_start",
        _window_end(F.col("window_start")).alias("window_end"),
        *LABELS,
        "count",
        (F.col("count") / F.lit(float(WINDOW_SECONDS))).alias("rate"),
    )


def quantile_from_buckets(counts: Column, total: Column, q: float = 0.95) -> Column:
    """Histogram quantile: linear interpolation inside the first bucket reaching q*total.

    The first bucket starts at 0 with count 0; when the quantile falls in the
    +Inf bucket the largest finite bound is returned.
    """
    bounds = F.array(*[F.lit(b) for b in BUCKET_BOUNDS])
    n = len(BUCKET_BOUNDS) + 1
    rank = total * F.lit(q)
    idx = F.element_at(F.filter(F.sequence(F.lit(1), F.lit(n)), lambda i: F.element_at(counts, i) >= rank), 1)
    lower = F.when(idx == 1, F.lit(0.0)).otherwise(F.element_at(bounds, F.greatest(idx - 1, F.lit(1))))
    upper = F.element_at(bounds, F.least(idx, F.lit(n - 1)))
    c_prev = F.when(idx == 1, F.lit(0)).otherwise(F.element_at(counts, F.greatest(idx - 1, F.lit(1))))
    c_i = F.element_at(counts, idx)
    frac = (rank - c_prev) / (c_i - c_prev)
    return F.when(idx == n, F.lit(BUCKET_BOUNDS[-1])).otherwise(lower + (upper - lower) * frac)


def latency_p95(log: DataFrame, q: float = 0.95) -> DataFrame:
    """95th-percentile latency per sliding 5-minute window across all routes, from the buckets."""
    ev = distinct_events(log).where(F.col("duration_s").isNotNull())
    d = F.col("duration_s")
    per_slot = ev.groupBy(floor_instant("ts", SLIDE_SECONDS).alias("slot")).agg(
        *[c.alias(f"b{i}") for i, c in enumerate(bucket_counts(d))]
    )
    k = len(BUCKET_BOUNDS) + 1
    fanned = per_slot.select(F.explode(_slot_windows(F.col("slot"))).alias("window_start"), *[f"b{i}" for i in range(k)])
    agg = fanned.groupBy("window_start").agg(*[F.sum(f"b{i}").alias(f"b{i}") for i in range(k)])
    counts = F.array(*[F.col(f"b{i}") for i in range(k)])
    return agg.select(
        "window_start",
        _window_end(F.col("window_start")).alias("window_end"),
        F.col(f"b{k - 1}").alias("total"),
        quantile_from_buckets(counts, F.col(f"b{k - 1}"), q).alias("p95"),
    )


def latency_percentiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per method, path and UTC hour.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    n/accuracy), so a hot route does not gather its durations in one place.
    """
    ev = distinct_events(log).where(F.col("duration_s").isNotNull())
    q = F.percentile_approx("duration_s", [0.5, 0.95, 0.99], accuracy)
    agg = ev.groupBy("method", "path", floor_instant("ts", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select(
        "method", "path", "hour", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def request_outcomes(log: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per captured forecast request: status and latency beside its decoded size and outcome.

    Among several distinct events of one request the smallest event_id is used.
    """
    captured = distinct_events(log.where(F.col("request_id").isNotNull()))
    first = captured.groupBy("request_id").agg(F.min_by(F.struct("status", "duration_s"), "event_id").alias("_e"))
    return first.join(sizes, "request_id").select(
        "request_id", F.col("_e.status").alias("status"), F.col("_e.duration_s").alias("duration_s"), "points", "h", "error"
    )


def latency_by_size(outcomes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate latency quantiles of ``request_outcomes`` by the length of the decoded series.

    Bands start at 0 (no series, as in requests that can't be read) and at each power of ten.
    """
    digits = F.length(F.col("points").cast("string"))
    start = F.when(F.col("points") > 0, F.rpad(F.lit("1"), digits, "0").cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    q = F.percentile_approx("duration_s", [0.5, 0.95, 0.99], accuracy)
    bands = outcomes.where(known("duration_s")).groupBy(start.alias("points_from")).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return bands.select("points_from", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
