"""Active users over any span of days, from one small summary per day.

A summary is a HyperLogLog sketch of the users seen that day: at most 32 KB,
however many there are. Sketches of several days combine into that of the whole
span, and late attempts into a stored day, without reading any attempts again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard.session import temporary_results
from scoreboard.sources.sinks import ResultTable

DAILY_USERS = T.StructType([T.StructField("day", T.DateType()), T.StructField("users", T.BinaryType())])
SPANS = (1, 7, 30)
#: Log of a sketch's registers; estimates are off by 0.6 percent (one standard deviation).
REGISTERS = 15


def daily_users(attempts: DataFrame) -> DataFrame:
    """day, users: a sketch of the known users of each day with attempts."""
    return attempts.groupBy(F.to_date("submittedAt").alias("day")).agg(F.hll_sketch_agg("userId", REGISTERS).alias("users"))


def add_attempts(attempts: DataFrame, summaries: ResultTable) -> DataFrame:
    """Take attempts, late ones and repeats included, into the stored summaries; returns them read back."""
    with temporary_results(attempts.sparkSession):
        summaries.create_if_absent()
        fresh = daily_users(attempts)
        stored = summaries.read().join(fresh.select("day"), "day", "left_semi")
        both = stored.unionByName(fresh).groupBy("day").agg(F.hll_union_agg("users").alias("users"))
        summaries.upsert(both, ["day"])
    return summaries.read()


def active_users(summaries: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """day, span_days, active_users: different users in the span of days that ends with each day."""
    lengths = F.explode(F.array(*[F.lit(n) for n in spans])).alias("span_days")
    ends = F.explode(F.sequence("day", F.date_add("day", F.col("span_days") - 1))).alias("end")
    spread = summaries.select("day", "users", lengths).select("span_days", "users", ends)
    days = summaries.select(F.col("day").alias("end"))
    count = F.round(F.hll_sketch_estimate(F.hll_union_agg("users"))).cast("long")
    return spread.join(days, "end").groupBy(F.col("end").alias("day"), "span_days").agg(count.alias("active_users"))
