"""Series of requests per party, in time order.

A party can hold a tenth of the whole history, so no step gathers a party's requests in one task.
The history is cut into ranges by party, time and id.  Each range works out its own part of a series,
and what a range needs from the ones before it is carried over.  Only parties that lie across the
border of two ranges need that, and there are fewer of those than ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requeue.functions.text import present
from requeue.operators.answers import with_first_answer
from requeue.operators.predicates import is_unanswered
from requeue.operators.spread import in_ranges, tasks_for


def request_series(log: DataFrame) -> DataFrame:
    """Requests with a time and tax number as (tax_number, request_ts, request_id, tax_type, answered, part).

    ``part`` numbers the ranges in order; copies of a request lie in the same one.
    """
    requests = log.filter(present("tax_number") & F.col("request_ts").isNotNull()).select(
        "tax_number", "request_ts", "request_id", "tax_type", (~is_unanswered()).alias("answered")
    )
    return in_ranges(requests, "tax_number", "request_ts", "request_id")


def split_parties(series: DataFrame) -> DataFrame:
    """Tax numbers that lie in several parts: each is the last of one part and the first of another."""
    edges = series.groupBy("part").agg(F.array(F.min("tax_number"), F.max("tax_number")).alias("edges"))
    ends = edges.select("part", F.explode("edges").alias("tax_number")).distinct()
    return ends.groupBy("tax_number").agg(F.count(F.lit(1)).alias("parts")).filter("parts > 1").select("tax_number")


def _placed(series: DataFrame) -> DataFrame:
    """Each request once, with its place in its part and the last answered place before it there."""
    in_order = Window.partitionBy("tax_number", "part").orderBy("request_ts", "request_id")
    request = F.struct("request_ts", "request_id")
    once = series.select(
        "*", F.dense_rank().over(in_order).alias("place"),
        F.coalesce(F.lag(request).over(in_order) == request, F.lit(False)).alias("copy"),
    ).filter(~F.col("copy"))
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return once.withColumn("answered_place", F.max(F.when(F.col("answered"), F.col("place"))).over(before))


def numbered_attempts(log: DataFrame) -> DataFrame:
    """Each request with its ``attempt``: how many requests of its party, itself included, came since an answered one."""
    series = request_series(log)
    # One row per part of a party that lies in several: fewer than twice the number of parts.
    split = _placed(series.join(F.broadcast(split_parties(series)), "tax_number", "left_semi"))
    totals = split.groupBy("tax_number", "part").agg(
        F.max("place").alias("places"), F.max(F.when(F.col("answered"), F.col("place"))).alias("last_answered")
    )
    earlier = Window.partitionBy("tax_number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offset = totals.withColumn("offset", F.coalesce(F.sum("places").over(earlier), F.lit(0)))
    answered = F.coalesce(F.max(F.col("offset") + F.col("last_answered")).over(earlier), F.lit(0))
    carried = offset.select("tax_number", "part", (F.col("offset") - answered).alias("carried"))
    since = F.coalesce(-F.col("answered_place"), "carried", F.lit(0))
    return _placed(series).join(F.broadcast(carried), ["tax_number", "part"], "left").select(
        "tax_number", "request_ts", "request_id", "tax_type", "answered", (F.col("place") + since).alias("attempt")
    )


def attempts_to_answer(log: DataFrame) -> DataFrame:
    """Per request type and attempt: requests, how many of them were answered, and their parties."""
    by_party = numbered_attempts(log).groupBy("tax_type", "attempt", "tax_number").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("answered").alias("answered")
    )
    return by_party.groupBy("tax_type", "attempt").agg(
        F.sum("requests").alias("requests"), F.sum("answered").alias("answered"), F.count(F.lit(1)).alias("parties")
    )


def resend_timing(log: DataFrame, answers: DataFrame) -> DataFrame:
    """Per request type and days waited: resends, and what became of them.

    A resend follows a request of its party that had no answer by then.  It was needless if that answer still
    came, helped if only the resend was answered, and was futile if neither was.
    """
    requests = log.filter(present("tax_number") & F.col("request_ts").isNotNull()).select(
        "tax_number", "request_ts", "request_id", "tax_type"
    )
    tasks = tasks_for(log, answers)
    series = in_ranges(with_first_answer(requests, answers, tasks), "tax_number", "request_ts", "request_id", parts=tasks)
    request = F.struct("request_ts", "request_id", "answered_ts")
    # The first request in a part follows the party's last one in the part before.
    split = series.join(F.broadcast(split_parties(series)), "tax_number", "left_semi")
    last = split.groupBy("tax_number", "part").agg(F.max(request).alias("last"))
    carried = last.select("tax_number", "part", F.lag("last").over(Window.partitionBy("tax_number").orderBy("part")).alias("carried"))
    in_order = Window.partitionBy("tax_number", "part").orderBy("request_ts", "request_id")
    dealt = series.repartition(tasks, "tax_number", "part")
    followed = dealt.join(F.broadcast(carried), ["tax_number", "part"], "left").select(
        "tax_type", "request_ts", "answered_ts", F.coalesce(F.lag(request).over(in_order), "carried").alias("earlier")
    )
    came = F.col("earlier.answered_ts")
    resent = followed.filter(F.col("earlier").isNotNull() & (came.isNull() | (came > F.col("request_ts"))))
    helped = F.col("answered_ts").isNotNull()
    return resent.groupBy("tax_type", F.datediff("request_ts", "earlier.request_ts").alias("days_waited")).agg(
        F.count(F.lit(1)).alias("resends"), F.count_if(came.isNotNull()).alias("needless"),
        F.count_if(came.isNull() & helped).alias("helped"), F.count_if(came.isNull() & ~helped).alias("futile"),
    )
