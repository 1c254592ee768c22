"""What the bureau's answers say about the requests they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requeue.functions.clock import micros_between
from requeue.functions.text import present
from requeue.operators.spread import running_totals, tasks_for
from requeue.settings import DEFAULT_SETTINGS, Settings

ANSWER_COLUMNS = ("screening_status", "registry_status")
MICROS_PER_HOUR = 3_600_000_000
# Tasks that count the requests of one day with the same wait.
SHARES = 16


def with_first_answer(requests: DataFrame, answers: DataFrame, tasks: int) -> DataFrame:
    """``requests``, each once, with ``answered_ts``: when it first got a status of either kind."""
    given = answers.filter(present("screening_status") | present("registry_status"))
    timed = given.filter(F.col("request_id").isNotNull() & F.col("answered_ts").isNotNull()).select("request_id", "answered_ts")
    first = timed.repartition(tasks, "request_id").groupBy("request_id").agg(F.min("answered_ts").alias("answered_ts"))
    # Copies go after the join, which has already brought them together.
    return requests.repartition(tasks, "request_id").join(first, "request_id", "left").distinct()


def answer_times(log: DataFrame, answers: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per tax type and request day: requests, answered and late ones, and the median and 90 % wait in hours.

    An answer is late if it comes on a day when no sweep looks back to the request any more.  Equal
    waits are counted first, in shares, and their ranks are worked out in ranges, so the waits of
    a busy day never meet in one task.
    """
    tasks = tasks_for(log, answers)
    requests = log.filter(F.col("request_ts").isNotNull()).select("request_id", "tax_type", "request_ts")
    day = F.to_date("request_ts")
    waits = with_first_answer(requests, answers, tasks).select(
        F.struct("tax_type", day.alias("request_day")).alias("kind"), micros_between("request_ts", "answered_ts").alias("wait"),
        (F.to_date("answered_ts") > F.date_add(day, settings.look_back_days)).alias("late"),
        F.pmod(F.xxhash64("request_id"), F.lit(SHARES)).alias("share"),
    )
    counted = waits.repartition(tasks, "kind", "wait", "share").groupBy("kind", "wait", "share", "late").agg(F.count(F.lit(1)).alias("requests"))
    counted = counted.withColumn("answered", F.when(F.col("wait").isNotNull(), F.col("requests")).otherwise(0))
    ranked = running_totals(counted, "kind", "wait", "answered", tasks)

    def hours(percent: int):
        """The smallest wait that this share of the answered requests don't exceed."""
        reached = F.col("upto") * 100 >= F.col("total") * percent
        return F.min(F.when(reached & F.col("wait").isNotNull(), F.col("wait"))) / F.lit(float(MICROS_PER_HOUR))

    return ranked.groupBy("kind").agg(
        F.sum("requests").alias("requests"), F.sum("answered").alias("answered"),
        F.sum(F.when(F.col("late"), F.col("requests")).otherwise(0)).alias("late"),
        hours(50).alias("median_hours"), hours(90).alias("p90_hours"),
    ).select("kind.*", "requests", "answered", "late", "median_hours", "p90_hours")


def with_answers(log: DataFrame, answers: DataFrame) -> DataFrame:
    """The history with the newest answered value of each status; a request without one keeps what is stored.

    Newest is the latest answer time, then the highest answer id; an answer without a time is older than all others.
    """
    newest = [
        F.max(F.when(present(c), F.struct("answered_ts", "answer_id", F.col(c).alias("value")))).alias(f"new_{c}") for c in ANSWER_COLUMNS
    ]
    values = answers.filter(F.col("request_id").isNotNull()).groupBy("request_id").agg(*newest)
    answered = {c: F.coalesce(F.col(f"new_{c}.value"), F.col(c)) for c in ANSWER_COLUMNS}
    return log.join(values, "request_id", "left").withColumns(answered).select(*log.columns)


def without_request(log: DataFrame, answers: DataFrame) -> DataFrame:
    """Answers to requests that the history doesn't hold, once per answer id."""
    return answers.join(log.select("request_id"), "request_id", "left_anti").select(*answers.columns).dropDuplicates(["answer_id"])
