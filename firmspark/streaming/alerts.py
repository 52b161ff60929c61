"""Watching enrichment while it runs: hourly outcomes by cause, with an alert
for each hour whose success rate misses its target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lexicon import SUCCESS_STATUSES
from ..operators.merge import store_table
from ..session import list_names
from ..sources.tables import stream_parquet
from .triggers import TASK_LOG_SCHEMA, keep_state_on_disk

CAUSES = {"rate_limited": "http 429", "not_found": "http 404", "timeout": "timeout", "parse_error": "jsondecodeerror"}
SUCCESS_TARGET = 95.0


def hourly_outcomes(attempts: DataFrame, target: float = SUCCESS_TARGET) -> DataFrame:
    """Per UTC hour, attempts that succeeded and those that failed by cause.

    Skipped attempts do not count.  A failure's cause is the first of ``CAUSES``
    that the first line of its error names, or ``other``; the status
    ``parse_error`` is a cause of its own.  ``alert`` tells that the success
    rate is not above ``target`` percent.
    """
    status = F.coalesce("status", F.lit(""))
    line = F.lower(F.regexp_extract(F.coalesce("error", F.lit("")), r"\A[^\r\n]*", 0))
    outcome = F.when(status.isin(*SUCCESS_STATUSES), "successes")
    for cause, mark in CAUSES.items():
        named = line.contains(mark)
        outcome = outcome.when(named | (status == "parse_error") if cause == "parse_error" else named, cause)
    counted = attempts.where(status != "skipped").select(F.date_trunc("hour", "event_time").alias("hour"), outcome.otherwise("other").alias("outcome"))
    kinds = ["successes", *CAUSES, "other"]
    hours = counted.groupBy("hour").agg(*[F.count_if(F.col("outcome") == k).alias(k) for k in kinds])
    share = 100.0 * F.col("successes") / sum((F.col(k) for k in kinds[1:]), F.col("successes"))
    return hours.withColumn("success_pct", share).withColumn("alert", F.col("success_pct") <= target)


def stream_alerts(spark: SparkSession, source: str, out: str) -> tuple[str, str]:
    """Keep hourly outcomes of the task log at ``source`` as it grows.

    Returns the table of hours, a new version per micro-batch, and the folder
    of alerts, where each hour appears once: in the first micro-batch that
    finds it below the target.  Attempts logged twice count once, however
    late they arrive.  A restart goes on from the checkpoint; a micro-batch
    that runs again replaces its own alerts.
    """
    hours, alerts = f"{out}/hours", f"{out}/alerts"
    keep_state_on_disk(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        version = store_table(batch, hours)
        raised = spark.read.parquet(version).where("alert").drop("alert")
        earlier = [f"{alerts}/{name}" for name in list_names(spark, alerts) if 0 <= _batch_of(name) < batch_id]
        if earlier:
            raised = raised.join(spark.read.parquet(*earlier).select("hour"), "hour", "left_anti")
        raised.write.mode("overwrite").parquet(f"{alerts}/batch={batch_id}")

    attempts = stream_parquet(spark, source, TASK_LOG_SCHEMA).dropDuplicates(["attempt_id"])
    query = (
        hourly_outcomes(attempts)
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return hours, alerts


def _batch_of(folder: str) -> int:
    name, _, number = folder.partition("=")
    return int(number) if name == "batch" else -1


STREAM_ALERTS_SQL = """
WITH a AS (
  SELECT DISTINCT ON (attempt_id) date_trunc('hour', event_time) AS hour, coalesce(status, '') AS s,
    lower(regexp_extract(coalesce(error, ''), '^[^\\r\\n]*')) AS e
  FROM task_log
), k AS (
  SELECT hour, CASE WHEN s IN ('ok', 'success') THEN 'successes' WHEN contains(e, 'http 429') THEN 'rate_limited'
    WHEN contains(e, 'http 404') THEN 'not_found' WHEN contains(e, 'timeout') THEN 'timeout'
    WHEN contains(e, 'jsondecodeerror') OR s = 'parse_error' THEN 'parse_error' ELSE 'other' END AS k
  FROM a WHERE s <> 'skipped'
)
SELECT hour, count(*) FILTER (k = 'successes') AS successes, count(*) FILTER (k = 'rate_limited') AS rate_limited,
  count(*) FILTER (k = 'not_found') AS not_found, count(*) FILTER (k = 'timeout') AS timeout,
  count(*) FILTER (k = 'parse_error') AS parse_error, count(*) FILTER (k = 'other') AS other,
  100.0::DOUBLE * count(*) FILTER (k = 'successes') / count(*) AS success_pct, success_pct <= 95 AS alert
FROM k GROUP BY hour
"""
