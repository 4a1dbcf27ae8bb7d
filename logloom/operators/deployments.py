"""Compare each deployment of a service with the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json import with_json_fields
from .reports import is_error


def compare_deployments(logs: DataFrame) -> DataFrame:
    """One row per service and deployment: its error rate, the change since the last one, and new error messages.

    A message is new if no error line of the service, with or without a
    deployment, has it at an earlier time than the deployment's first line.
    Lines are reduced to one row per service, deployment and error message
    first; all else is computed from these. Lines without a service form one
    service; lines without a timestamp are left out.
    """
    parsed, fields = with_json_fields(logs.where("timestamp is not null"), ["app_id", "deployment_id"])
    lines = parsed.select(
        fields.text("app_id").alias("service"), fields.text("deployment_id").alias("deployment"), "timestamp",
        F.coalesce(is_error(F.col("level")), F.lit(False)).alias("error"), "message",
    ).where("error or deployment is not null")
    kinds = lines.groupBy("service", "deployment", "error", F.when(F.col("error"), F.col("message")).alias("message")).agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first_ts")
    )
    deployed = kinds.where("deployment is not null")
    deployments = deployed.groupBy("service", "deployment").agg(
        F.min("first_ts").alias("first_ts"), F.sum("n").alias("n_lines"), F.sum(F.when(F.col("error"), F.col("n")).otherwise(0)).alias("n_errors")
    ).withColumn("error_rate", F.col("n_errors") / F.col("n_lines"))

    # When each service first had each message, beside every deployment that has it.
    messages = kinds.where("error and message is not null").groupBy("service", "message").agg(
        F.min("first_ts").alias("seen"), F.collect_set("deployment").alias("deployments")
    )
    having = messages.select(F.col("service").alias("__service"), F.explode("deployments").alias("__deployment"), "message", "seen")
    same = F.col("service").eqNullSafe(F.col("__service")) & (F.col("deployment") == F.col("__deployment"))
    new = deployments.join(having, same & (F.col("seen") >= F.col("first_ts")), "left").groupBy(*deployments.columns).agg(
        F.sort_array(F.collect_set("message")).alias("new_messages")
    )
    order = Window.partitionBy("service").orderBy("first_ts", "deployment")
    return new.select(
        "service", "deployment", "first_ts", "n_lines", "n_errors", "error_rate", F.lag("deployment").over(order).alias("previous"),
        (F.col("error_rate") - F.lag("error_rate").over(order)).alias("rate_change"), "new_messages",
    )
