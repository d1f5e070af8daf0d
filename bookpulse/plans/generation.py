"""Writing tasks kept in a standing results table: a task's generator call is made once, whatever stops the job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.operators.prompts import RESULT_SCHEMA, accepted_requests, build_prompts, generate
from bookpulse.sources.standing import StandingTables
from bookpulse.sources.tables import materialize

TABLE = "generation_results"
#: How the texts begin that were stored as content when generation had failed.
ERROR_PREFIXES = ("生成失败：", "生成内容时")


def call_once(tables: StandingTables, todo: DataFrame, generator: Callable[[str], str]) -> DataFrame:
    """The result rows of ``todo``, with calls only for tasks that no stopped run has finished since the last commit.

    Results are logged as each Spark task ends, not when the job does, so a stopped job loses only what its running
    tasks had done. A commit starts a new log.
    """
    log = tables.folder(f"generator_calls/after={max(tables.versions(), default=-1)}")
    calls = tables.spark.read.schema(RESULT_SCHEMA).parquet(log)
    (generate(todo.join(calls.select("task_id"), "task_id", "left_anti"), generator)
     .write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(log))
    calls = tables.spark.read.schema(RESULT_SCHEMA).parquet(log)
    return calls.join(todo.select("task_id"), "task_id", "left_semi").dropDuplicates(["task_id"]).select(*calls.columns)


def generate_into(tables: StandingTables, requests: DataFrame, templates: DataFrame, generator: Callable[[str], str]) -> DataFrame:
    """Generate for accepted requests that have no row in the standing results yet, add the new rows there, and return them."""
    todo = materialize(accepted_requests(requests, templates).join(tables.read(TABLE).select("task_id"), "task_id", "left_anti"), "accepted_requests")
    rows = materialize(call_once(tables, todo, generator), "generated")
    tables.commit({TABLE: (rows.drop("request_id"), None)})
    return rows


def retry_generation(tables: StandingTables, templates: DataFrame, generator: Callable[[str], str],
                     error_prefixes: tuple[str, ...] = ERROR_PREFIXES) -> DataFrame:
    """Generate again for tasks that failed, were interrupted or hold an error message as content.

    The standing results get the new outcomes in place of the old rows. Returns all of them with ``retried``. A task is
    'failed' with an error if its prompt is rejected or the generator raises, gives no text or gives an error message. No
    other worker may be running, as tasks in 'processing' count as interrupted.
    """
    def is_error(text: str) -> bool:
        return text.startswith(tuple(error_prefixes))

    def checked(prompt: str) -> str:
        text = generator(prompt)
        if isinstance(text, str) and is_error(text):
            raise ValueError(text)
        return text

    results = tables.read(TABLE)
    message = F.lit(False)
    for prefix in error_prefixes:
        message |= F.col("content").startswith(prefix)
    sound = (F.col("status") == "completed") & (F.length("content") > 0) & ~message
    due = materialize(results.where(~F.coalesce(sound, F.lit(False))), "due_tasks")
    prompts = materialize(build_prompts(due.select(F.col("task_id").alias("request_id"), "writing_type", "tags", "tag_infos"), templates)
                          .select(F.col("request_id").alias("task_id"), "prompt", "reject_reason"), "retry_prompts")
    todo = due.join(prompts.where("reject_reason is null"), "task_id").withColumn("request_id", F.col("task_id"))
    outcome = call_once(tables, todo, checked).select(
        "task_id", F.col("status").alias("new_status"), F.col("content").alias("new_content"), F.col("error").alias("new_error"), F.col("updated_at").alias("ended_at"))
    rows = due.join(prompts, "task_id").join(outcome, "task_id", "left")
    changed = {
        "status": F.coalesce("new_status", F.lit("failed")), "content": F.col("new_content"),
        "error": F.when(F.coalesce("new_status", F.lit("")) != "completed", F.coalesce("new_error", F.concat(F.lit("rejected: "), "reject_reason"))),
        "updated_at": F.greatest("updated_at", F.coalesce("ended_at", F.current_timestamp())),
    }
    tables.commit({TABLE: (rows.select(*[changed.get(c, F.col(c)).alias(c) for c in results.columns]), due.select("task_id"))})
    return tables.read(TABLE).join(due.select("task_id", F.lit(True).alias("retried")), "task_id", "left").select(
        *results.columns, F.coalesce("retried", F.lit(False)).alias("retried"))
