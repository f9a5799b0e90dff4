"""Prediction requests: parse raw JSON bodies and score them, in batch or as a stream.

The same column expressions parse and score a request in both modes, so every streamed row
equals batch scoring of the same record.  The stream appends to a Parquet table through
Spark's file sink, whose commit log and the query checkpoint make a stopped and restarted
query resume without losing or repeating a record.  The model is loaded once per query.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refrain.functions.dates import utc_day
from refrain.functions.text import text_to_words
from refrain.operators.classify import score_text
from refrain.plans.training import MODEL_NAME, ensure_model
from refrain.sources.models import load_pipeline
from refrain.sources.tables import fingerprint, is_folder, read_table, table_path, workspace, write_table

REQUESTS = "score_requests"
TEXT_KEY = "lyrics"
# What Spark says when two runs of one streaming query meet.
CHECKPOINT_IN_USE = ("CONCURRENT_STREAM_LOG_UPDATE", "CONCURRENT_QUERY", "ConcurrentModificationException")
KEEP = ["request_id", "received_at", "client", "status"]


class _Written(str):
    """A JSON number as it was written."""


def _not_json(constant: str):
    raise ValueError(f"{constant} is not JSON")


def parse_body(body: str | None, key: str = TEXT_KEY) -> tuple[str, str | None]:
    """Status and text of a raw request body.

    The status is ``invalid_body`` unless the body is exactly one JSON object.  The text is the value of ``key`` (exact case): a
    string with its escapes decoded, ``""`` when the key is absent, null for null, and otherwise JSON text, numbers as written.
    """
    try:
        found = json.loads(body or "", parse_int=_Written, parse_float=_Written, parse_constant=_not_json)
        if not isinstance(found, dict):
            return "invalid_body", None
        value = found.get(key, "")
        if value is not None and not isinstance(value, str):
            value = json.dumps(json.loads(body)[key], ensure_ascii=False, separators=(",", ":"))
    except (ValueError, RecursionError):
        return "invalid_body", None
    # Half of a surrogate pair can be escaped in JSON but is no text.
    return "ok", None if value is None else str(value).encode("utf-8", "replace").decode()


@F.pandas_udf(StructType().add("status", "string").add("lyrics", "string"))
def _parsed(bodies: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([parse_body(body) for body in bodies], columns=["status", "lyrics"], dtype=object)


def parse_requests(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``status`` and ``lyrics`` parsed from each raw body; no row is dropped."""
    return df.withColumn("_parsed", _parsed(body)).withColumns(
        {"status": F.col("_parsed.status"), "lyrics": F.col("_parsed.lyrics")}).drop("_parsed")


def score_requests(model: PipelineModel, parsed: DataFrame) -> DataFrame:
    """Score parsed requests; invalid bodies and null or wordless lyrics get null predictions."""
    return score_text(model, parsed, KEEP)


def parse_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests; invalid bodies are also written to a quarantine table with their ids."""
    parsed = parse_requests(read_table(spark, tables_dir, REQUESTS)).select(
        "request_id", "received_at", "client", "status", "lyrics", "body")
    quarantine = workspace(spark, "quarantine", "requests", fingerprint(spark, [table_path(tables_dir, REQUESTS)]))
    write_table(parsed.filter(F.col("status") == "invalid_body").select("request_id", "received_at", "client", "body"),
                quarantine)
    return parsed.drop("body")


def table_stream_source(spark: SparkSession, path: str) -> tuple[str, str]:
    """Folder and file pattern that stream a table: its own folder, or the one that holds its only file."""
    if is_folder(spark, path):
        return path, "*.parquet"
    return tuple(path.rsplit("/", 1))


def request_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Request files of a folder as a stream, taken in arrival (modification) order."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Let queries started inside keep their state in RocksDB, so that it may outgrow the executors' memory."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_scoring_stream(stream: DataFrame, model: PipelineModel, output_dir: str, checkpoint_dir: str,
                       available_now: bool = True, once: bool = False):
    """Start the scoring query that appends to ``output_dir``; returns the running query.

    With ``once``, later copies of a request id are dropped before they are scored.  The ids that were seen are part of the
    checkpoint and never expire, so a copy may come at any time.
    """
    requests = stream.dropDuplicates(["request_id"]) if once else stream
    scored = score_requests(model, parse_requests(requests))
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_on_disk(stream.sparkSession):
        return writer.start()


def score_request_folder(spark: SparkSession, source_dir: str, pattern: str, model_dir: str, output_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = 1000, once: bool = False) -> DataFrame:
    """Score every request file that has arrived, resuming from the checkpoint; returns the output table.

    A backlog is taken in micro-batches of at most ``max_files_per_trigger`` files, so the
    size of one batch does not grow with the backlog.  ``once`` answers each request id once, however often it is delivered.
    """
    model = load_pipeline(model_dir)
    for attempt in range(3):
        try:
            query = run_scoring_stream(request_stream(spark, source_dir, pattern, max_files_per_trigger),
                                       model, output_dir, checkpoint_dir, once=once)
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()
            return spark.read.parquet(output_dir)
        except Exception as error:
            # Another run of the same query holds the checkpoint; resume after it finishes.
            if attempt == 2 or not any(sign in str(error) for sign in CHECKPOINT_IN_USE):
                raise
            time.sleep(5 * (attempt + 1))


def stream_folder(spark: SparkSession, job: str, table: str, *inputs: str) -> str:
    """Where a stream over a table keeps its checkpoint and output.

    It depends on the table's path and on the content of other ``inputs``, such as a model, so a stream goes on where it stopped after new
    files have landed.  A table that is one file can't grow but by being replaced, and then counts as another one.
    """
    lone = [] if is_folder(spark, table) else [table]
    return workspace(spark, "streams", job, fingerprint(spark, [*inputs, *lone], table=table))


def score_requests_stream(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Stream the request table through a saved genre model into an output table.

    ``model_dir`` is the folder that training wrote, by default that of the folder's own songs.  Files that were scored by an
    earlier run with this model are not scored again.
    """
    model = f"{model_dir or ensure_model(spark, tables_dir)}/{MODEL_NAME}"
    table = table_path(tables_dir, REQUESTS)
    base = stream_folder(spark, "requests", table, model)
    return score_request_folder(spark, *table_stream_source(spark, table), model, f"{base}/output", f"{base}/checkpoint")


def answer_requests_once(spark: SparkSession, source_dir: str, model_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """One answer per request id from a folder of request files that keeps growing, with the model that training left in ``model_dir``.

    Requests may be delivered again or late, in any file.  Each run takes up the files that have landed since the last one.
    """
    model = f"{model_dir}/{MODEL_NAME}"
    base = stream_folder(spark, "answers", source_dir, model)
    return score_request_folder(spark, source_dir, "*.parquet", model, f"{base}/output", f"{base}/checkpoint", max_files_per_trigger, once=True)


def judge_requests(requests: DataFrame) -> DataFrame:
    """``request_id, client, day, verdict``: ``invalid``, ``unscorable`` (no text or no words left) or ``fine``."""
    words = F.coalesce(F.size(text_to_words("lyrics")), F.lit(0))
    return parse_requests(requests).select(
        "request_id", "client", utc_day("received_at").alias("day"),
        F.when(F.col("status") == "invalid_body", "invalid").when(F.col("lyrics").isNull() | (words <= 0), "unscorable")
        .otherwise("fine").alias("verdict"))


def request_health(judged: DataFrame) -> DataFrame:
    """Requests, replays, invalid bodies and unscorable texts per client and day; copies are one request."""
    once = judged.groupBy("request_id", "client", "day", "verdict").agg(F.count("*").alias("n"))
    return once.groupBy("client", "day").agg(
        F.count("*").alias("n_requests"), F.sum(F.col("n") - 1).alias("n_replayed"),
        F.count_if(F.col("verdict") == "invalid").alias("n_invalid"),
        F.count_if(F.col("verdict") == "unscorable").alias("n_unscorable"))


def request_health_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge requests as they arrive and count them per client and UTC day.

    The stream keeps one small row per record and resumes from its checkpoint.  Counting reads those
    rows, so a record may be any time late and no state has to be kept for it.
    """
    path = table_path(tables_dir, REQUESTS)
    base = stream_folder(spark, "health", path)
    query = (judge_requests(request_stream(spark, *table_stream_source(spark, path), max_files_per_trigger=1000))
             .writeStream.format("parquet").option("path", f"{base}/output")
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return request_health(spark.read.parquet(f"{base}/output"))


def daily_genre_counts(scored: DataFrame) -> DataFrame:
    """Scored requests per (client, UTC day, predicted genre)."""
    return scored.groupBy("client", utc_day("received_at").alias("day"), "predicted_genre").agg(F.count(F.lit(1)).alias("n"))


def predicted_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed predictions per client, UTC day and predicted genre."""
    return daily_genre_counts(score_requests_stream(spark, tables_dir))


# Reference SQL (DuckDB, tables as views by name) for request parsing.
PARSE_SCORE_REQUESTS_SQL = (
    "WITH v AS (SELECT *, coalesce(json_valid(body), false) AND "
    "CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object "
    "FROM score_requests) "
    "SELECT request_id, received_at, client, CASE WHEN is_object THEN 'ok' ELSE 'invalid_body' END AS status, "
    "CASE WHEN NOT is_object THEN NULL WHEN json_exists(body, '$.lyrics') THEN json_extract_string(body, '$.lyrics') "
    "ELSE '' END AS lyrics FROM v")


def predicted_genre_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each predicted genre per UTC day of streamed requests, beside its share among
    the training rows, to watch scoring drift away from what the model was trained on.

    Requests without a prediction are left out of the shares.  The training shares come from
    one count over the prepared corpus (one row per genre, bounded by the label domain).
    """
    from refrain.plans.corpus import prepared

    scored = score_requests_stream(spark, tables_dir).filter(F.col("predicted_genre").isNotNull())
    per_day = scored.groupBy(utc_day("received_at").alias("day"), "predicted_genre").agg(F.count(F.lit(1)).alias("n"))
    totals = per_day.groupBy("day").agg(F.sum("n").alias("_day_total"))
    train = prepared(spark, tables_dir).filter(F.col("split") == "train")
    train_counts = {r["genre"]: r["n"] for r in train.groupBy("genre").agg(F.count(F.lit(1)).alias("n")).collect()}
    all_train = sum(train_counts.values())
    train_share = F.create_map(*[x for g, n in train_counts.items() for x in (F.lit(g), F.lit(n / all_train))])
    return per_day.join(totals, "day").select(
        "day", "predicted_genre", "n",
        (F.col("n") / F.col("_day_total")).alias("day_share"),
        F.coalesce(F.try_element_at(train_share, F.col("predicted_genre")), F.lit(0.0)).alias("train_share"),
    )
