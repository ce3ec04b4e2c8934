"""Consuming the bid-log topic with Structured Streaming.

Sources
    ``kafka_stream`` reads the topic through Spark's Kafka source from the
    earliest offset with a capped intake per trigger; ``replay_stream``
    reads message files (``topic, partition, offset, msg_key, value,
    produced_at``) from a folder, for replays and for sites without a broker.

Positions
    Offsets live in the query's checkpoint folder: a stopped job restarts
    exactly where the last committed batch ended, and new topic partitions
    are picked up by the source.  File sinks record committed batches in
    their own log, so restarts neither lose nor repeat rows; ``foreachBatch``
    writers here overwrite a folder that the batch id names, which makes a
    replayed batch idempotent.

Intake
    A live topic is capped in messages, a replay in bytes, so a long backlog
    runs in many batches of bounded size.

Running reports
    Each batch writes the whole report, whose size is its number of groups.
    Batches take turns with two folders: one always holds a whole report, and
    the disk in use stays level however long the stream runs.

Jobs
    ``deliver_messages`` (echo), ``stream_funnel`` (running funnel report),
    ``stream_positions``, ``stream_event_tags`` (per-message tag lists);
    ``first_copies`` reads the delivered log.  Exact retry removal has to
    remember every distinct message; over the delivered log that is one
    aggregation with a partial step instead of ever-growing stream state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MESSAGE_SCHEMA = (
    "topic string, partition int, offset bigint, msg_key string, "
    "value string, produced_at timestamp_ntz"
)

# Intake cap: messages per second per partition, and the batch interval.
RATE_PER_PARTITION = 100
BATCH_SECONDS = 3


def kafka_options(brokers: str, topics: str, partitions: int,
                  rate_per_partition: int = RATE_PER_PARTITION,
                  batch_seconds: int = BATCH_SECONDS,
                  starting_offsets: str = "earliest") -> dict[str, str]:
    """Source options for the Kafka reader.

    Kafka's cap is a total per trigger: ``rate x interval x partitions``, which Spark spreads over partitions in
    proportion to their backlog.
    """
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topics,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",  # expired messages stop the stream instead of vanishing
        "maxOffsetsPerTrigger": str(rate_per_partition * batch_seconds * partitions),
    }


def kafka_stream(spark: SparkSession, brokers: str, topics: str, **kwargs) -> DataFrame:
    """The topic as a stream in the message layout (needs the Kafka connector)."""
    reader = spark.readStream.format("kafka").options(**kafka_options(brokers, topics, **kwargs))
    raw = reader.load()
    return raw.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp_ntz").alias("produced_at"),
    )


# Most bytes of message files in a batch of a replay.
REPLAY_BYTES = 1 << 30


def replay_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                  max_bytes: int = REPLAY_BYTES) -> DataFrame:
    """Message files of ``folder`` matching ``file_glob`` as a stream.

    A batch takes files up to ``max_bytes`` together, one at least: a file is
    the smallest part that a replay can take.
    """
    return spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", file_glob) \
        .option("maxBytesPerTrigger", max_bytes).parquet(folder)


def replay_table(spark: SparkSession, path: str, max_bytes: int = REPLAY_BYTES) -> DataFrame:
    """A message table as a stream: one Parquet file or a folder of part files.

    A file source streams folders; as a pattern that matches only ``path``,
    either kind is found.  Raises when there is no such table.  ``max_bytes``
    is as in ``replay_stream``.
    """
    spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return spark.readStream.schema(MESSAGE_SCHEMA).option("maxBytesPerTrigger", max_bytes) \
        .parquet(f"{path[:-1]}[{path[-1]}]")


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def deliver_messages(stream: DataFrame, sink_path: str, checkpoint: str,
                     trigger: str | None = None) -> StreamingQuery:
    """Append every message (all columns) to a Parquet folder, exactly once.

    ``trigger=None`` consumes what is available and stops; pass
    ``f"{BATCH_SECONDS} seconds"`` to run continuously.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def echo(delivered: DataFrame) -> DataFrame:
    """The delivered messages as topic, partition, offset and value."""
    return delivered.select("topic", "partition", "offset", "value")


def positions(messages: DataFrame) -> DataFrame:
    """Per topic partition: next offset to read and messages read."""
    return messages.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset"), F.count(F.lit(1)).alias("messages"))


def first_copies(delivered: DataFrame) -> DataFrame:
    """One message per (msg_key, value): the earliest produced copy, ties by
    partition then offset.  NULL keys compare equal.

    One hash aggregation over the delivered log (partial step included), so
    a value retried many times is combined map-side.
    """
    order = F.struct("produced_at", "partition", "offset")
    row = F.struct("topic", "partition", "offset", "produced_at")
    best = delivered.groupBy("msg_key", "value").agg(F.min_by(row, order).alias("m"))
    return best.select("m.topic", "m.partition", "m.offset", "msg_key", "value", "m.produced_at")


def _batch_writer(out: str, build: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def stream_report(report: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep an aggregated stream current in ``out``; ``latest_report`` reads it.

    Batches write to ``out/turn=0`` and ``out/turn=1`` by turns.  State and
    output have one row per group.  A stream without messages leaves an empty report.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/turn={batch_id % 2}")

    first = report.sparkSession.createDataFrame([], report.schema)
    first.withColumn("batch_id", F.lit(-1)).write.mode("ignore").parquet(f"{out}/turn=1")
    writer = (report.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return _trigger(writer, trigger).start()


def latest_report(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The report as the last batch left it.  Raises when there is none."""
    both = spark.read.schema(f"{schema}, batch_id int, turn int").parquet(out)
    newest = both.agg(F.max("batch_id")).first()[0]
    return both.where(F.col("batch_id") == F.lit(newest)).drop("batch_id", "turn")


def stream_funnel(messages: DataFrame, keys: list, out: str, checkpoint: str,
                  trigger: str | None = None) -> StreamingQuery:
    """A funnel report kept current from message values.

    Values are ingested like raw log lines, then aggregated with Spark's
    state store.  No watermark is set, so late messages still count in their
    group.
    """
    from adlens.operators.funnel import funnel
    from adlens.operators.ingest import ingest_lines

    return stream_report(funnel(ingest_lines(messages, line_col="value"), keys), out, checkpoint, trigger)


def stream_positions(messages: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """``positions`` kept current: a count and a maximum per topic partition, without a copy of the topic."""
    return stream_report(positions(messages), out, checkpoint, trigger)


def stream_event_tags(messages: DataFrame, dictionary: DataFrame, stop_words: DataFrame,
                      out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Tag lists of identifiable messages, one folder per batch.

    Each micro-batch runs the batch tagging job (dictionary join and stop
    list included) on its own rows, keyed by topic, partition and offset.
    The dictionary and stop list are dimension tables: they are derived once,
    kept in memory for the life of the stream, and re-derived from their
    files if an executor holding them is lost.  ``all_batches`` reads the
    output; a stream without messages leaves an empty one.
    """
    from adlens.operators.ingest import ingest_lines
    from adlens.operators.tags import event_tags

    dictionary = dictionary.persist()
    stop_words = stop_words.persist()

    def build(batch: DataFrame) -> DataFrame:
        events = ingest_lines(batch, line_col="value", keep=["topic", "partition", "offset"])
        return event_tags(events, dictionary, stop_words, keep=("topic", "partition", "offset"))

    spark = messages.sparkSession
    first = spark.createDataFrame([], build(spark.createDataFrame([], messages.schema)).schema)
    first.write.mode("ignore").parquet(f"{out}/batch_id=-1")
    writer = (messages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(out, build)))
    return _trigger(writer, trigger).start()


def all_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Every ``batch_id`` folder of a per-batch output.  Raises when there is none."""
    return spark.read.schema(f"{schema}, batch_id int").parquet(out).drop("batch_id")


# --- final results as SQL over a view named log_messages --------------------

def _stream_sql() -> dict[str, str]:
    from adlens.operators.funnel import funnel_sql
    from adlens.operators.ingest import ingest_sql
    from adlens.operators.tags import event_tags_sql

    typed = ingest_sql("log_messages", "value", keep=["topic", "partition", "\"offset\""])
    hour = ("CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
            "THEN CAST(date_trunc('hour', try_strptime(requestdate, '%Y-%m-%d %H:%M:%S')) AS TIMESTAMP) END")
    resolved = (f"SELECT t.*, CASE WHEN {_nb('t.appname')} THEN t.appname WHEN {_nb('t.appid')} "
                f"THEN coalesce(d.appname, t.appid) END AS app FROM ({typed}) t "
                f"LEFT JOIN ({_dictionary_sql()}) d ON t.appid = d.appid")
    return {
        "echo": "SELECT topic, partition, \"offset\", value FROM log_messages",
        "positions": ("SELECT topic, partition, max(\"offset\") + 1 AS next_offset, "
                      "CAST(count(*) AS BIGINT) AS messages FROM log_messages GROUP BY topic, partition"),
        "dedup": ("SELECT topic, partition, \"offset\", msg_key, value, produced_at FROM ("
                  "SELECT *, row_number() OVER (PARTITION BY msg_key, value "
                  "ORDER BY produced_at, partition, \"offset\") AS rn FROM log_messages) WHERE rn = 1"),
        "region": funnel_sql("provincename, cityname", "provincename, cityname", table=f"({typed})"),
        "hourly": funnel_sql(f"{hour} AS hour", "1", table=f"({typed})"),
        "tags": event_tags_sql(resolved, keep="topic, partition, \"offset\""),
    }


def _nb(c: str) -> str:
    from adlens.functions.text import not_blank_sql
    return not_blank_sql(c)


def _dictionary_sql() -> str:
    from adlens.operators.apps import APP_DICTIONARY_SQL
    return APP_DICTIONARY_SQL


_S = _stream_sql()
STREAM_ECHO_SQL = _S["echo"]
STREAM_POSITIONS_SQL = _S["positions"]
STREAM_DEDUP_MESSAGES_SQL = _S["dedup"]
STREAM_REGION_FUNNEL_SQL = _S["region"]
STREAM_HOURLY_FUNNEL_SQL = _S["hourly"]
STREAM_EVENT_TAGS_SQL = _S["tags"]
