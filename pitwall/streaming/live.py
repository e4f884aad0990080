"""Live timing with Structured Streaming: decoded timing lines, running grid state, new laps
and results emitted once, and publishing to a message bus or a dashboard endpoint.

Every stream keeps its progress in a checkpoint folder; started again with the same folder,
it resumes where it stopped.  Stateful operators are keyed by race (and
driver or lap), never by a global key, and their state is order-independent where the
feed can arrive out of order: the running grid keeps, per field, the value with the
greatest (file, line) position, and the latest lap keeps the greatest (lap, delivery).
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitwall import RACE_KEYS
from pitwall.functions.columns import lap_time_seconds
from pitwall.operators import radio as R
from pitwall.plans import laps as L
from pitwall.plans import radio as radio_plan
from pitwall.session import ensure_worker_imports, new_checkpoint_location
from pitwall.sources.tables import conform, read_table

RACE = list(RACE_KEYS)
MESSAGE_BYTES_LIMIT = 1_000_000  # a published batch never exceeds this many bytes
SEND_ATTEMPTS = 4  # tries per batch before the micro-batch fails and is replayed
POLL_INTERVAL = "10 seconds"  # trigger interval of a continuously running feed

# ---------------------------------------------------------------------------------------
# Sources
# ---------------------------------------------------------------------------------------


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the closed files of table ``name`` under ``root`` as a stream.

    ``{root}/{name}.parquet`` may be one file or a folder of part files; new part files
    dropped next to it are picked up by later micro-batches.
    """
    ensure_worker_imports(spark)
    base = root.rstrip("/")
    schema = spark.read.parquet(f"{base}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, f"{base}/{name}.parquet"):
        raw = reader.parquet(f"{base}/{name}.parquet")
    else:
        raw = reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return conform(raw, name)


# ---------------------------------------------------------------------------------------
# Timing lines
# ---------------------------------------------------------------------------------------

DELTA_FIELDS = ["lap_time_raw", "position_raw", "gap_raw", "sector1_raw", "sector2_raw", "sector3_raw"]
DELTA_TYPE = T.ArrayType(
    T.StructType(
        [T.StructField("driver_number", T.StringType())]
        + [T.StructField(f, T.StringType()) for f in DELTA_FIELDS]
    )
)


def _text(value) -> str | None:
    """A scalar as text; an object's ``Value`` member as text; anything else NULL."""
    if isinstance(value, dict):
        value = value.get("Value")
    if value is None or isinstance(value, (dict, list)):
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value)


def _parsed(text: str):
    """The value of a JSON text; None if it is invalid or nested too deep to read."""
    try:
        return json.loads(text)
    except (ValueError, RecursionError):
        return None


def _find_lines(doc):
    """The first object-valued ``Lines``, depth first in document order, also inside JSON text.

    What is still to be searched stands on a list, so depth is no limit.
    """
    unread = [iter([(None, doc)])]
    while unread:
        for key, node in unread[-1]:
            if key == "Lines" and isinstance(node, dict):
                return node
            if isinstance(node, str) and '"Lines"' in node:
                node = _parsed(node)
            if isinstance(node, (dict, list)):
                unread.append(iter(node.items()) if isinstance(node, dict) else zip(repeat(None), node))
                break
        else:
            unread.pop()
    return None


def decode_line(line: str | None) -> list[dict] | None:
    """Per-car updates of one timing line, or NULL for a line without a ``Lines`` object."""
    if not line:
        return None
    start = line.find("{")
    if start < 0:
        return None
    lines = _find_lines(_parsed(line[start:]))
    if lines is None:
        return None
    out = []
    for car, data in lines.items():
        data = data if isinstance(data, dict) else {}
        sectors = data.get("Sectors")
        sector_values = [None, None, None]
        if isinstance(sectors, list):
            for i, s in enumerate(sectors[:3]):
                sector_values[i] = _text(s)
        out.append(
            {
                "driver_number": car,
                "lap_time_raw": _text(data.get("LastLapTime")),
                "position_raw": _text(data.get("Position")),
                "gap_raw": _text(data.get("GapToLeader")),
                "sector1_raw": sector_values[0],
                "sector2_raw": sector_values[1],
                "sector3_raw": sector_values[2],
            }
        )
    return out


@F.pandas_udf(DELTA_TYPE)
def decode_timing_lines(lines: pd.Series) -> pd.Series:
    """Arrow-batched decoding of timing lines into per-car update lists."""
    return lines.map(decode_line)


def timing_deltas(feed: DataFrame) -> DataFrame:
    """One row per car update of every decodable timing line; bad lines give no rows.

    Only the line text crosses into Python; keys stay in the JVM and the updates come
    back as an array that ``inline`` turns into rows.
    """
    keys = ["feed_file", "line_no", *RACE]
    return feed.select(*keys, F.inline(decode_timing_lines(F.col("line"))))


def non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


GRID_FIELDS = [
    ("position", "position_raw", False),
    ("gap_to_leader", "gap_raw", False),
    ("lap_time_seconds", "lap_time_raw", True),
    ("sector1_time_seconds", "sector1_raw", True),
    ("sector2_time_seconds", "sector2_raw", True),
    ("sector3_time_seconds", "sector3_raw", True),
]
GRID_COLUMNS = [*RACE, "driver_number", *[name for name, _, _ in GRID_FIELDS]]


def grid_state(deltas: DataFrame) -> DataFrame:
    """The running timing state of every car after all lines (batch form).

    Each field holds its last non-empty raw value in (file, line) order; times are then
    parsed, so an unparseable last value leaves the time NULL.
    """
    order = F.struct("feed_file", "line_no")
    aggs = [
        F.max_by(F.col(raw), F.when(non_empty(F.col(raw)), order)).alias(raw) for _, raw, _ in GRID_FIELDS
    ]
    state = deltas.groupBy(*RACE, "driver_number").agg(*aggs)
    return _grid_values(state)


def _grid_values(raw: DataFrame) -> DataFrame:
    cols = [F.col(c) for c in RACE] + [F.col("driver_number")]
    for name, source, is_time in GRID_FIELDS:
        cols.append((lap_time_seconds(source) if is_time else F.col(source)).alias(name))
    extra = [c for c in raw.columns if c not in RACE + ["driver_number"] + [s for _, s, _ in GRID_FIELDS]]
    return raw.select(*cols, *extra)


GRID_OUT_TYPE = T.StructType(
    [
        T.StructField("race_year", T.IntegerType()),
        T.StructField("race_location", T.StringType()),
        T.StructField("session_type", T.StringType()),
        T.StructField("driver_number", T.StringType()),
        *[T.StructField(raw, T.StringType()) for _, raw, _ in GRID_FIELDS],
        T.StructField("grid_version", T.LongType()),
    ]
)
GRID_STATE_TYPE = T.StructType([T.StructField("grid", T.StringType()), T.StructField("version", T.LongType())])


def _update_grid(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge a race's new updates into its grid and emit the whole grid.

    Per car and field the grid keeps ``[raw, feed_file, line_no]`` of the greatest
    (file, line) with a non-empty value, so batch boundaries and arrival order do not
    change the result.
    """
    grid, version = ({}, 0)
    if state.exists:
        text, version = state.get
        grid = json.loads(text)
    for pdf in batches:
        for rec in pdf.itertuples(index=False):
            car = grid.setdefault(rec.driver_number, {})
            where = [rec.feed_file, int(rec.line_no)]
            for _, raw, _ in GRID_FIELDS:
                value = getattr(rec, raw)
                if value is None or (isinstance(value, float) and pd.isna(value)) or value == "":
                    continue
                held = car.get(raw)
                if held is None or where >= held[1:]:
                    car[raw] = [value, *where]
    version += 1
    state.update((json.dumps(grid), version))
    rows = []
    for car, fields in grid.items():
        row = dict(zip(RACE, key))
        row["driver_number"] = car
        for _, raw, _ in GRID_FIELDS:
            row[raw] = fields[raw][0] if raw in fields else None
        row["grid_version"] = version
        rows.append(row)
    yield pd.DataFrame(rows, columns=[f.name for f in GRID_OUT_TYPE.fields])


def stream_grid_state(deltas: DataFrame) -> DataFrame:
    """Streaming grid: every micro-batch that touches a race emits that race's whole grid.

    ``grid_version`` counts the race's emissions; the latest version is the current grid.
    """
    cols = ["feed_file", "line_no", *RACE, "driver_number", *[raw for _, raw, _ in GRID_FIELDS]]
    raw = deltas.select(*cols).groupBy(*RACE).applyInPandasWithState(
        _update_grid, GRID_OUT_TYPE, GRID_STATE_TYPE, "append", GroupStateTimeout.NoTimeout
    )
    return _grid_values(raw)


# ---------------------------------------------------------------------------------------
# Laps and results
# ---------------------------------------------------------------------------------------

LATEST_LAP_COLUMNS = ["lap_number", "received_seq", "position", "compound", "lap_time_seconds", "deleted"]


def latest_lap_updates(laps: DataFrame) -> DataFrame:
    """Current lap record per race and driver: greatest lap number, then latest delivery.

    A streaming aggregate in update mode: each micro-batch emits the drivers it changed,
    keyed by race and driver.  The aggregate is order-independent.
    """
    records = L.lap_records(laps.where(F.col("LapNumber").isNotNull()))
    keyed = records.select(
        F.col("year").alias("race_year"), F.col("grand_prix").alias("race_location"), "session_type",
        F.col("driver_code").alias("Driver"), *LATEST_LAP_COLUMNS,
    )
    order = F.struct("lap_number", "received_seq")
    picked = keyed.groupBy(*RACE, "Driver").agg(F.max_by(F.struct(*LATEST_LAP_COLUMNS), order).alias("_r"))
    return picked.select(*RACE, "Driver", *[F.col("_r")[c].alias(c) for c in LATEST_LAP_COLUMNS])


def _first_delivery(key_cols: list[str], out_type: T.StructType, event_col: str | None = None):
    names = [f.name for f in out_type.fields]

    def first(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        if state.exists:
            for _ in batches:
                pass
            return
        best = None
        for pdf in batches:
            if len(pdf):
                cand = pdf.loc[pdf["received_seq"].idxmin()]
                if best is None or cand["received_seq"] < best["received_seq"]:
                    best = cand
        if best is None:
            return
        state.update((int(best["received_seq"]),))
        if event_col:
            floor = state.getCurrentWatermarkMs() + 1
            at = best[event_col]
            at_ms = int(pd.Timestamp(at).value // 1_000_000) if at is not None and not pd.isna(at) else floor
            state.setTimeoutTimestamp(max(at_ms, floor))
        yield pd.DataFrame([best[names].tolist()], columns=names)

    return first


SEEN_TYPE = T.StructType([T.StructField("received_seq", T.LongType())])


def emit_once(rows: DataFrame, keys: list[str], watermark: tuple[str, str] | None = None) -> DataFrame:
    """Emit each key's earliest delivery once, across micro-batches and restarts.

    State per key is the emitted ``received_seq``; later deliveries of an emitted key
    (repeats, corrections) produce nothing.  Without ``watermark`` the state keeps every
    key.  With ``(event_time_column, delay)`` a key's state is dropped once the watermark
    passes its event time, which bounds the state of a long feed; a key delivered again
    after that is late and may be emitted again.
    """
    timeout = GroupStateTimeout.NoTimeout
    event_col = None
    if watermark:
        event_col, delay = watermark
        rows = rows.withWatermark(event_col, delay)
        timeout = GroupStateTimeout.EventTimeTimeout
    return rows.groupBy(*keys).applyInPandasWithState(
        _first_delivery(keys, rows.schema, event_col), rows.schema, SEEN_TYPE, "append", timeout
    )


NEW_LAP_COLUMNS = ["lap_time_seconds", "deleted", "position"]


def new_lap_rows(laps: DataFrame) -> DataFrame:
    """Lap rows with a lap number, keyed for first-delivery emission, with their record fields."""
    rec = L.lap_records(laps.where(F.col("LapNumber").isNotNull()))
    keyed = ["received_seq", "year", "grand_prix", "session_type", "driver_code", "lap_number"]
    return rec.select(
        F.col("year").alias("race_year"), F.col("grand_prix").alias("race_location"), "session_type",
        F.col("driver_code").alias("Driver"), F.col("lap_number").alias("LapNumber"), "received_seq",
        *[c for c in rec.columns if c not in keyed],
    )


NEW_LAP_KEYS = [*RACE, "Driver", "LapNumber"]
NEW_RESULT_KEYS = [*RACE, "DriverNumber"]


def result_rows(results: DataFrame) -> DataFrame:
    """Result rows keyed by race and car number, with their record fields."""
    keyed = ("grand_prix", "session_type", "driver_number")
    records = [
        L.record_field(src, L.RESULT_DURATIONS).alias(name) for name, src in L.RESULT_FIELDS if name not in keyed
    ]
    return results.select(
        *RACE, "DriverNumber", "received_seq", F.current_timestamp().alias("timestamp_utc"), *records
    )


def first_deliveries(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Batch form of :func:`emit_once`: each key's row with the smallest ``received_seq``."""
    others = [c for c in rows.columns if c not in keys]
    picked = rows.groupBy(*keys).agg(F.min_by(F.struct(*others), "received_seq").alias("_r"))
    return picked.select(*keys, *[F.col("_r")[c].alias(c) for c in others])


# ---------------------------------------------------------------------------------------
# Radio
# ---------------------------------------------------------------------------------------

RADIO_EVENT_COLUMNS = [
    "recording_url", "session_key", "driver_number", "driver_abb", "transcript_cleaned",
    "primary_event_type", "action_type", "confidence",
]
# The fields of a radio event as it is sent, in message order.
RADIO_MESSAGE_FIELDS = [
    "date", "driver_number", "driver_abb", "meeting_key", "session_key", "recording_url", "transcript_cleaned",
    "transcript_quality", "summary", "primary_event_type", "secondary_event_types", "action_required",
    "action_type", "strategy_signal", "car_issue_signal", "racecraft_signal", "confidence",
    "evidence_phrases", "notes",
]


def live_radio(
    messages: DataFrame,
    roster: DataFrame,
    session_key: int | None = None,
    watermark: str | None = None,
    columns: list[str] = RADIO_EVENT_COLUMNS,
) -> DataFrame:
    """Each unseen recording with a usable transcript, classified once.

    Streaming ``dropDuplicates`` on the URL keeps the seen URLs in checkpointed state, so a
    restart never classifies a recording twice.  With ``watermark`` (a delay such as
    ``"1 hour"``) the seen URLs are kept only that long past the recording time, which
    bounds the state; recordings later than the watermark are dropped.
    """
    usable = radio_plan.filter_transcripts(messages, session_key)
    if watermark:
        timed = radio_plan.with_time_parts(usable).withWatermark("recording_time", watermark)
        unseen = timed.dropDuplicatesWithinWatermark(["recording_url"]).drop("recording_time", "year", "month")
    else:
        unseen = usable.dropDuplicates(["recording_url"])
    labelled = R.classify(radio_plan.resolve_car_number(unseen, roster), evidence="evidence_phrases" in columns)
    return labelled.select(*columns)


# ---------------------------------------------------------------------------------------
# Messages and publishing
# ---------------------------------------------------------------------------------------


#: Nulls stay, and times keep their microseconds.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def lap_messages(new_laps: DataFrame) -> DataFrame:
    """One message per new lap: a stable key and the JSON body of its full lap record."""
    key = F.concat_ws(
        "|", F.col("race_year").cast("string"), "race_location", "session_type", "Driver",
        F.col("LapNumber").cast("long").cast("string"),
    )
    fields = []
    for name, src in L.LAP_FIELDS:
        if name == "year":
            fields.append(F.col("race_year").alias(name))
        elif name == "grand_prix":
            fields.append(F.col("race_location").alias(name))
        elif name == "driver_code":
            fields.append(F.col("Driver").alias(name))
        elif name == "lap_number":
            fields.append(F.col("LapNumber").alias(name))
        else:
            fields.append(F.col(name))
    body = F.to_json(
        F.struct(F.col("received_seq"), F.col("timestamp_utc"), *fields), JSON_OPTIONS
    )
    return new_laps.select(key.alias("message_key"), body.alias("body"))


def radio_messages(events: DataFrame) -> DataFrame:
    """One message per classified recording: its URL as key and the event as JSON body."""
    body = F.to_json(F.struct(*events.columns), JSON_OPTIONS)
    return events.select(F.col("recording_url").alias("message_key"), body.alias("body"))


def result_elements(new_results: DataFrame) -> DataFrame:
    """One JSON object per new result row, as it is placed in a dashboard array."""
    fields = [c for c in new_results.columns if c not in RACE + ["DriverNumber"]]
    element = F.to_json(
        F.struct(
            F.col("race_location").alias("grand_prix"), "session_type", F.col("DriverNumber").alias("driver_number"),
            *[F.col(c) for c in fields],
        ),
        JSON_OPTIONS,
    )
    return new_results.select(*RACE, "DriverNumber", element.alias("element"))


def size_limited_batches(
    items: Iterable[str], limit: int = MESSAGE_BYTES_LIMIT, overhead: int = 2
) -> Iterator[list[str]]:
    """Consecutive batches of messages whose encoded size stays within ``limit``.

    Each batch is handed on before the next message is read.  A single message larger than
    the limit is an error: :func:`publish_stream` sets such messages aside beforehand.
    """
    current: list[str] = []
    size = overhead
    for item in items:
        n = len(item.encode("utf-8")) + 1
        if overhead + n > limit:
            raise ValueError(f"a message of {n - 1} bytes does not fit into a batch of {limit}")
        if current and size + n > limit:
            yield current
            current, size = [], overhead
        current.append(item)
        size += n
    if current:
        yield current


def _send_with_retry(send: Callable[[list[str]], None], batch: list[str], attempts: int = SEND_ATTEMPTS) -> None:
    for attempt in range(attempts):
        try:
            send(batch)
            return
        except Exception:
            if attempt == attempts - 1:
                raise
            time.sleep(min(2 ** attempt, 10))


def partition_publisher(send: Callable[[list[str]], None], column: str, limit: int = MESSAGE_BYTES_LIMIT):
    """A ``foreachPartition`` function that sends one partition's rows in size-limited batches.

    A batch that still fails after retries fails the task, so Spark retries the task and,
    past that, the micro-batch is replayed from the checkpoint: delivery is at least once.
    """

    def publish(rows) -> None:
        for batch in size_limited_batches((row[column] for row in rows), limit):
            _send_with_retry(send, batch)

    return publish


def fits_in_batch(message: str, limit: int = MESSAGE_BYTES_LIMIT, overhead: int = 2) -> Column:
    """Whether :func:`size_limited_batches` can place the text of column ``message``."""
    return F.octet_length(F.col(message)) + 1 + overhead <= limit


def publish_stream(
    messages: DataFrame,
    sink: dict | None,
    checkpoint: str,
    trigger: dict | None = None,
    oversized: str | None = None,
    limit: int = MESSAGE_BYTES_LIMIT,
):
    """Start a query that publishes ``messages`` to the configured sink.

    ``sink`` is ``{"kind": "bus" | "dashboard", "send": callable}``: ``bus`` sends each
    row's ``body`` as one message, ``dashboard`` sends rows' ``element`` values as JSON
    arrays.  With no sink configured nothing is sent (the query is not started).

    A message larger than ``limit`` is never sent.  It is stored whole as Parquet in the folder
    ``oversized`` (by default ``{checkpoint}-oversized``), by ``batch_id``, so that a replayed
    micro-batch stores it once.
    """
    if not sink or sink.get("send") is None:
        return None
    send = sink["send"]
    if sink.get("kind") == "dashboard":
        column = "element"

        def deliver(batch: list[str]) -> None:
            send(["[" + ",".join(batch) + "]"])
    else:
        column = "body"
        deliver = send
    publisher = partition_publisher(deliver, column, limit)
    aside = oversized or f"{checkpoint.rstrip('/')}-oversized"

    def each_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()  # read twice, but the stream's state may be updated only once
        try:
            too_large = batch_df.where(~fits_in_batch(column, limit))
            if not too_large.isEmpty():
                too_large.write.mode("overwrite").parquet(f"{aside}/batch_id={batch_id}")
            batch_df.where(fits_in_batch(column, limit)).select(column).foreachPartition(publisher)
        finally:
            batch_df.unpersist()

    writer = messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": POLL_INTERVAL}))
    return writer.start()


# ---------------------------------------------------------------------------------------
# Raw landing
# ---------------------------------------------------------------------------------------


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Message-bus rows (``key``, binary ``body``) as text rows for bronze."""
    return messages.select(
        F.col("key").cast("string").alias("message_key"), F.decode(F.col("body"), "UTF-8").alias("body_text")
    )


def land_raw(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Store decoded messages as bronze Parquet; the checkpoint makes each message land once."""
    writer = (
        decoded_messages(messages).writeStream.format("parquet").option("path", path)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    return writer.trigger(**(trigger or {"processingTime": POLL_INTERVAL})).start()


# ---------------------------------------------------------------------------------------
# Running streams to completion over a folder of tables
# ---------------------------------------------------------------------------------------


def run_available(
    stream: DataFrame, spark: SparkSession, name: str, mode: str = "append", location: str | None = None
) -> DataFrame:
    """Run ``stream`` over everything available now and return all rows it ever emitted.

    Its progress and output are kept in the folder ``location``; a later call with the same
    folder goes on where the last one stopped.  By default each call starts anew, in a fresh
    folder under the shared checkpoint folder.  Output is Parquet, one partition per
    ``batch_id``; a batch that is replayed replaces its own partition.
    """
    base = (location or new_checkpoint_location(spark, name)).rstrip("/")
    out = f"{base}/out"

    def each_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (
        stream.writeStream.foreachBatch(each_batch).outputMode(mode)
        .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    schema = T.StructType([*stream.schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(out) if _is_directory(spark, out) else spark.createDataFrame([], schema)


def latest_per_key(emitted: DataFrame, keys: list[str], version: str = "batch_id") -> DataFrame:
    """The last emitted row of each key (the current state of an update-mode stream)."""
    others = [c for c in emitted.columns if c not in keys and c != version]
    picked = emitted.groupBy(*keys).agg(F.max_by(F.struct(*others), version).alias("_r"))
    return picked.select(*keys, *[F.col("_r")[c].alias(c) for c in others])


# ---------------------------------------------------------------------------------------
# Queries over the stored tables.  Each takes a session and the folder holding the tables.
# ---------------------------------------------------------------------------------------


def timing_deltas_query(spark: SparkSession, root: str) -> DataFrame:
    return timing_deltas(read_table(spark, root, "timing_feed"))


def lap_time_values(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct lap or sector time text of the feed with its value in seconds."""
    deltas = timing_deltas_query(spark, root)
    texts = deltas.select(
        F.explode(F.array("lap_time_raw", "sector1_raw", "sector2_raw", "sector3_raw")).alias("raw")
    ).where(F.col("raw").isNotNull()).distinct()
    return texts.select("raw", lap_time_seconds("raw").alias("seconds"))


def live_grid_state(spark: SparkSession, root: str) -> DataFrame:
    """Final grid of every race after streaming the whole feed."""
    deltas = timing_deltas(stream_table(spark, root, "timing_feed"))
    emitted = run_available(stream_grid_state(deltas), spark, "live_grid_state")
    current = latest_per_key(emitted.drop("batch_id"), [*RACE, "driver_number"], "grid_version")
    return current.select(*GRID_COLUMNS)


def live_latest_laps(spark: SparkSession, root: str) -> DataFrame:
    """Current lap record of every driver after streaming all lap rows."""
    stream = latest_lap_updates(stream_table(spark, root, "lap_times"))
    emitted = run_available(stream, spark, "live_latest_laps", mode="update")
    return latest_per_key(emitted, [*RACE, "Driver"])


def live_new_laps(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's lap, emitted once from its first delivery."""
    rows = new_lap_rows(stream_table(spark, root, "lap_times"))
    emitted = run_available(emit_once(rows, NEW_LAP_KEYS), spark, "live_new_laps")
    return emitted.select(*NEW_LAP_KEYS, "received_seq", *NEW_LAP_COLUMNS)


def live_new_results(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's session result, emitted once from its first delivery."""
    rows = result_rows(stream_table(spark, root, "session_results"))
    emitted = run_available(emit_once(rows, NEW_RESULT_KEYS), spark, "live_new_results")
    return emitted.select(
        *NEW_RESULT_KEYS, "received_seq", "driver_code", "classified_position", "position", "time_seconds",
        "status", "points",
    )


def live_radio_events(spark: SparkSession, root: str) -> DataFrame:
    """Each recording with a usable transcript, classified once by the streaming job."""
    stream = live_radio(stream_table(spark, root, "radio_messages"), read_table(spark, root, "driver_roster"))
    return run_available(stream, spark, "live_radio_events").drop("batch_id")


def publish_lap_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages for every new lap: stable key and JSON body (publish with :func:`publish_stream`)."""
    rows = new_lap_rows(stream_table(spark, root, "lap_times"))
    emitted = run_available(emit_once(rows, NEW_LAP_KEYS), spark, "publish_lap_messages")
    return lap_messages(emitted.drop("batch_id"))


def publish_radio_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages for every newly heard recording: its URL and the whole event as JSON body."""
    messages, roster = stream_table(spark, root, "radio_messages"), read_table(spark, root, "driver_roster")
    events = live_radio(messages, roster, columns=RADIO_MESSAGE_FIELDS)
    return run_available(radio_messages(events), spark, "publish_radio_messages").drop("batch_id")


def publish_result_batches(spark: SparkSession, root: str) -> DataFrame:
    """Array elements for every new result (publish with :func:`publish_stream`)."""
    rows = result_rows(stream_table(spark, root, "session_results"))
    emitted = run_available(emit_once(rows, NEW_RESULT_KEYS), spark, "publish_result_batches")
    return result_elements(emitted.drop("batch_id"))
