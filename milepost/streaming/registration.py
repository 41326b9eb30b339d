"""Streaming jobs over the registration log. Entries may be late, out of order or duplicated."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from milepost.functions.dates import to_utc_date
from milepost.operators.enrollments import SEAT_KEY
from milepost.operators.joins import join_on
from milepost.operators.rosters import get_latest_entries
from milepost.rules import ADD, DROP, ROSTER_ACTIONS, WITHDRAW
from milepost.sources import staging
from milepost.sources.outputs import Location, Outputs
from milepost.sources.records import Source
from milepost.sources.scratch import materialize, releases_scratch
from milepost.sources.tables import KeyedTable, AggregateTable
from milepost.streaming.feeds import (
    DEFAULT_BATCH_MB,
    DEFAULT_BATCHES,
    Feed,
    deduplicate_stream,
    quarter_partition,
)
from milepost.streaming.maxima import track_running_maxima

_ROSTER_STATES = {"enrolled": ADD, "dropped": DROP, "withdrawn": WITHDRAW}
_SESSION_COUNT_COLUMNS = ("entries", "adds", "drops")
_ENTRIES_PER_TILE = 1_000


@releases_scratch
def stream_registration_dates(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    batches: int = DEFAULT_BATCHES,
    batch_mb: int = DEFAULT_BATCH_MB,
) -> DataFrame:
    """Upsert the date and log ID of the latest add for each student and section."""
    feed = Feed(spark, source, output, "stream_registration_dates", batches, batch_mb)
    latest_adds = get_latest_entries(staging.log(feed.read("class_log"), [ADD]))
    dates = latest_adds.select(*SEAT_KEY, col("log_day").alias("reg_date"), "log_id")
    return feed.upsert(dates, "registration_dates", *SEAT_KEY)


@releases_scratch
def stream_roster_state(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    batches: int = DEFAULT_BATCHES,
    batch_mb: int = DEFAULT_BATCH_MB,
) -> DataFrame:
    """Maintain per-section counts of enrolled, dropped and withdrawn students.

    Each batch emits state transitions for the seats whose latest entry changed and merges the
    resulting deltas into ``rosters``. Each seat's latest entry is held in Spark's state store,
    so a batch never scans earlier seats or counts, and large sections are never recounted.
    """
    feed = Feed(spark, source, output, "stream_roster_state", batches, batch_mb)
    feed.pin(rosters="sums of moves")
    rosters = open_roster_table(feed.outputs)
    rosters.create_if_missing(
        "ref_num string, enrolled bigint, dropped bigint, withdrawn bigint, last_date date"
    )
    dated_entries = staging.log(feed.read("class_log"), ROSTER_ACTIONS).filter(
        col("log_day").isNotNull()
    )
    transitions = track_running_maxima(
        dated_entries, SEAT_KEY, struct("log_day", "log_id", "action")
    )
    feed.each_batch(
        transitions,
        lambda batch, batch_id: rosters.merge(_compute_roster_deltas(batch), batch_id),
        rosters,
    )
    return rosters.read()


def open_roster_table(outputs: Outputs) -> AggregateTable:
    """Open the roster counts table in an output's ``stream_roster_state`` directory."""
    aggregations = {**dict.fromkeys(_ROSTER_STATES, F.sum), "last_date": F.max}
    return AggregateTable(
        outputs.spark, outputs.path("rosters"), ["ref_num"], aggregations
    )


def _compute_roster_deltas(transitions: DataFrame) -> DataFrame:
    """Compute each section's net count change per state and its latest transition date."""

    def net_change(action: str) -> Column:
        entered, exited = (
            col(f"{side}.action") == action for side in ("after", "before")
        )
        return count_if(entered) - count_if(exited)

    return transitions.groupBy("ref_num").agg(
        *(net_change(action).alias(state) for state, action in _ROSTER_STATES.items()),
        F.max("after.log_day").alias("last_date"),
    )


@releases_scratch
def stream_daily_log_counts(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    batches: int = DEFAULT_BATCHES,
    batch_mb: int = DEFAULT_BATCH_MB,
    backdated_days: int = 7,
) -> DataFrame:
    """Count total, backdated and undated entries per UTC day and action, after deduplication."""
    feed = Feed(spark, source, output, "stream_daily_log_counts", batches, batch_mb)
    key = ["logged_day", "action"]
    action = col("action")
    table = feed.outputs.keyed_table("daily_counts", *key)
    table.create_if_missing(
        "logged_day date, action string, entries bigint, backdated bigint, undated bigint"
    )
    counts = {
        "entries": count("*"),
        "backdated": count_if(datediff("logged_day", "log_day") > backdated_days),
        "undated": count_if(isnull("log_day")),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deltas = feed.land(
            batch.groupBy(*key).agg(*(counts[name].alias(name) for name in counts))
        )
        grouped = (
            table.read(matching=deltas.select(*key)).unionByName(deltas).groupBy(*key)
        )
        table.merge(
            grouped.agg(*(F.sum(name).alias(name) for name in counts)), batch_id
        )

    entries = staging.log(feed.read("class_log")).select(
        "log_id",
        "log_day",
        to_utc_date("logged_at").alias("logged_day"),
        when(action.isin(*ROSTER_ACTIONS), action).otherwise("OTHER").alias("action"),
    )
    feed.each_batch(deduplicate_stream(entries), process_batch, table)
    return table.read()


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _time_bucket_start(timestamp_col: str, bucket_micros: int) -> Column:
    """Floor a timestamp to a multiple of ``bucket_micros``, as epoch microseconds."""
    micros = unix_micros(timestamp_col)
    return micros - pmod(micros, lit(bucket_micros))


def _explode_days(start_col: str, end_col: str, margin_micros: int = 0) -> Column:
    """Explode a time range, padded by ``margin_micros``, into one row per UTC ``day``."""
    bounds = (
        unix_micros(start_col) - margin_micros,
        unix_micros(end_col) + margin_micros,
    )
    return explode(
        sequence(*(to_utc_date(timestamp_micros(bound)) for bound in bounds))
    ).alias("day")


@releases_scratch
def stream_registration_sessions(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    batches: int = DEFAULT_BATCHES,
    batch_mb: int = DEFAULT_BATCH_MB,
    pause_minutes: int = 30,
) -> DataFrame:
    """Sessionize each student's deduplicated entries, splitting on gaps over ``pause_minutes``.

    Spark's session windows would need a watermark and would sort all of a busy account's entries
    in one task. Instead, entries are pre-aggregated into time buckets as wide as the inactivity
    gap, within which they always share a session. These partial sessions are then merged with the
    student's stored sessions from the surrounding days. To support lookup by day, ``sessions``
    stores one row for each day a session spans.
    """
    feed = Feed(
        spark, source, output, "stream_registration_sessions", batches, batch_mb
    )
    gap_micros = _to_micros(timedelta(minutes=pause_minutes))
    key = ["stdnt_id", "day", "session_start"]
    sessions = feed.outputs.keyed_table(
        "sessions", *key, partition=quarter_partition("day")
    )
    sessions.create_if_missing(
        "stdnt_id string, session_start timestamp, session_end timestamp,"
        " entries bigint, adds bigint, drops bigint, day date"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        partial_sessions = feed.land(_build_partial_sessions(batch, gap_micros))
        lookup_keys = partial_sessions.select(
            "stdnt_id", _explode_days("session_start", "session_end", gap_micros)
        )
        stored_sessions = (
            sessions.read(matching=lookup_keys.distinct()).drop("day").distinct()
        )
        changes = _compute_session_changes(
            stored_sessions, partial_sessions, gap_micros
        )
        sessions.merge(
            changes.select("*", _explode_days("session_start", "session_end")), batch_id
        )

    entries = staging.log(feed.read("class_log")).drop("ref_num", "log_day")
    feed.each_batch(deduplicate_stream(entries), process_batch, sessions)
    return (
        sessions.read().filter(col("day") == to_utc_date("session_start")).drop("day")
    )


def _build_partial_sessions(entries: DataFrame, gap_micros: int) -> DataFrame:
    return (
        entries.groupBy(
            "stdnt_id", _time_bucket_start("logged_at", gap_micros).alias("slot")
        )
        .agg(
            F.min("logged_at").alias("session_start"),
            F.max("logged_at").alias("session_end"),
            count("*").alias("entries"),
            count_if(col("action") == ADD).alias("adds"),
            count_if(col("action") == DROP).alias("drops"),
        )
        .drop("slot")
    )


def _compute_session_changes(
    stored_sessions: DataFrame, partial_sessions: DataFrame, gap_micros: int
) -> DataFrame:
    """Return upserts for new or updated sessions and deletes for the stored ones they supersede."""
    student_window = Window.partitionBy("stdnt_id").orderBy("session_start", "is_new")
    preceding_window = student_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_micros = unix_micros("session_start") - unix_micros(
        F.max("session_end").over(preceding_window)
    )
    session_window = Window.partitionBy("stdnt_id", "visit")
    is_superseded = ~col("is_new") & (col("session_start") > col("visit_start"))
    return (
        stored_sessions.withColumn("is_new", lit(False))
        .unionByName(partial_sessions.withColumn("is_new", lit(True)))
        .withColumn("opens", coalesce(idle_micros > gap_micros, lit(True)))
        .withColumn("visit", count_if("opens").over(student_window))
        .withColumns(
            {
                "touched": bool_or("is_new").over(session_window),
                "visit_start": F.min("session_start").over(session_window),
                "session_end": F.max("session_end").over(session_window),
                **{
                    name: F.sum(name).over(session_window)
                    for name in _SESSION_COUNT_COLUMNS
                },
            }
        )
        .filter(col("touched") & (col("opens") | is_superseded))
        .select(*stored_sessions.columns, is_superseded.alias(KeyedTable.DELETED))
    )


@releases_scratch
def stream_quick_drops(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    batches: int = DEFAULT_BATCHES,
    batch_mb: int = DEFAULT_BATCH_MB,
    within_hours: int = 336,
) -> DataFrame:
    """Emit one alert per add/drop pair of a seat where the drop follows within ``within_hours``.

    A pair is emitted in the batch that delivers its second entry, whichever of the two that is.
    Only stored entries in the batch's own and adjacent time buckets are read. The stored buckets
    are ``within_hours`` wide, so changing that value requires a new output location.
    """
    feed = Feed(spark, source, output, "stream_quick_drops", batches, batch_mb)
    limit = _to_micros(timedelta(hours=within_hours))
    partition = quarter_partition(to_utc_date(timestamp_micros("slot")))
    entries_table = feed.outputs.keyed_table(
        "entries", *SEAT_KEY, "slot", "log_id", partition=partition
    )
    alerts = feed.outputs.table("alerts")
    alerts.create_if_missing(
        "add_log_id bigint, drop_log_id bigint, stdnt_id string, ref_num string,"
        " added_at timestamp, dropped_at timestamp"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_entries = feed.land(batch)
        buckets = array(col("slot") - limit, "slot", col("slot") + limit)
        lookup_keys = new_entries.select(
            *SEAT_KEY, explode(buckets).alias("slot")
        ).distinct()
        stored_entries = entries_table.read(matching=lookup_keys).withColumn(
            "is_new", lit(False)
        )
        entries = materialize(
            new_entries.withColumn("is_new", lit(True)).unionByName(stored_entries)
        )
        # Write the entries last, so a batch retried before then reads the same stored entries.
        alerts.append(_find_new_quick_drops(entries, limit), batch_id)
        entries_table.merge(new_entries, batch_id)

    log_entries = staging.log(feed.read("class_log"), [ADD, DROP]).drop("log_day")
    bucketed = deduplicate_stream(log_entries).withColumn(
        "slot", _time_bucket_start("logged_at", limit)
    )
    entries_table.create_if_missing(bucketed.schema)
    feed.each_batch(bucketed, process_batch, entries_table)
    return alerts.read()


def _find_new_quick_drops(entries: DataFrame, limit: int) -> DataFrame:
    """Find adds followed by a drop within ``limit`` microseconds, where either entry is new.

    The join key includes a time bucket of width ``limit``. A drop can only match an add in the
    same or the previous bucket, so a busy seat's full history is never cross-joined. To handle
    skew within a bucket, adds and drops are salted into tiles, and each tile pair is a join key.
    """
    is_add = col("action") == ADD
    bucket = col("slot")
    buckets = when(is_add, array(bucket)).otherwise(array(bucket - limit, bucket))
    bucket_key = [*SEAT_KEY, "slot"]
    bucketed = entries.withColumn("slot", explode(buckets))
    tile_counts = materialize(
        bucketed.groupBy(*bucket_key)
        .agg(
            ceil(count_if(is_add) / _ENTRIES_PER_TILE).alias("add_tiles"),
            ceil(count_if(~is_add) / _ENTRIES_PER_TILE).alias("drop_tiles"),
        )
        .filter("add_tiles > 0 AND drop_tiles > 0")
    )
    join_key = [*bucket_key, "add_tile", "drop_tile"]
    # Use a fixed partition count, since Spark would size partitions by join input, not output.
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build_join_side(
        action: str, side: str, other_side: str, timestamp_alias: str
    ) -> DataFrame:
        return (
            bucketed.filter(col("action") == action)
            .join(tile_counts, bucket_key)
            .selectExpr(
                *bucket_key,
                f"pmod(xxhash64(log_id), {side}_tiles) AS {side}_tile",
                f"explode(sequence(0, {other_side}_tiles - 1)) AS {other_side}_tile",
                f"log_id AS {side}_log_id",
                f"logged_at AS {timestamp_alias}",
                f"is_new AS new_{side}",
            )
            .repartition(num_partitions, *join_key)
        )

    adds = build_join_side(ADD, "add", "drop", "added_at")
    drops = build_join_side(DROP, "drop", "add", "dropped_at")
    delay_micros = unix_micros("dropped_at") - unix_micros("added_at")
    join_condition = delay_micros.between(1, limit) & (col("new_add") | col("new_drop"))
    return join_on(adds, drops, join_key, join_condition).select(
        "add_log_id", "drop_log_id", *SEAT_KEY, "added_at", "dropped_at"
    )
