"""Sessions of account activity, kept up to date as messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendwise.operators.sessions import COLUMNS, joined_sessions, rejection, single_sessions
from lendwise.plans import tables
from lendwise.session import shared_dir
from lendwise.streaming.batches import BatchSink
from lendwise.streaming.jobs import start_query
from lendwise.streaming.sources import table_stream


class SessionMonitor:
    """``foreachBatch`` logic that joins new messages with the sessions that can still change.

    Messages arrive in order of ``received_at`` and are accepted up to ``max_delay_hours`` after they happened. So once
    a session's last transaction lies further back than that delay and the gap, no message can reach it: it is stored
    as closed and never read again. Only open sessions pass from one batch to the next.
    """

    def __init__(self, work: str, gap_minutes: int = 30, max_delay_hours: int = 72):
        self.gap_minutes, self.max_delay_hours = gap_minutes, max_delay_hours
        self.open, self.closed, self.rejected = (BatchSink(f"{work}/{name}") for name in ("open", "closed", "rejected"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        judged = batch.withColumn("reason", rejection(self.max_delay_hours)).persist()
        self.rejected.write(judged.where(F.col("reason").isNotNull()), batch_id)
        sessions = single_sessions(judged.where(F.col("reason").isNull()))
        before = self.open.newest(spark, before=batch_id)
        sessions = joined_sessions(sessions if before is None else sessions.unionByName(before), self.gap_minutes)
        latest = judged.agg(F.max("received_at")).first()[0]
        reach = F.make_dt_interval(hours=F.lit(self.max_delay_hours), mins=F.lit(self.gap_minutes))
        over = F.coalesce(F.col("session_end") + reach < F.lit(latest).cast("timestamp_ntz"), F.lit(False))
        self.closed.write(sessions.where(over), batch_id)
        self.open.write(sessions.where(~over), batch_id)
        judged.unpersist()

    def current(self, spark: SparkSession) -> DataFrame | None:
        """All sessions so far, closed and open ones."""
        still_open = self.open.newest(spark)
        return None if still_open is None else self.closed.read(spark).select(*COLUMNS).unionByName(still_open.select(*COLUMNS))


def start_session_stream(spark: SparkSession, folder: str, work: str, gap_minutes: int = 30, max_delay_hours: int = 72, glob: str | None = None,
                         once: bool = True, interval: str = "1 minute") -> tuple[StreamingQuery, SessionMonitor]:
    """Watch arriving transaction messages. A restart goes on after the last finished batch.

    A message that is sent again repeats its arrival time, so the identifiers of a day are all that is remembered to
    tell repeats; older ones are recognised by that time.
    """
    monitor = SessionMonitor(work, gap_minutes, max_delay_hours)
    messages = table_stream(spark, folder, "transaction_feed", glob).withColumn("_arrived", F.col("received_at").cast("timestamp"))
    messages = messages.withWatermark("_arrived", "1 day").dropDuplicates(["message_id", "_arrived"]).drop("_arrived")
    writer = messages.writeStream.foreachBatch(monitor).option("checkpointLocation", f"{work}/checkpoint")
    return start_query(writer, once, interval), monitor


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    work = f"{shared_dir(spark)}/stream_account_sessions/{tables.fingerprint(data_dir)}"
    return start_session_stream(spark, data_dir, work)[1].current(spark)
