"""The live swipe job: decode, enrich, score with per-card state, write the ledger, update the lookup.

Every query keeps a checkpoint. Sinks are either Spark's file sink (exactly once
with its checkpoint) or ``foreachBatch`` writing each micro-batch to its own
``batch_id=<n>`` folder with overwrite, so a batch replayed after a failure
replaces its own output. The lookup is kept in the same way: each batch writes the
rows of the cards that it changed, and the newest row of a card counts. It holds each
card's last genuine time and place, so it is also the state from which the next batch is judged.
No watermark is set: every swipe gets a verdict however late it is.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.dedup import keep_first
from ..operators.ordering import asc, desc
from ..plans.fraud.messages import ACCEPTED_COLUMNS, accepted, decode
from ..plans.fraud.profile import LOOKUP_COLUMNS, one_per_card
from ..plans.fraud.schemas import LOOKUP, MESSAGES
from ..plans.fraud.scoring import MAX_SPEED_KMH, base_rules, enrich
from ..plans.fraud.segments import SEGMENT_SWIPES, judge_arrivals
from ..session import ship_package

SCORED = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("card_id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("transaction_dt", T.TimestampNTZType()),
    T.StructField("amount", T.DecimalType(18, 3)),
    T.StructField("postcode", T.StringType()),
    T.StructField("pos_id", T.LongType()),
    T.StructField("score_rule", T.BooleanType()),
    T.StructField("amount_rule", T.BooleanType()),
    T.StructField("speed_rule", T.BooleanType()),
    T.StructField("is_late", T.BooleanType()),
    T.StructField("status", T.StringType()),
])

#: Take all that has landed, then stop; ``{"processingTime": "10 seconds"}`` runs until stopped.
LANDED = {"availableNow": True}
#: Micro-batches after which the lookup is written whole again, so that a read takes few folders.
WHOLE_EVERY = 100

#: Bytes of landed files that a micro-batch takes.
BATCH_BYTES = 256 * 2**20
#: Low bits of a topic's msg_id that hold the partition.
PARTITION_BITS = 12

LEDGER_COLUMNS = ["card_id", "transaction_dt", "msg_id", "member_id", "amount", "postcode", "pos_id", "status"]


def file_message_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Swipe messages landed as a Parquet file, or a folder of them, with the broker's columns (a stand-in for the topic).

    Files are taken in the order they landed, in micro-batches of ``files_per_batch`` files or else of limited size.
    """
    reader = spark.readStream.schema(MESSAGES).format("parquet").option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.load(path)


def topic_message_stream(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
                         max_per_batch: int | None = None) -> DataFrame:
    """Subscribe to the swipe topic (from the latest offset by default) with the broker's columns.

    Needs the Kafka connector on the classpath. The key and partition columns are
    mapped to the same names as the file stand-in, so every job takes either. msg_id
    rises with the offset in each partition, as jobs read it as the order of arrival.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    if max_per_batch:
        reader = reader.option("maxOffsetsPerTrigger", max_per_batch)
    raw = reader.load()
    return raw.select(
        (F.shiftleft("offset", PARTITION_BITS) + F.col("partition")).alias("msg_id"),
        F.col("partition").alias("topic_partition"), F.col("offset").alias("partition_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("broker_ts"), F.col("key").cast("string").alias("msg_key"),
        "value",
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written one batch folder at a time, without the batch column."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _folder(spark: SparkSession, path: str, create: bool = False):
    """A folder's path and file system, after making it if asked."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if create:
        files.mkdirs(place)
    return place, files


def exists(spark: SparkSession, path: str) -> bool:
    place, files = _folder(spark, path)
    return files.exists(place)


ACCEPTED = T.StructType([f for f in SCORED.fields if f.name in ("msg_id", "card_id", "member_id", "amount", "pos_id",
                                                                "postcode", "transaction_dt")]
                        + [T.StructField("broker_ts", T.TimestampNTZType())])
REJECTS = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("raw", T.StringType()),
                        T.StructField("reason", T.StringType())])


def start_decode(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict = LANDED) -> StreamingQuery:
    """Decode the stream into accepted rows and rejects with reasons, once per message."""
    paths = {"accepted": f"{out_dir}/accepted", "rejects": f"{out_dir}/rejects"}

    def write(batch: DataFrame, batch_id: int) -> None:
        raw = F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw")
        decoded = decode(batch).select(*ACCEPTED_COLUMNS, raw, "reason").persist()
        tables = {"accepted": decoded.where("reason IS NULL").select(*ACCEPTED_COLUMNS),
                  "rejects": decoded.where("reason IS NOT NULL").select("msg_id", "raw", "reason")}
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(f"{paths[name]}/batch_id={batch_id}")
        decoded.unpersist()

    return (messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def run_decode(messages: DataFrame, out_dir: str, checkpoint: str) -> None:
    start_decode(messages, out_dir, checkpoint).awaitTermination()


def first_copies(batches: Iterator[pa.RecordBatch], order: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """The first row in ``order`` for each digest of one partition of a micro-batch."""
    if rows := [batch for batch in batches if len(batch)]:
        table = pa.Table.from_batches(rows).sort_by([(name, "ascending") for name in order])
        first = ~table["_digest"].to_pandas().duplicated()
        yield from table.filter(pa.array(first)).to_batches()


def decoded_stream(messages: DataFrame, order: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Accepted swipes with redeliveries (identical value bytes) dropped, first arrival kept.

    Copies within a micro-batch can come from several files, so the first in ``order`` is
    chosen first; then copies of messages from earlier micro-batches go. Deduplication state holds one
    digest per distinct message, which sessions of ``build_session`` keep on disk.
    """
    ship_package(messages.sparkSession)
    digested = messages.select("msg_id", "broker_ts", "value", F.sha2("value", 256).alias("_digest"))
    first = digested.repartition("_digest").mapInArrow(partial(first_copies, order=order), digested.schema)
    # Copies decode alike, so only the first of each is decoded.
    typed = accepted(decode(first)).withColumn("_digest", F.sha2("value", 256))
    return typed.drop("value", "raw", "reason").dropDuplicates(["_digest"]).drop("_digest")


def score_batch(batch: DataFrame, lookup: DataFrame, geo: DataFrame, segment_swipes: int = SEGMENT_SWIPES) -> DataFrame:
    """Judge one micro-batch in arrival order, each card starting from its last time and place in the lookup."""
    events = base_rules(enrich(batch, lookup, geo)).checkpoint()
    return judge_arrivals(events, MAX_SPEED_KMH, segment_swipes).select(*SCORED.fieldNames())


def lookup_state(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The lookup after all micro-batches, or as micro-batch ``before`` finds it.

    ``whole/v=<n>`` holds every card as of the start of batch n, ``changes/v=<n>`` the cards that batch n changed.
    A batch never reads its own folders, so a replay writes the same rows.
    """
    whole, changes = ([v for v in written_versions(spark, f"{out_dir}/lookup/{kind}") if before is None or v < before]
                      for kind in ("whole", "changes"))
    rows = spark.read.schema(LOOKUP).parquet(f"{out_dir}/lookup/whole/v={whole[-1]}")
    later = [f"{out_dir}/lookup/changes/v={v}" for v in changes if v >= whole[-1]]
    if not later:
        return rows
    versioned = T.StructType([*LOOKUP.fields, T.StructField("v", T.LongType())])
    changed = spark.read.option("basePath", f"{out_dir}/lookup/changes").schema(versioned).parquet(*later)
    both = rows.withColumn("v", F.lit(None).cast("long")).unionByName(changed)
    return keep_first(both, ["card_id"], [desc("v")]).drop("v")


def written_versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers n of the folders ``v=<n>`` below ``path``, in order."""
    place, files = _folder(spark, path)
    if not files.exists(place):
        return []
    names = [status.getPath().getName() for status in files.listStatus(place)]
    return sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].lstrip("-").isdigit())


def first_lookup(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lookup from which the first run started."""
    return spark.read.schema(LOOKUP).parquet(f"{out_dir}/lookup/whole/v=-1")


def lookup_updates(scored: DataFrame) -> DataFrame:
    """Per card in a batch: the newest on-time genuine swipe, and the member of its first one."""
    genuine = scored.where((F.col("status") == "GENUINE") & ~F.col("is_late"))
    newest = keep_first(genuine.select("card_id", "transaction_dt", "msg_id", "postcode"), ["card_id"],
                        [desc("transaction_dt"), desc("msg_id")])
    first = keep_first(genuine.select("card_id", "msg_id", "member_id"), ["card_id"], [asc("msg_id")])
    return newest.join(first.select("card_id", "member_id"), "card_id")


def apply_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Move each card's last time and postcode forward; cards new to the lookup get a row."""
    u = updates.select("card_id", F.col("member_id").alias("_m"), F.col("transaction_dt").alias("_t"),
                       F.col("postcode").alias("_z"))
    merged = current.withColumn("_known", F.lit(True)).join(u, "card_id", "full")
    newer = F.col("_t").isNotNull() & (F.col("last_txn_time").isNull() | (F.col("_t") >= F.col("last_txn_time")))
    known = F.col("_known").isNotNull()
    return merged.select(
        "card_id",
        F.when(known, F.col("member_id")).otherwise(F.col("_m")).alias("member_id"),
        "ucl", "score",
        F.when(newer, F.col("_t")).otherwise(F.col("last_txn_time")).alias("last_txn_time"),
        F.when(newer, F.col("_z")).otherwise(F.col("last_txn_zip")).alias("last_txn_zip"),
    )


def publish_profiles(profiles: DataFrame, path: str) -> None:
    """Publish one profile per card as the newest version below ``path``, for scoring runs to take up."""
    spark = profiles.sparkSession
    version = max([-1, *written_versions(spark, path)]) + 1
    one_per_card(profiles).write.parquet(f"{path}/v={version}")


def _newest_profiles(spark: SparkSession, path: str) -> int:
    """The newest version below ``path`` that is written whole."""
    return next(v for v in reversed(written_versions(spark, path)) if exists(spark, f"{path}/v={v}/_SUCCESS"))


def published_profiles(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The profiles of a version below ``path``, by default the newest."""
    return spark.read.schema(LOOKUP).parquet(f"{path}/v={_newest_profiles(spark, path) if version is None else version}")


def _profiles_for(spark: SparkSession, path: str, out_dir: str, batch_id: int) -> DataFrame:
    """The newest profiles when a batch first ran. The choice is kept as an empty folder, so a replay makes it again."""
    chosen = f"{out_dir}/profiles_used/batch_id={batch_id}"
    if not (versions := written_versions(spark, chosen)):
        versions = [_newest_profiles(spark, path)]
        _folder(spark, f"{chosen}/v={versions[0]}", create=True)
    return published_profiles(spark, path, versions[0])


def with_limits(lookup: DataFrame, profiles: DataFrame) -> DataFrame:
    """The lookup with the spending limits and scores of newer profiles. Last times and places stay those of the lookup."""
    fresh = profiles.select("card_id", F.lit(True).alias("_has"), F.col("ucl").alias("_ucl"), F.col("score").alias("_score"),
                            *(F.col(c).alias(f"_{c}") for c in ("member_id", "last_txn_time", "last_txn_zip")))
    both = lookup.withColumn("_known", F.lit(True)).join(fresh, "card_id", "full")
    return both.select("card_id", *(
        F.when(F.col("_has") if c in ("ucl", "score") else F.col("_known").isNull(), F.col(f"_{c}")).otherwise(F.col(c)).alias(c)
        for c in LOOKUP_COLUMNS if c != "card_id"))


def start_scoring(spark: SparkSession, messages: DataFrame, lookup: DataFrame, geo: DataFrame, out_dir: str,
                  checkpoint: str, trigger: dict = LANDED, whole_every: int = WHOLE_EVERY, profiles: str | None = None,
                  segment_swipes: int = SEGMENT_SWIPES) -> StreamingQuery:
    """Score the stream; write each micro-batch's scored rows (the ledger) and the lookup rows that it changes.

    ``lookup`` is where the first run starts; a resumed run goes on with its own. With ``profiles``, a folder that
    ``publish_profiles`` writes to, each micro-batch takes up the newest spending limits and scores there.
    """
    if not written_versions(spark, f"{out_dir}/lookup/whole"):
        lookup.select(*LOOKUP_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/lookup/whole/v=-1")

    def write(batch: DataFrame, batch_id: int) -> None:
        current = lookup_state(spark, out_dir, batch_id)
        if profiles:
            current = with_limits(current, _profiles_for(spark, profiles, out_dir, batch_id))
        if profiles or batch_id and batch_id % whole_every == 0:
            current.write.mode("overwrite").parquet(f"{out_dir}/lookup/whole/v={batch_id}")
            current = spark.read.schema(LOOKUP).parquet(f"{out_dir}/lookup/whole/v={batch_id}")
        ledger = f"{out_dir}/ledger/batch_id={batch_id}"
        # One file per day: late swipes reach far back, and a micro-batch is of limited size.
        (score_batch(batch, current, geo, segment_swipes).withColumn("txn_date", F.to_date("transaction_dt"))
         .repartition("txn_date").write.mode("overwrite").partitionBy("txn_date").parquet(ledger))
        updates = lookup_updates(spark.read.schema(SCORED).parquet(ledger))
        touched = current.join(updates.select("card_id"), "card_id", "left_semi")
        apply_updates(touched, updates).write.mode("overwrite").parquet(f"{out_dir}/lookup/changes/v={batch_id}")

    return (decoded_stream(messages).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def run_scoring(spark: SparkSession, messages: DataFrame, lookup: DataFrame, geo: DataFrame, out_dir: str,
                checkpoint: str, **options) -> None:
    """``start_scoring`` over all that has landed."""
    start_scoring(spark, messages, lookup, geo, out_dir, checkpoint, **options).awaitTermination()


def ledger_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/ledger"
    if not exists(spark, path):
        return spark.createDataFrame([], SCORED)
    return spark.read.parquet(path).select(*SCORED.fieldNames())


def ledger_view(scored: DataFrame) -> DataFrame:
    """The ledger as its latest state: per (card_id, transaction_dt) the row of the highest msg_id."""
    return keep_first(scored.select(*LEDGER_COLUMNS), ["card_id", "transaction_dt"], [desc("msg_id")])


def start_fraud_stream(spark: SparkSession, messages_factory: Callable[[], DataFrame], lookup: DataFrame, geo: DataFrame,
                       out_dir: str, checkpoint_dir: str, trigger: dict = LANDED,
                       profiles: str | None = None) -> list[StreamingQuery]:
    """Start the whole live job; needs a checkpoint folder, from which it resumes after a stop.

    ``messages_factory`` builds the message stream; it is called once for the reject query and once for the scoring
    query, which keep separate checkpoints.
    """
    if not checkpoint_dir:
        raise ValueError("a checkpoint location is required")
    return [
        start_decode(messages_factory(), out_dir, os.path.join(checkpoint_dir, "decode"), trigger),
        start_scoring(spark, messages_factory(), lookup, geo, out_dir, os.path.join(checkpoint_dir, "score"),
                      trigger=trigger, profiles=profiles),
    ]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until all queries end; a failure of one ends the others."""
    try:
        while not all([query.awaitTermination(5) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def run_fraud_stream(spark: SparkSession, messages_factory: Callable[[], DataFrame], lookup: DataFrame, geo: DataFrame,
                     out_dir: str, checkpoint_dir: str, trigger: dict = LANDED, profiles: str | None = None) -> DataFrame:
    """Run the whole live job and return the ledger view once it ends."""
    await_all(start_fraud_stream(spark, messages_factory, lookup, geo, out_dir, checkpoint_dir, trigger, profiles))
    return ledger_view(ledger_rows(spark, out_dir))
