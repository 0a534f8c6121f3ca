"""Structured Streaming versions of the incremental jobs.

Sources are Parquet folders read with ``readStream`` and an explicit schema;
``maxFilesPerTrigger`` bounds each micro-batch.  Distinct units in a stream are
found with the built-in ``dropDuplicates`` on (group, unit).  There is no
watermark, because rows may arrive hundreds of days late and must never be
dropped; the state therefore holds every distinct (group, unit) pair, and is
kept in the RocksDB state store rather than on the heap.

Results go through ``foreachBatch`` into a ``VersionedTable``: epoch ``e`` is
built from the latest version below ``e`` plus the units first seen in ``e`` and
written as version ``e``.  The counts need no state of their own, as that
version holds them.  A replayed epoch after a restart rebuilds exactly the same
version, so restarts neither lose nor double count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from comarca.operators.history import VersionedTable
from comarca.operators.indicators import attach_territory, attention_unit, known_service

ATTENTION_KEYS = ("service", "contact_on", "commune_id")
ADMISSION_KEYS = ("region", "service", "month")


def read_feed(spark: SparkSession, folder: str, schema: T.StructType,
              files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def _null_safe(keys: Sequence[str], left: DataFrame, right: DataFrame) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def keyed_upsert_sink(root: str, keys: Sequence[str]):
    """A ``foreachBatch`` function that merges updated groups into a versioned table."""
    def sink(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        table = VersionedTable(spark, root)
        previous = table.read(before=epoch_id)
        if previous is None:
            merged = batch
        else:
            kept = previous.join(batch.select(*keys), _null_safe(keys, previous, batch), "left_anti")
            merged = kept.unionByName(batch)
        table.write_version(merged, epoch_id)
    return sink


def counting_sink(root: str, keys: Sequence[str], counted: str, name: str):
    """A ``foreachBatch`` function that adds newly seen units to the counts ``name`` of a versioned table.

    No unit may come in two batches. Null units are not counted, but their groups are kept.
    """
    def sink(batch: DataFrame, epoch_id: int) -> None:
        found = F.lit(1) if counted == "*" else F.col(counted).isNotNull()
        counts = batch.select(*keys, found.cast("long").alias(name))
        table = VersionedTable(batch.sparkSession, root, counts.schema)
        previous = table.read(before=epoch_id)
        if previous is not None:
            counts = previous.unionByName(counts)
        table.write_version(counts.groupBy(*keys).agg(F.sum(name).alias(name)), epoch_id)
    return sink


def attention_units(contacts: DataFrame) -> DataFrame:
    """Each attention once per service, day and commune."""
    return (contacts.filter(known_service())
            .select("service", "contact_on", "commune_id", attention_unit().alias("unit"))
            .dropDuplicates([*ATTENTION_KEYS, "unit"]))


def daily_attentions(contacts_stream: DataFrame) -> DataFrame:
    """Distinct attentions per service, day and commune, kept current as rows arrive.

    A group whose contacts all lack what is counted has 0 attentions.
    """
    return attention_units(contacts_stream).groupBy(*ATTENTION_KEYS).agg(F.count("unit").alias("attentions"))


def admitted_people(episodes: DataFrame, territories: DataFrame) -> DataFrame:
    """Each person once per region, service and month of admission."""
    located = attach_territory(
        episodes.select("commune_id", "service", "person_id",
                        F.trunc("admitted_on", "month").alias("month")), territories)
    return (located.select("region", "service", "month", "person_id")
            .dropDuplicates([*ADMISSION_KEYS, "person_id"]))


def monthly_admissions(episodes_stream: DataFrame, territories: DataFrame) -> DataFrame:
    """Distinct people admitted per region, service and month of admission."""
    return admitted_people(episodes_stream, territories).groupBy(*ADMISSION_KEYS).agg(F.count(F.lit(1)).alias("admitted"))


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
HEAP_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep stream state in RocksDB (on local disk, checkpointed as changelogs)
    unless the session already names a state store.

    The deduplication state grows with every distinct (group, unit) ever seen,
    so it must not live on the executor heap.
    """
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current in (None, "", HEAP_STATE_PROVIDER):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_STATE_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        # Counting the stored keys would look each one up once more before it is written.
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def start_upsert_query(aggregated: DataFrame, keys: Sequence[str], result_root: str,
                       checkpoint: str, available_now: bool = True,
                       name: str | None = None) -> StreamingQuery:
    use_disk_backed_state(aggregated.sparkSession)
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(keyed_upsert_sink(result_root, keys)))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_count_query(units: DataFrame, keys: Sequence[str], counted: str, name: str,
                      result_root: str, checkpoint: str) -> StreamingQuery:
    """Count a stream of distinct units per ``keys`` into a versioned table, until the files present are processed."""
    use_disk_backed_state(units.sparkSession)
    return (units.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(counting_sink(result_root, keys, counted, name))
            .trigger(availableNow=True).start())


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
