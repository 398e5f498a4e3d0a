"""Read landed files as a stream and write its micro-batches idempotently."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import get_stream_batch_bytes, get_upsert_buckets
from blotterlake.operators.frames import keep_top_row_per_key, union_by_name
from blotterlake.operators.lookup import Lookup
from blotterlake.sources.folders import path_exists
from blotterlake.sources.scratch import checkpoint_rows
from blotterlake.sources.tables import Namespace, Table

BATCH_ID_COLUMN = "batch_id"

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_landed_stream(
    spark: SparkSession, data_dir: str, table_names: Sequence[str], schema: str
) -> DataFrame:
    """Read the given landed tables as a single stream. Schema columns missing from a file are null."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=get_stream_batch_bytes(spark), maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(
        f"{data_dir}/{{{','.join(table_names)}}}.parquet"
    )


def run_available_now(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the last call for this table, then stop.

    The checkpoint is stored in the table's directory. An interrupted micro-batch is replayed with the same
    batch ID and the same rows.
    """
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{table.folder}/_progress"
    ).start().awaitTermination()


def get_uncommitted_batches(table: Table) -> set[str]:
    """Return a set with the latest batch ID if that batch was written but not committed, otherwise an empty set."""
    latest_batch_id = max(
        table.partition_values(BATCH_ID_COLUMN), key=int, default="-1"
    )
    checkpoint_dir = f"{table.folder}/_progress"
    has_streamed_batches = int(latest_batch_id) >= 0 and path_exists(
        table.spark, checkpoint_dir
    )
    return (
        {latest_batch_id}
        if has_streamed_batches
        and not path_exists(table.spark, f"{checkpoint_dir}/commits/{latest_batch_id}")
        else set()
    )


def append_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch to a table partitioned by ``batch_id``. A replayed batch overwrites its earlier output."""
    batch_df = rows.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint"))
    table.replace(
        batch_df, lambda partition: partition[BATCH_ID_COLUMN] == str(batch_id)
    )


def get_upsert_table(namespace: Namespace, name: str, period_column: str) -> Table:
    """Return a table for ``upsert_greatest``, partitioned by a period column and a hash bucket of the key.

    The bucket count is part of the column name, so the table rejects writes that use a different count.
    """
    return namespace.table(
        name,
        partition_by=[
            period_column,
            f"bucket_of_{get_upsert_buckets(namespace.spark)}",
        ],
    )


def upsert_greatest(
    table: Table, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> None:
    """Upsert rows, keeping the greatest existing or new row per key by ``order``. Safe for replays and late data.

    The table's period column (see ``get_upsert_table``) must be determined by the keys. Only buckets that receive
    new rows are rewritten, and their rows with other keys are copied without a shuffle.
    """
    bucket = F.pmod(F.xxhash64(*keys), get_upsert_buckets(table.spark)).cast("int")
    rows = keep_top_row_per_key(
        rows.withColumn(table.partition_by[-1], bucket), keys, order
    )
    unchanged_dfs = []
    if table.exists():
        rows = checkpoint_rows(rows)
        existing_df = table.read_partitions_of(rows)
        incoming_keys = Lookup(rows.select(*keys), keys, null_keys_match=True)
        rows = keep_top_row_per_key(
            incoming_keys.join(existing_df, "left_semi").unionByName(rows), keys, order
        )
        unchanged_dfs = [incoming_keys.join(existing_df, "left_anti")]
    table.replace(
        union_by_name([rows.hint("rebalance", *table.partition_by), *unchanged_dfs])
    )
