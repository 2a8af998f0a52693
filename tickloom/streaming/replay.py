"""Replay stored ticks through a streaming job to backfill it or validate it against a batch job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.records import union_ticks
from tickloom.session import run_concurrently, new_scratch_path
from tickloom.settings import (
    SHUFFLE_PARTITIONS,
    get_heavy_key_rows,
    overridden,
    get_shuffle_partitions,
)
from tickloom.sources.files import FileSystemClient
from tickloom.streaming.job import StreamJob

_QUANTILE_ACCURACY = 100
_MIN_ROWS_PER_FILE = 25_000


def replay(
    job: StreamJob, *tables: DataFrame, batches: int = 3, order: Column | None = None
) -> DataFrame:
    """Stream every row of ``tables`` through ``job`` once, and return the job's result.

    Rows are split into ``batches`` of similar size by the numeric ``order`` column (arrival time by default).
    The job must have no trigger interval: it is started after each batch is delivered and stops once
    caught up. Every batch after the first therefore resumes from the job's checkpoint.
    """
    spark = job.spark
    scratch_path = new_scratch_path(spark, "replay")
    fs = FileSystemClient(spark)
    table_indices = range(len(tables))
    order = (
        F.unix_seconds(F.col("arrival_tm").cast("timestamp"))
        if order is None
        else order
    )
    quantiles = F.percentile_approx(
        order,
        [(batch_index + 1) / batches for batch_index in range(batches)],
        _QUANTILE_ACCURACY,
    )
    row_count, upper_bounds = union_ticks(*tables).agg(F.count("*"), quantiles).first()
    batch_col = sum(
        (F.when(order > bound, 1).otherwise(0) for bound in (upper_bounds or [])[:-1]),
        F.lit(0),
    )
    # AQE cannot coalesce state store partitions, and each one adds a commit per batch.
    num_partitions = min(
        get_shuffle_partitions(spark),
        max(
            spark.sparkContext.defaultParallelism,
            row_count // get_heavy_key_rows(spark),
        ),
    )
    rows_per_file = max(_MIN_ROWS_PER_FILE, row_count // (batches * num_partitions))

    def stage_table(table_index: int) -> DataFrame:
        writer = (
            tables[table_index]
            .withColumn("batch", batch_col)
            .write.option("maxRecordsPerFile", rows_per_file)
        )
        writer.parquet(f"{scratch_path}/staged/{table_index}", partitionBy="batch")
        return spark.readStream.schema(tables[table_index].schema).parquet(
            f"{scratch_path}/delivered/{table_index}/*"
        )

    def deliver_batch(batch_index: int) -> None:
        for table_index in table_indices:
            staged_path = f"{scratch_path}/staged/{table_index}/batch={batch_index}"
            if fs.exists(staged_path):
                fs.move(
                    staged_path, f"{scratch_path}/delivered/{table_index}/{batch_index}"
                )

    streams = run_concurrently(spark, stage_table, table_indices)
    for batch_index in range(batches):
        deliver_batch(batch_index)
        with overridden(spark, {SHUFFLE_PARTITIONS: str(num_partitions)}):
            query = job.start(*streams)
        query.awaitTermination()
    job.tidy()
    return job.result()
