"""Data quality and completeness reports for the feeds and the loaded tables."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import LOAD_CUTOFF, micros_between, trade_date_timestamp
from tickloom.functions.hashing import content_checksum
from tickloom.functions.paths import delivery_columns
from tickloom.functions.predicates import any_of, all_not_null
from tickloom.operators.corrections import (
    group_by_record,
    values_differ,
    version_sort_key,
)
from tickloom.operators.json_lines import JSON_KEYS, decode_json
from tickloom.operators.ranks import value_at_rank, with_ranks
from tickloom.operators.records import union_ticks
from tickloom.operators.spreading import LookupTable
from tickloom.operators.timeline import Timeline
from tickloom.schema import (
    FORMATS,
    QUOTE,
    RECORD_KEY,
    REJECTED,
    TRADE,
    VALUE_COLUMNS,
    VALUE_COLUMNS_BY_RECORD_TYPE,
)
from tickloom.session import materialize


def rejects_by_delivery(parsed: DataFrame) -> DataFrame:
    """Count rejected lines per delivery and reason, with their ``share`` of the delivery's total lines."""
    delivery_key = ("format", "delivery_dt", "exchange")
    return (
        parsed.groupBy("source_file", "reject_reason")
        .count()
        .groupBy(*delivery_columns(), "reject_reason")
        .agg(F.sum("count").alias("n"))
        .withColumn(
            "share", F.col("n") / F.sum("n").over(Window.partitionBy(*delivery_key))
        )
        .filter(all_not_null("reject_reason"))
    )


def file_contents(accepted: DataFrame) -> DataFrame:
    """Count total, trade, quote and rejected lines per format and file."""
    partitions = {"trades": TRADE, "quotes": QUOTE, "rejected": REJECTED}
    counts = (
        F.count_if(F.col("partition") == partition).alias(name)
        for name, partition in partitions.items()
    )
    return accepted.groupBy("format", "source_file").agg(
        F.count("*").alias("lines"), *counts
    )


def count_line_outcomes(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Count each file's raw ``lines`` and how many were rejected, superseded or loaded after parsing.

    If a line is duplicated across files, it counts as loaded in the file whose name sorts first.
    """
    # Negate the version sort key (nulls last) so a single min() picks the latest version, then the first file.
    negated_values = (
        F.coalesce(-F.col(name).cast("double"), F.lit(math.inf))
        for name in VALUE_COLUMNS
    )
    latest_version = F.min(
        F.struct(
            F.col("event_tm") - F.col("arrival_tm"), *negated_values, "source_file"
        )
    )
    # Rejected lines have a null key, so partial aggregation reduces them to one row per file before the shuffle.
    tagged = parsed.withColumn(
        "rejected_in", F.when(F.isnull("rec_type"), F.col("source_file"))
    )
    records = group_by_record(tagged, (*RECORD_KEY, "rejected_in")).agg(
        latest_version["source_file"].alias("source_file"),
        F.count("rejected_in").alias("rejects"),
    )
    totals = (
        union_ticks(
            lines.select("source_file", F.lit(1).alias("line")),
            records.select("source_file", "rejects"),
        )
        .groupBy("source_file")
        .agg(
            F.count("line").alias("lines"),
            F.coalesce(F.sum("rejects"), F.lit(0)).alias("rejected"),
            F.count_if(F.col("rejects") == 0).alias("loaded"),
        )
    )
    superseded = F.col("lines") - F.col("rejected") - F.col("loaded")
    return totals.select(
        "source_file", "lines", "rejected", superseded.alias("superseded"), "loaded"
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find duplicate files, ignoring line order. ``same_as`` is the matching file whose name sorts first.

    Files are compared by their line count and two independent 64-bit checksums, so no text is shuffled.
    """
    checksum = F.array(*(content_checksum("value", seed=seed) for seed in (1, 2)))
    return (
        lines.groupBy("source_file")
        .agg(F.count("*").alias("lines"), checksum.alias("checksum"))
        .withColumn(
            "same_as",
            F.min("source_file").over(Window.partitionBy("lines", "checksum")),
        )
        .filter(F.col("source_file") != F.col("same_as"))
        .select("source_file", "same_as", "lines")
    )


def json_keys_by_exchange(lines: DataFrame) -> DataFrame:
    """List each exchange's top-level JSON keys with their line counts and delivery date ranges."""
    return (
        decode_json(lines)
        .filter(all_not_null("_csv") | all_not_null("_object"))
        .select(
            "source_file", F.array_distinct(F.json_object_keys("value")).alias("keys")
        )
        .groupBy("source_file", "keys")
        .count()
        .select(*delivery_columns(), F.explode("keys").alias("json_key"), "count")
        .groupBy("exchange", "json_key")
        .agg(
            F.sum("count").alias("lines"),
            F.min("delivery_dt").alias("first_dt"),
            F.max("delivery_dt").alias("last_dt"),
        )
        .withColumn("known", F.col("json_key").isin(*JSON_KEYS.values()))
    )


def summarize_accepted(accepted: DataFrame) -> DataFrame:
    """Return row counts, symbol counts and arrival time ranges per format, record type and trade date."""
    return accepted.groupBy("format", "partition", "trade_dt").agg(
        F.count("*").alias("n"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("arrival_tm").alias("first_arrival_tm"),
        F.max("arrival_tm").alias("last_arrival_tm"),
    )


def find_format_mismatches(records: DataFrame) -> DataFrame:
    """Find records that are missing from one format or differ in value, on days an exchange sent both formats."""
    feed_day_key = ("trade_dt", "exchange")
    format_counts = (
        records.filter(all_not_null(*feed_day_key))
        .groupBy(*feed_day_key)
        .agg(F.count_distinct("format").alias("formats"))
    )
    comparable = LookupTable(
        format_counts.filter(F.col("formats") > 1), feed_day_key
    ).join(records, "semi")
    latest = group_by_record(comparable).agg(
        *(
            F.max(F.when(F.col("format") == fmt, version_sort_key(records))).alias(fmt)
            for fmt in FORMATS
        )
    )
    csv, json = F.col("csv"), F.col("json")
    status = (
        F.when(json.isNull(), "csv_only")
        .when(csv.isNull(), "json_only")
        .when(values_differ(csv, json), "differs")
    )
    arrival_columns = (
        F.col(f"{fmt}.arrival_tm").alias(f"{fmt}_arrival_tm") for fmt in FORMATS
    )
    return latest.select(*RECORD_KEY, status.alias("status"), *arrival_columns).filter(
        all_not_null("status")
    )


def arrival_delay_percentiles(records: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay from event time to first arrival, per exchange and record type."""
    feed_key = ("exchange", "rec_type")
    valid_records = records.filter(
        all_not_null("trade_dt", "exchange", "event_tm", "arrival_tm")
    )
    histogram = materialize(
        group_by_record(valid_records)
        .agg(F.min("arrival_tm").alias("arrival_tm"))
        .groupBy(
            *feed_key,
            micros_between(F.col("event_tm"), F.col("arrival_tm")).alias("delay"),
        )
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("arrival_tm") > trade_date_timestamp(LOAD_CUTOFF)).alias(
                "late"
            ),
        )
    )
    ranked = with_ranks(histogram, Timeline.measure(histogram, feed_key, "delay"))
    return ranked.groupBy(*feed_key).agg(
        F.sum("count").alias("records"),
        *(
            value_at_rank("delay", F.col("group_size") * percentile / 100).alias(
                f"p{percentile}_us"
            )
            for percentile in (50, 99)
        ),
        F.max("delay").alias("max_us"),
        F.sum("late").alias("after_cutoff"),
    )


def count_quality_issues(ticks: DataFrame) -> DataFrame:
    """Count duplicate and conflicting keys, missing values and implausible rows per record type and day."""
    null_value_checks = (
        (F.col("rec_type") == rec_type) & ~all_not_null(*columns)
        for rec_type, columns in VALUE_COLUMNS_BY_RECORD_TYPE.items()
    )
    issue_conditions = {
        "null_key": ~all_not_null(*RECORD_KEY),
        "null_value": any_of(null_value_checks),
        "not_positive": any_of(F.col(name) <= 0 for name in VALUE_COLUMNS),
        "crossed": F.col("bid_pr") > F.col("ask_pr"),
        "off_day": F.col("event_tm").cast("date") != F.col("trade_dt"),
        "arrived_early": F.col("arrival_tm") < F.col("event_tm"),
    }
    record_stats = group_by_record(ticks).agg(
        F.count("*").alias("n"),
        (F.min(F.struct(*VALUE_COLUMNS)) != F.max(F.struct(*VALUE_COLUMNS))).alias(
            "conflicts"
        ),
        *(
            F.count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )
    return record_stats.groupBy("rec_type", "trade_dt").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") - 1).alias("surplus_rows"),
        F.count_if("conflicts").alias("conflicting_keys"),
        *(F.sum(name).alias(name) for name in issue_conditions),
    )


def quote_control_totals(quotes: DataFrame) -> DataFrame:
    """Compute daily control totals for a quote table, including a ``checksum`` of all its columns."""
    return quotes.groupBy("trade_dt").agg(
        F.count("*").alias("quotes"),
        F.count_distinct("symbol").alias("symbols"),
        F.sum("bid_size").alias("bid_shares"),
        F.sum("ask_size").alias("ask_shares"),
        F.min("event_tm").alias("first_event_tm"),
        F.max("event_tm").alias("last_event_tm"),
        content_checksum(*quotes.columns).alias("checksum"),
    )
