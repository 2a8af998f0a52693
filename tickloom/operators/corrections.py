"""Record versioning: deduplication, upserts and correction history.

An exchange corrects a record by resending its key with a later ``arrival_tm``. Versions are
ordered by arrival time and then by prices and sizes, nulls first, so results never depend on
input row order. Key comparisons are null-safe.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickloom.functions.clock import LOAD_CUTOFF, trade_date_timestamp
from tickloom.functions.predicates import any_of, all_not_null
from tickloom.operators.records import union_ticks
from tickloom.operators.spreading import LookupTable, order_by_selectivity
from tickloom.operators.timeline import Timeline
from tickloom.schema import PRICE_COLUMNS, RECORD_KEY, VALUE_COLUMNS


def version_columns(records: DataFrame) -> list[str]:
    """Return the columns that order a record's versions: arrival time, then any price and size columns present."""
    return ["arrival_tm", *(name for name in VALUE_COLUMNS if name in records.columns)]


def version_sort_key(records: DataFrame) -> Column:
    """Return a struct that sorts a record's versions from earliest to latest."""
    return F.struct(*version_columns(records))


def values_differ(left: Column, right: Column) -> Column:
    """Check whether two versions differ in any price or size, using null-safe comparison."""
    return any_of(~left[name].eqNullSafe(right[name]) for name in VALUE_COLUMNS)


def group_by_record(records: DataFrame, key: Sequence[str] = RECORD_KEY) -> GroupedData:
    """Group versions by record key."""
    return records.groupBy(*order_by_selectivity(key))


def latest_per_key(
    records: DataFrame, key: Sequence[str] = RECORD_KEY, ties: str = "one"
) -> DataFrame:
    """Return the latest version of each record. A correction replaces the whole record, even with nulls.

    With ``ties="keep"``, return all rows with the key's latest arrival time and their count in ``tied_rows``.
    """
    if ties == "one":
        sort_columns = version_columns(records)
        other_columns = [
            name for name in records.columns if name not in (*key, *sort_columns)
        ]
        latest = group_by_record(records, key).agg(
            F.max(F.struct(*sort_columns, *other_columns)).alias("_latest")
        )
        return latest.select(*key, "_latest.*").select(*records.columns)
    if ties == "keep":
        descending_timeline = Timeline.measure(records, key, "arrival_tm").reversed()
        running_aggregates = {
            "_newest": (F.max, F.col("arrival_tm")),
            "tied_rows": (F.sum, F.lit(1)),
        }
        ranked = descending_timeline.through(records, running_aggregates)
        return ranked.filter(F.col("arrival_tm").eqNullSafe(F.col("_newest"))).drop(
            "_newest"
        )
    raise ValueError(f"ties must be 'one' or 'keep', not {ties!r}")


def latest_at_cutoff(records: DataFrame, cutoff: timedelta = LOAD_CUTOFF) -> DataFrame:
    """Return each record as of ``cutoff`` on its trade date, flagged ``superseded`` if it was resent later."""
    arrived_by_cutoff = F.col("arrival_tm") <= trade_date_timestamp(cutoff)
    snapshot = group_by_record(
        records.filter(all_not_null("trade_dt", "arrival_tm"))
    ).agg(
        F.max(F.when(arrived_by_cutoff, version_sort_key(records))).alias("known"),
        F.bool_or(~arrived_by_cutoff).alias("superseded"),
    )
    return snapshot.filter(all_not_null("known")).select(
        *RECORD_KEY, "known.*", "superseded"
    )


def merge_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, returning the latest version per key with its merge ``action``.

    An incoming version is ``inserted`` if its key is new, and otherwise ``updated``. A stored
    version wins ties and keeps its existing action, if any, so the merge is idempotent.
    """
    sort_columns = version_columns(incoming)
    other_columns = [
        name for name in incoming.columns if name not in (*RECORD_KEY, *sort_columns)
    ]
    all_versions = union_ticks(
        stored.withColumn("_is_stored", F.lit(True)),
        incoming.withColumns({"_is_stored": F.lit(False), "action": F.lit("updated")}),
    )
    merged = group_by_record(all_versions).agg(
        F.max(F.struct(*sort_columns, "_is_stored", "action", *other_columns)).alias(
            "_latest"
        ),
        F.bool_or("_is_stored").alias("_known"),
    )
    action = F.when(F.col("_known"), F.col("action")).otherwise("inserted")
    return merged.select(*RECORD_KEY, "_latest.*", "_known").select(
        *incoming.columns, action.alias("action")
    )


def split_by_incoming_keys(
    stored: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``stored`` into rows with and without a matching key in ``incoming``. A small key set avoids a shuffle."""
    join_key = F.struct(*RECORD_KEY).alias("_key")
    incoming_keys = LookupTable(incoming.select(join_key).distinct(), ["_key"])
    return tuple(
        incoming_keys.join(stored.select("*", join_key), how).drop("_key")
        for how in ("semi", "anti")
    )


def version_history(records: DataFrame) -> DataFrame:
    """Return each version and its validity interval for records with multiple arrival times."""
    records = records.filter(all_not_null("arrival_tm"))
    timeline = Timeline.measure(records, RECORD_KEY, "arrival_tm")
    versions = timeline.reusable(
        timeline.collapse(records, F.max(F.struct(*VALUE_COLUMNS)).alias("values"))
    )
    numbered = timeline.reusable(
        timeline.through(versions, {"version_nb": (F.sum, F.lit(1))})
    )
    with_valid_to = timeline.reversed().before(
        numbered, {"valid_to": (F.min, F.col("arrival_tm"))}
    )
    return with_valid_to.filter(
        (F.col("version_nb") > 1) | all_not_null("valid_to")
    ).select(
        *RECORD_KEY,
        F.col("version_nb").cast("int"),
        F.col("arrival_tm").alias("valid_from"),
        "valid_to",
        "values.*",
    )


def first_and_last_versions(records: DataFrame) -> DataFrame:
    """Return each record's ``first`` and ``last`` version, ``received`` row count and ``corrected`` flag."""
    version_summary = group_by_record(records).agg(
        F.min(version_sort_key(records)).alias("first"),
        F.max(version_sort_key(records)).alias("last"),
        F.count("*").alias("received"),
    )
    return version_summary.withColumn(
        "corrected", values_differ(F.col("first"), F.col("last"))
    )


def correction_totals(records: DataFrame) -> DataFrame:
    """Return correction counts and the largest price change per day, exchange and record type."""
    price_change = F.greatest(
        *(F.abs(F.col("last")[name] - F.col("first")[name]) for name in PRICE_COLUMNS)
    )
    return (
        first_and_last_versions(records)
        .groupBy("trade_dt", "exchange", "rec_type")
        .agg(
            F.sum("received").alias("received"),
            F.count("*").alias("records"),
            F.count_if("corrected").alias("corrected"),
            F.round(F.max(price_change), 4).alias("max_price_change"),
        )
    )
