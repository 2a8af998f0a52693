"""Read and write the landing directory: ``<root>/input_data/<format>/<delivery date>/<exchange>/<name>.txt``.

A source file contains both trades and quotes, one per line. A very large file may instead be a
directory of the same name containing part files; it still counts as one ``source_file``.

Spark skips names that start with ``_`` or ``.`` and cannot open those containing a colon. Such names
are escaped on write, and ``source_file`` holds the original name. An unescaped file with such a name
raises an error to prevent silent data loss.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.session import run_concurrently
from tickloom.sources.files import HIDDEN_PREFIXES, FileSystemClient

LANDING_FOLDER = "input_data"
_PATH_DEPTH = 5
_MAX_FILES_PER_TASK = 64
_ESCAPE_MARKER = "~escaped~"
_BYTE_ORDER_MARK = "\ufeff"


class UnreadableFileNameError(OSError):
    """Raised when a landing file's name prevents Spark from reading it."""


def stored_name(name: str) -> str:
    """Return the file or directory name, escaped if necessary so that Spark can read it."""
    needs_escaping = name.startswith((*HIDDEN_PREFIXES, _ESCAPE_MARKER)) or ":" in name
    return _ESCAPE_MARKER + quote(name, safe="") if needs_escaping else name


def _encode_path(source_file: str) -> str:
    return "/".join(map(stored_name, source_file.split("/")))


def _decode_path(path: Column) -> Column:
    """Reverse ``_encode_path`` to recover the original ``source_file``."""
    names = (
        F.split_part(path, F.lit("/"), F.lit(depth + 1)) for depth in range(_PATH_DEPTH)
    )
    decoded_names = (
        F.when(
            name.startswith(_ESCAPE_MARKER),
            F.url_decode(F.substr(name, F.lit(len(_ESCAPE_MARKER) + 1))),
        ).otherwise(name)
        for name in names
    )
    return (
        F.when(path.contains(_ESCAPE_MARKER), F.concat_ws("/", *decoded_names))
        .otherwise(path)
        .alias("source_file")
    )


def list_delivery_dates(spark: SparkSession, root: str, fmt: str) -> list[date]:
    """List the delivery dates that have a directory for ``fmt``, oldest first."""
    names = FileSystemClient(spark).names(f"{root}/{LANDING_FOLDER}/{fmt}")
    return [day for day in map(_parse_iso_date, names) if day]


def _parse_iso_date(name: str) -> date | None:
    try:
        day = date.fromisoformat(name)
    except ValueError:
        return None
    return day if day.isoformat() == name else None


def list_landing_files(spark: SparkSession, root: str, fmt: str) -> DataFrame:
    """List the ``source_file`` of every landing file for ``fmt`` without opening any files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files_df = reader.load(_list_exchange_dirs(spark, root, fmt, None, None))
    paths_df = (
        files_df.select(_extract_source_file(F.col("path")).alias("stored"))
        .dropna()
        .distinct()
    )
    return paths_df.select(_decode_path(F.col("stored")))


def read_landing(
    spark: SparkSession,
    root: str,
    fmt: str,
    days: Iterable[date] | None = None,
    exchanges: Iterable[str] | None = None,
) -> DataFrame:
    """Read raw lines (``source_file``, ``value``) for the given delivery dates and exchanges (default: all).

    Other directories are pruned before listing. A date or exchange without a directory yields no rows.
    """
    return _read_text(spark, _list_exchange_dirs(spark, root, fmt, days, exchanges))


def read_files(
    spark: SparkSession, root: str, source_files: Iterable[str]
) -> DataFrame:
    """Read raw lines (``source_file``, ``value``) from the given files only."""
    return _read_text(
        spark, [_escape_glob(f"{root}/{_encode_path(name)}") for name in source_files]
    )


def stream_landing(spark: SparkSession, root: str, fmt: str) -> DataFrame:
    """Stream raw lines (``source_file``, ``value``) from ``fmt`` files as they arrive.

    Files are ingested regardless of age, since uploads often preserve the original modification time.
    """
    validate_file_names(spark, root, fmt)
    reader = spark.readStream.options(
        lineSep="\n", recursiveFileLookup="true", maxFileAge="36500d"
    )
    return _with_source_file(
        reader.text(_escape_glob(f"{root}/{LANDING_FOLDER}/{fmt}") + "/*/*")
    )


def validate_file_names(spark: SparkSession, root: str, fmt: str) -> None:
    """Raise ``UnreadableFileNameError`` if any landing file for ``fmt`` has a name Spark cannot read."""
    _list_exchange_dirs(spark, root, fmt, None, None)


def _list_exchange_dirs(
    spark: SparkSession,
    root: str,
    fmt: str,
    days: Iterable[date] | None,
    exchanges: Iterable[str] | None,
) -> list[str]:
    fs = FileSystemClient(spark)
    exchange_filter = (
        None
        if exchanges is None
        else {
            name for raw_name in exchanges for name in (raw_name, stored_name(raw_name))
        }
    )
    days = list_delivery_dates(spark, root, fmt) if days is None else sorted(set(days))
    exchange_dirs = [
        f"{date_dir}/{exchange}"
        for date_dir in (f"{root}/{LANDING_FOLDER}/{fmt}/{day}" for day in days)
        for exchange in fs.all_names(date_dir)
        if exchange_filter is None or exchange in exchange_filter
    ]
    for directory in exchange_dirs:
        for name in fs.all_names(directory):
            # Only check .txt files; other hidden files are markers or in-progress uploads.
            if name.endswith(".txt") and (
                name.startswith(HIDDEN_PREFIXES) or ":" in name
            ):
                raise UnreadableFileNameError(
                    f"Spark cannot read {directory}/{name}; rename it to {stored_name(name)}"
                )
    return list(map(_escape_glob, exchange_dirs))


def _escape_glob(path: str) -> str:
    """Escape characters that Spark's readers would interpret as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _read_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return _with_source_file(
        spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    )


def _with_source_file(text_df: DataFrame) -> DataFrame:
    """Add the ``source_file`` column and strip the carriage return from CRLF line endings."""
    encoded = _extract_source_file(F.col("_metadata.file_path"))
    line = F.col("value")
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    lines = text_df.filter(encoded.isNotNull()).select(
        F.when(encoded.contains("%"), decoded).otherwise(encoded).alias("stored"),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("value"),
    )
    return lines.select(_decode_path(F.col("stored")), "value")


def _extract_source_file(path: Column) -> Column:
    """Extract ``source_file`` from a file or part file path, or null if it does not match the landing layout."""
    file_path = F.substring_index(path, "/", -_PATH_DEPTH)
    parent_path = F.substring_index(
        F.substring_index(path, "/", -_PATH_DEPTH - 1), "/", _PATH_DEPTH
    )
    prefix = f"{LANDING_FOLDER}/"
    return F.when(file_path.startswith(prefix), file_path).when(
        parent_path.startswith(prefix), parent_path
    )


def write_landing(lines: DataFrame, root: str) -> None:
    """Recreate the original landing text files from archived lines (``source_file``, ``value``)."""
    for _ in write_landing_by_date(lines, root):
        pass


def write_landing_by_date(lines: DataFrame, root: str) -> Iterator[date]:
    """Like ``write_landing``, but yield each delivery date once its files are in place, oldest first.

    Executors write to a staging directory and completed files are renamed into place, so readers never
    see a partial file. A file written by multiple tasks becomes a directory of part files.
    """
    fs = FileSystemClient(lines.sparkSession)
    staging_dir = f"{root}/_staging/{uuid.uuid4().hex}"
    writer = _prepare_lines_for_write(lines.select("source_file", "value")).write
    writer.partitionBy("source_file").text(staging_dir, lineSep="\r\n")

    def commit_file(move: tuple[str, str]) -> None:
        staged_path, target_path = move
        part_files = fs.names(staged_path)
        fs.move(
            f"{staged_path}/{part_files[0]}" if len(part_files) == 1 else staged_path,
            target_path,
        )

    moves_by_day = defaultdict(list)
    for partition_dir in fs.names(staging_dir):
        source_file = unquote(partition_dir.removeprefix("source_file="))
        segments = source_file.split("/")
        if len(segments) == _PATH_DEPTH and (day := _parse_iso_date(segments[2])):
            moves_by_day[day].append(
                (
                    f"{staging_dir}/{partition_dir}",
                    f"{root}/{_encode_path(source_file)}",
                )
            )
    for day in sorted(moves_by_day):
        run_concurrently(lines.sparkSession, commit_file, moves_by_day[day])
        yield day


def _prepare_lines_for_write(lines: DataFrame) -> DataFrame:
    """Sort lines by file and double any byte order mark (BOM) at the start of a file, since readers strip one."""
    has_bom = F.col("value").startswith(_BYTE_ORDER_MARK)
    row_number = F.row_number().over(Window.partitionBy("source_file").orderBy("value"))
    bom_df = lines.filter(has_bom).withColumn("number", row_number)
    numbered_df = (
        _repartition_by_file(lines)
        .filter(~has_bom)
        .withColumn("number", F.lit(0))
        .unionByName(bom_df)
    )
    extra_bom = F.when(F.col("number") == 1, _BYTE_ORDER_MARK).otherwise("")
    return numbered_df.sortWithinPartitions("source_file", "number").select(
        "source_file", F.concat(extra_bom, "value")
    )


def _repartition_by_file(lines: DataFrame) -> DataFrame:
    """Rebalance by ``source_file`` only if a task would otherwise write too many part files."""
    task_files_df = lines.select(
        F.spark_partition_id().alias("task"), "source_file"
    ).distinct()
    needs_rebalance = (
        not task_files_df.groupBy("task")
        .count()
        .filter(F.col("count") > _MAX_FILES_PER_TASK)
        .isEmpty()
    )
    return lines.hint("rebalance", "source_file") if needs_rebalance else lines
