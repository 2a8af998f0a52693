"""Helpers for writing test ticks to a store's landing directory and inspecting its partition files."""

from pathlib import Path

from tests.odd_snapshot import csv_line, json_line


def write_landing_file(
    store, day, *lines, fmt="csv", exchange="NORTHX", name="a.txt"
) -> str:
    """Write records and raw text lines to a landing file and return its ``source_file``."""
    source_file = f"input_data/{fmt}/{day}/{exchange}/{name}"
    serialize = csv_line if fmt == "csv" else json_line
    path = Path(store.root, source_file)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            f"{line if isinstance(line, str) else serialize(line)}\n" for line in lines
        )
    )
    return source_file


def list_partition_files(table, day) -> set[Path]:
    """Return the Parquet files in a day partition. File names change whenever the partition is rewritten."""
    files = set(Path(table.path, f"{table.day_column}={day}").glob("*.parquet"))
    assert files
    return files
