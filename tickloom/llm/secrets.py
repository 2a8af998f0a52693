"""Detect credentials and use owner counts to distinguish live secrets from widely copied examples."""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import (
    DOC_KEY,
    doc_key,
    nest_rows_with_key,
    map_slices,
    sanitize_text,
)
from tickloom.operators.spreading import LookupTable
from tickloom.session import materialize


class Detector(NamedTuple):
    """A regex whose only group captures a candidate of at least ``min_chars``. ``guess`` adds a randomness check."""

    kind: str
    pattern: str
    min_chars: int = 0
    guess: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Detector("access", r"(AKIA[A-Z0-9]{16,})"),
    Detector("hex", r"([0-9a-f]{24,})"),
    Detector("opaque", r"([A-Za-z0-9+/_-]{20,})", guess=True),
)
KINDS = tuple(detector.kind for detector in DETECTORS)
HIGH_CONFIDENCE_KINDS = tuple(
    detector.kind for detector in DETECTORS if not detector.guess
)

_MIN_BITS_PER_CHAR = 3.5
_MAX_CHARS_PER_RUN = 2.4
_CANDIDATES_SCHEMA = "candidates array<struct<start: int, detector: int, end: int, match_start: int, secret_hash: binary>>"


def scan_secrets(
    docs: DataFrame,
    repo_col: str = "doc_id",
    owner_col: str = "source",
    min_repositories: int = 5,
    min_owners: int = 3,
) -> DataFrame:
    """Scan ``docs`` for credentials, returning ``doc_id``, ``doc_key`` and ``spans`` for each input row.

    Candidates are hashed map-side, so plaintext credentials are never shuffled or stored. Distinct values of
    ``repo_col`` and ``owner_col`` are counted per hash across the corpus. A candidate that meets both thresholds
    is classified as a copied example; any other is ``live``. High-confidence matches are always reported.
    Entropy-based matches are reported only if they are live.

    Each span has ``kind``, ``start``, ``end`` (code points, end exclusive), ``repositories``, ``owners``, ``live``
    and ``match_start``, the start of the full regex match (the key name, for an assignment).
    Spans are sorted by start, then by detector. Null or empty text has no spans, and long text is never truncated.
    Null counts as one distinct repository or owner. Duplicate rows get identical results and do not inflate the
    counts. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    ownership_cols = [
        F.xxhash64(repo_col).alias("repository"),
        F.xxhash64(owner_col).alias("owner"),
    ]
    schema = f"{DOC_KEY}, repository bigint, owner bigint, {_CANDIDATES_SCHEMA}"
    scanned = map_slices(
        docs.select(doc_key(), *ownership_cols, sanitize_text()), _scan_batch, schema
    )
    scanned = materialize(scanned.withColumn("row_nb", F.monotonically_increasing_id()))
    candidates = scanned.select("row_nb", "repository", "owner", F.inline("candidates"))

    ownership_counts = candidates.groupBy("secret_hash").agg(
        F.count_distinct("repository").alias("repositories"),
        F.count_distinct("owner").alias("owners"),
    )
    with_counts = LookupTable(ownership_counts, ["secret_hash"]).join(candidates)
    is_live = (F.col("repositories") < min_repositories) | (
        F.col("owners") < min_owners
    )
    kind = F.lit(list(KINDS))[F.col("detector")]
    span_struct = F.struct(
        "start",
        "detector",
        "end",
        kind.alias("kind"),
        "repositories",
        "owners",
        is_live.alias("live"),
        "match_start",
    )
    sorted_spans = F.transform(
        F.sort_array(F.collect_list(span_struct)),
        lambda span: span.dropFields("detector"),
    )
    spans = (
        with_counts.filter(is_live | kind.isin(*HIGH_CONFIDENCE_KINDS))
        .groupBy("row_nb")
        .agg(sorted_spans.alias("spans"))
    )
    return (
        scanned.select("row_nb", "doc_key")
        .join(spans, "row_nb", "left")
        .select(
            "doc_key.doc_id", "doc_key", F.coalesce("spans", F.array()).alias("spans")
        )
    )


def redact_secrets(
    docs: DataFrame,
    findings: DataFrame,
    marker: str = "[REDACTED]",
    length: str | None = None,
) -> DataFrame:
    """Replace the live spans found by ``scan_secrets`` with ``marker``, preserving all rows and columns of ``docs``.

    Overlapping spans share one marker. Copied examples, text without secrets and null text are unchanged. ``length``
    optionally names a character-count column, which is recomputed for redacted rows.
    """
    live_spans = findings.select(
        "doc_key", F.filter("spans", lambda span: span.live).alias("spans")
    )
    with_spans = LookupTable(
        live_spans.filter(F.size("spans") > 0).distinct(), ["doc_key"]
    ).join(nest_rows_with_key(docs), "left")

    @F.arrow_udf("string")
    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                text and marker.join(_iter_text_outside_spans(text, spans))
                for text, spans in pairs
            ],
            pa.string(),
        )

    redacted = redact(
        F.when(F.col("spans").isNotNull(), sanitize_text("row.text")), "spans"
    )
    row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    if length:
        row = row.withField(
            length, F.coalesce(F.length("redacted"), F.col("row")[length])
        )
    return (
        with_spans.withColumn("redacted", redacted)
        .select(row.alias("row"))
        .select("row.*")
    )


def expand_to_full_matches(spans: Column) -> Column:
    """Expand each span to its full regex match, then sort by the new start and by detector."""

    def add_sort_key(span: Column) -> Column:
        detector_position = F.array_position(F.lit(list(KINDS)), span.kind)
        return F.struct(
            span.match_start,
            detector_position,
            span.withField("start", span.match_start).alias("span"),
        )

    return F.sort_array(F.transform(spans, add_sort_key))["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _scan_batch(batch: pa.RecordBatch) -> list:
    """Find candidate secrets, prefiltering with Arrow's linear-time regex so Python searches few texts for offsets."""
    texts = batch["text"]
    candidates = [[] for _ in range(len(texts))]
    has_digit = pc.match_substring_regex(texts, "[0-9]")
    for detector_idx, detector in enumerate(DETECTORS):
        may_match = pc.match_substring_regex(texts, detector.pattern)
        for row in np.flatnonzero(
            pc.and_(may_match, has_digit) if detector.guess else may_match
        ):
            seen_ends = {end for _, _, end, *_ in candidates[row]}
            for match in re.finditer(detector.pattern, texts[row].as_py(), re.ASCII):
                value, (start, end) = match[1], match.span(1)
                is_plausible = not detector.guess or (
                    end not in seen_ends and _looks_random(value)
                )
                if is_plausible and len(value) >= detector.min_chars:
                    secret_hash = hashlib.sha256(value.encode()).digest()[:16]
                    candidates[row].append(
                        (start, detector_idx, end, match.start(), secret_hash)
                    )
    return [batch["doc_key"], batch["repository"], batch["owner"], candidates]


def _looks_random(value: str) -> bool:
    """Check for high Shannon entropy and frequent switches among digits, lowercase and uppercase, unlike identifiers."""
    run_counts = [
        len(re.findall(pattern, value)) for pattern in ("[0-9]+", "[a-z]+", "[A-Z]+")
    ]
    probabilities = (count / len(value) for count in Counter(value).values())
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return (
        all(run_counts)
        and len(value) <= _MAX_CHARS_PER_RUN * sum(run_counts)
        and entropy >= _MIN_BITS_PER_CHAR
    )


def _iter_text_outside_spans(text: str, spans: list[dict]) -> Iterator[str]:
    """Yield the segments of ``text`` outside ``spans``. Spans must be sorted by start and may overlap."""
    position = 0
    for span in spans:
        if span["start"] >= position:
            yield text[position : span["start"]]
        position = max(position, span["end"])
    yield text[position:]
