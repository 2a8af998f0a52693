"""Jaccard similarity self-join on word n-grams, with MinHash LSH candidate generation and exact verification."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import (
    DOC_KEY,
    doc_key,
    nest_rows_with_key,
    map_slices,
    sanitize_text,
    exclude_doc_keys,
)
from tickloom.llm.minhash import Banding, ShingleSets
from tickloom.llm.runs import to_list_array
from tickloom.llm.words import WHITE_SPACE, split_words
from tickloom.operators.components import connected_components, local_components
from tickloom.operators.spreading import LookupTable
from tickloom.session import materialize

# Each LSH bucket is partitioned into blocks of about this size, and a task compares two blocks at a time.
_BLOCK_TEXTS = 256
_BLOCK_WORDS = 2**19


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    max_hashes: int = 192,
) -> DataFrame:
    """Link documents whose sets of ``shingle_words``-grams have a Jaccard similarity of at least ``threshold``.

    Words are whitespace-separated and ASCII-lowercased. LSH bands and rows are chosen so that a pair exactly at the
    threshold is found with probability ``recall``, and more similar pairs with higher probability. Every candidate is
    verified on its full shingle sets, regardless of bucket size. Exact duplicates are compared only once, and pairs are
    never materialized as rows.

    Returns one row per row of ``docs``: ``doc_id``; ``class_id``, the smallest ID in its cluster (connected component);
    ``n_links``, the number of other rows similar to it; and ``n_copies``, how many of those have identical words.

    A text shorter than an n-gram is a single n-gram, so null, empty and blank texts are exact duplicates of each other.
    Long texts are not truncated. Repeated rows count as exact duplicates, and null IDs sort last. Other columns are
    ignored, and empty input produces empty output.
    """
    signatures, texts, blocks = _generate_candidates(
        docs, shingle_words, Banding.for_recall(threshold, recall, max_hashes)
    )
    links = materialize(
        _verify(blocks, _index_sequence(F.col("blocks")), threshold, shingle_words)
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    clusters = _assign_classes(
        signatures, texts.join(link_counts, "node", "left"), connected_components(links)
    )
    n_links = (F.col("n_copies") + F.coalesce("links", F.lit(0))).alias("n_links")
    return clusters.select(
        "doc_key.doc_id", F.col("first.doc_id").alias("class_id"), n_links, "n_copies"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    max_hashes: int = 192,
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one unchanged row, with the smallest ID, per ``jaccard_join`` cluster.

    Clustering does not need link counts, so each block is first compared only with itself, which connects a large
    cluster of near duplicates at linear cost. Two blocks are then compared only if one has texts outside that cluster.
    """
    signatures, texts, blocks = _generate_candidates(
        docs, shingle_words, Banding.for_recall(threshold, recall, max_hashes)
    )
    blocks = materialize(blocks)
    roots = connected_components(
        _verify(blocks, F.array("block"), threshold, shingle_words)
    )
    partners = _index_sequence(
        F.when(F.col("block") < F.col("outside"), F.col("blocks")).otherwise(
            F.col("outside")
        )
    )
    extra_links = _verify(
        _reassign_blocks_by_class(blocks.filter("blocks > 1"), roots),
        partners,
        threshold,
        shingle_words,
    )
    clusters = _assign_classes(
        signatures,
        texts,
        connected_components(roots.unionByName(extra_links.drop("links"))),
    )

    is_canonical = F.col("first") == F.col("doc_key")
    candidates = clusters.filter(~is_canonical | (F.col("n_copies") > 0)).groupBy(
        "doc_key", is_canonical.alias("is_first")
    )
    duplicates = materialize(candidates.count().filter("NOT is_first OR count > 1"))
    unique_docs = exclude_doc_keys(docs, duplicates)
    repeated_keys = LookupTable(
        duplicates.filter("is_first").select("doc_key"), ["doc_key"]
    )
    if repeated_keys.is_empty:
        return unique_docs
    repeated_rows = repeated_keys.join(nest_rows_with_key(docs), "semi").groupBy(
        "doc_key"
    )
    return unique_docs.union(
        repeated_rows.agg(F.min_by("row", F.to_json("row")).alias("row")).select(
            "row.*"
        )
    )


def _generate_candidates(
    docs: DataFrame, shingle_words: int, banding: Banding
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document signatures, distinct texts (``node`` ID, ``rows`` count, ``first`` row) and candidate blocks."""
    signatures = materialize(_compute_signatures(docs, shingle_words, banding))
    sort_key = F.struct(F.col("doc_key.doc_id").isNull().alias("is_unnamed"), "doc_key")
    by_fingerprint = signatures.groupBy("fingerprint", "n_words", "bands")
    texts = by_fingerprint.agg(
        F.min(sort_key).alias("first"), F.count("*").alias("rows")
    )
    texts = materialize(texts.withColumn("node", F.monotonically_increasing_id()))
    return signatures, texts, _blocks(docs, texts)


def _compute_signatures(
    docs: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    """Compute each document's LSH band hashes and a 128-bit ``fingerprint`` of its words."""

    def hash_batch(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"], WHITE_SPACE)
        hashes = words.hashes()
        fingerprints = [
            xxhash.xxh3_128_digest(text_hashes)
            for text_hashes in np.split(hashes, words.text_bounds[1:-1])
        ]
        bands = ShingleSets.of(words, hashes, shingle_words).band_hashes(banding)
        bands = to_list_array(bands.ravel(), banding.bands * np.arange(len(batch) + 1))
        return [batch["doc_key"], fingerprints, words.counts(), bands]

    schema = f"{DOC_KEY}, fingerprint binary, n_words bigint, bands array<bigint>"
    return map_slices(docs.select(doc_key(), sanitize_text()), hash_batch, schema)


def _blocks(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect the ``members`` of each ``block`` in every ``bucket`` with multiple texts. Only these texts are shuffled.

    Near duplicates collide in most bands, so buckets with identical members are deduplicated, keeping the first band's.
    """
    entries = texts.select("*", F.posexplode("bands").alias("band", "bucket"))
    buckets = (
        entries.groupBy("bucket", "band")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("node")).alias("members_hash"),
            _required_block_count(),
        )
        .filter("size > 1")
        .groupBy("members_hash", "size", "blocks")
        .agg(F.min("band").alias("band"), F.min_by("bucket", "band").alias("bucket"))
    )
    assignment = F.struct(
        "bucket",
        "band",
        "blocks",
        F.pmod(F.hash("node", "bucket"), "blocks").alias("block"),
    )
    candidates = LookupTable(buckets, ["bucket", "band"]).join(
        entries.select("node", "bucket", "band")
    )
    candidates = (
        candidates.groupBy("node")
        .agg(F.collect_list(assignment).alias("seats"))
        .join(texts, "node")
    )
    candidates = LookupTable(
        candidates.select("first.doc_key", "node", "rows", "n_words", "bands", "seats"),
        ["doc_key"],
    )

    members = candidates.join(docs.select(doc_key(), sanitize_text())).select(
        "*", F.inline("seats")
    )
    member = F.struct(
        "node",
        "rows",
        "n_words",
        F.slice("bands", 1, F.col("band")).alias("earlier_bands"),
        "text",
    )
    return members.groupBy("bucket", "blocks", "block").agg(
        F.collect_set(member).alias("members")
    )


def _required_block_count() -> Column:
    return (
        F.ceil(F.greatest(F.count("*") / _BLOCK_TEXTS, F.sum("n_words") / _BLOCK_WORDS))
        .cast("int")
        .alias("blocks")
    )


def _reassign_blocks_by_class(blocks: DataFrame, roots: DataFrame) -> DataFrame:
    """Repartition each bucket so that its first ``outside`` blocks hold all texts not in its largest cluster."""
    members = blocks.select("bucket", F.explode("members").alias("member")).select(
        "*", "member.node", "member.n_words"
    )
    members = (
        LookupTable(roots, ["node"])
        .join(members, "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    cluster_sizes = members.groupBy("bucket", "root").count()
    largest_clusters = LookupTable(
        cluster_sizes.groupBy("bucket").agg(F.max_by("root", "count").alias("largest")),
        ["bucket"],
    )
    members = largest_clusters.join(members).withColumn(
        "is_outside", F.col("root") != F.col("largest")
    )

    block_counts = (
        members.groupBy("bucket", "is_outside")
        .agg(_required_block_count())
        .groupBy("bucket")
    )
    n_outside = F.col("outside")
    n_blocks = F.col("blocks")
    layout = block_counts.agg(
        F.sum(F.when(F.col("is_outside"), n_blocks)).alias("outside"),
        F.sum(n_blocks).alias("blocks"),
    )
    members = LookupTable(layout.filter(n_outside > 0), ["bucket"]).join(members)
    node_hash = F.hash("node")
    block = F.when(F.col("is_outside"), F.pmod(node_hash, n_outside)).otherwise(
        n_outside + F.pmod(node_hash, n_blocks - n_outside)
    )
    by_block = members.groupBy("bucket", "blocks", "outside", block.alias("block"))
    return by_block.agg(F.collect_list("member").alias("members"))


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _verify(
    blocks: DataFrame, partners: Column, threshold: float, shingle_words: int
) -> DataFrame:
    """Verify candidates by comparing each block with its ``partners`` in the same bucket. Each block pair is a tile.

    To avoid double counting, a pair of texts counts only in its first shared band. Each tile emits one row per linked
    text, with its number of ``links`` and the ``root`` of its connected component within the tile.
    """

    def compare_blocks(tile: pa.Table) -> pa.Table:
        tile_blocks = tile["members"].combine_chunks()
        members = tile_blocks.flatten()
        left = slice(0, len(tile_blocks[0]))
        right = slice(len(members) - len(tile_blocks[-1]), len(members))
        nodes = members.field("node").to_numpy()
        row_counts = members.field("rows").to_numpy()
        indices = np.arange(len(members))
        has_all_blocks = len(tile_blocks) == len(set(tile["tile"][0].as_py()))
        pair_mask = (indices[left, None] < indices[right]) & has_all_blocks
        for band in (
            pc.list_flatten(members.field("earlier_bands"))
            .to_numpy()
            .reshape(len(members), -1)
            .T
        ):
            pair_mask &= band[left, None] != band[right]
        if pair_mask.any():
            words = split_words(members.field("text"), WHITE_SPACE)
            intersection, union = ShingleSets.of(
                words, words.hashes(), shingle_words
            ).overlaps(left, right)
            pair_mask &= intersection / union >= threshold
        src, dst = np.nonzero(pair_mask)
        dst += right.start
        links = np.bincount(src, row_counts[dst], len(members)) + np.bincount(
            dst, row_counts[src], len(members)
        )
        node_order = np.argsort(nodes)
        ranks = np.argsort(node_order)
        roots = nodes[node_order][
            local_components(len(members), ranks[src], ranks[dst])
        ][ranks]
        return pa.table(
            {"node": nodes, "root": roots, "links": links.astype(np.int64)}
        ).filter(links > 0)

    tiles = blocks.withColumn("partner", F.explode(partners))
    tiles = tiles.select(
        "bucket", F.sort_array(F.array("block", "partner")).alias("tile"), "members"
    )
    return tiles.groupBy("bucket", "tile").applyInArrow(
        compare_blocks, "node bigint, root bigint, links bigint"
    )


def _assign_classes(
    signatures: DataFrame, texts: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return each document with ``n_copies``, its cluster's canonical key as ``first``, and its text's columns."""
    node_roots = roots.select(
        F.explode(F.array("node", "root")).alias("node"), "root"
    ).distinct()
    clustered = (
        texts.drop("bands", "n_words")
        .join(node_roots, "node", "left")
        .filter("rows > 1 OR root IS NOT NULL")
    )
    clustered = materialize(clustered.withColumn("root", F.coalesce("root", "node")))
    canonical_keys = LookupTable(
        clustered.groupBy("root").agg(F.min("first").alias("first")), ["root"]
    )
    clustered = LookupTable(
        canonical_keys.join(clustered.drop("first")).drop("node", "root"),
        ["fingerprint"],
    )
    return clustered.join(
        signatures.select("doc_key", "fingerprint"), "left"
    ).withColumns(
        {
            "first": F.coalesce("first.doc_key", "doc_key"),
            "n_copies": F.coalesce(F.col("rows") - 1, F.lit(0)),
        }
    )
