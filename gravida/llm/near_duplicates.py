"""Near-duplicate detection by a self-join of documents on the Jaccard similarity of word shingles.

Exact duplicates are collapsed into one text. An LSH forest generates candidate pairs, and each
candidate is verified against its actual shingles.

Pairs are never materialized as rows. Texts that share a forest node with the same leader form a
*bucket*. Large buckets are split into blocks of bounded size, and each pair of blocks is a *tile*
processed by one task. A tile returns a link count and one edge per text. A pair that appears in
several buckets is counted only in the bucket where it first collided.

The number of tiles is quadratic in bucket size, so most tiles of a *hot* bucket (one with many
blocks) are pruned up front. Texts that provably have no links are dropped from it, and texts known
to be connected share a *root* and are not compared with each other. When counting links, these
groups are the cliques from ``gravida.llm.crowds``. When only classes are needed, they are the
connected components found by comparing adjacent blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravida.llm.arrays import iter_chunks, sizes_to_offsets
from gravida.llm.components import find_connected_components
from gravida.llm.crowds import find_clique_links, find_isolated_nodes
from gravida.llm.documents import (
    KEY_TYPE,
    join_document_results,
    document_key,
    doc_id_from_key,
    make_unique_column_name,
    valid_utf8_text,
)
from gravida.llm.execution import salted_join, map_batches, map_groups
from gravida.llm.lsh_forest import Forest, find_first_collision_tree
from gravida.llm.shingles import shingle_hashes, match_by_jaccard
from gravida.operators.stacking import union_by_name
from gravida.sources.scratch import stored

MAX_BLOCK_TEXTS = 1024
MAX_BLOCK_SHINGLES = 2**19

# Pruning tiles takes several passes over a bucket's texts, so it only pays off above this size.
HOT_BUCKET_BLOCK_THRESHOLD = 8

CHUNK_BYTES = 2**20
PAIR_BATCH_SIZE = 2**15


def with_similarity_class(docs: DataFrame, **options) -> DataFrame:
    """Add ``class_id``, the minimum id in the document's connected component, and ``n_links``.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact
    copies and duplicate rows. ``options`` are passed to ``compute_similarity_classes``.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        class_id = F.when(result.isNull(), F.col("doc_id")).otherwise(
            doc_id_from_key(result["root"])
        )
        return {"class_id": class_id, "n_links": F.zeroifnull(result["links"])}

    return join_document_results(
        docs, compute_similarity_classes(docs, **options), build_columns
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the minimum id in each class, and drop its duplicate rows."""
    key_col = make_unique_column_name(docs, "_key")
    classes = compute_similarity_classes(docs, count_links=False, **options)
    duplicates = classes.filter(F.col("key") != F.col("root"))
    keyed_docs = docs.withColumn(key_col, document_key())
    retained_docs = keyed_docs.join(
        duplicates.select(F.col("key").alias(key_col)), key_col, "left_anti"
    )
    return retained_docs.dropDuplicates([key_col]).drop(key_col)


def find_duplicates_before_cleaning(
    cleaned: DataFrame, originals: DataFrame, **options
) -> DataFrame:
    """Return the ``doc_id`` of each cleaned document that was a near duplicate of an earlier one.

    Cleaning removes lines, so each document is matched to the row of ``originals`` that has the
    same id and contains its first non-blank line. Documents without an original are not compared.
    """
    lines = F.split(valid_utf8_text(), "\n")
    first_line = F.get(F.filter(lines, lambda line: line.rlike(r"\S")), 0)
    first_line_hashes = cleaned.select(
        F.col("doc_id").alias("id"), F.xxhash64(first_line).alias("mark")
    )
    line_hashes = F.transform(lines, lambda line: F.xxhash64(line))
    hashed_originals = originals.select("doc_id", "text", line_hashes.alias("marks"))
    is_original = (F.col("doc_id") == F.col("id")) & F.array_contains(
        "marks", F.col("mark")
    )
    matched_originals = hashed_originals.join(
        stored(first_line_hashes.distinct()), is_original, "left_semi"
    )
    classes = compute_similarity_classes(
        matched_originals, count_links=False, **options
    )
    return (
        classes.filter("key.id != root.id")
        .select(F.col("key.id").alias("doc_id"))
        .distinct()
    )


def compute_similarity_classes(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    target_recall: float = 0.999999,
    forest: Forest = Forest(),
    count_links: bool = True,
    block_texts: int = MAX_BLOCK_TEXTS,
) -> DataFrame:
    """Return the ``key``, class ``root`` and number of ``links`` of each document with words.

    Words are split on whitespace and compared in lowercase. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words matches nothing.
    ``threshold`` is inclusive. There are no false positives, and ``target_recall`` is the expected
    fraction of true links found. With ``count_links=False`` the classes are the same, but
    ``links`` is omitted.
    """
    if not (0 < threshold <= 1 and 0 < target_recall < 1 and shingle_words > 0):
        raise ValueError(
            "threshold and target_recall are shares, and shingle_words is positive"
        )
    texts = docs.select(document_key(), valid_utf8_text().alias("text"))
    signatures = map_batches(
        texts.withColumn("digest", F.unhex(F.sha2("text", 256))),
        partial(_compute_signatures, forest=forest, width=shingle_words),
        f"key {KEY_TYPE}, digest binary, shingles long, signature binary",
    )
    signatures = stored(signatures)
    distinct = signatures.groupBy("digest", "shingles", "signature").agg(
        F.min("key").alias("node"), F.count("*").alias("size")
    )
    distinct = stored(distinct)

    members, lengths = forest.shared_nodes(distinct, threshold, target_recall)
    match_options = {
        "threshold": Fraction(threshold).limit_denominator(),
        "width": shingle_words,
    }
    verify = partial(
        _verify_candidate_pairs, forest=forest, lengths=lengths, **match_options
    )

    def find_links(seats: DataFrame) -> DataFrame:
        tiles = _tiles(seats, distinct, texts)
        schema = f"node {KEY_TYPE}, parent {KEY_TYPE}, links long"
        return stored(map_groups(tiles, ["leader", "low", "high"], verify, schema))

    memberships = _assign_blocks(
        _build_bucket_memberships(members, distinct, block_texts)
    )
    if (hot_memberships := memberships.filter(_is_hot_bucket())).isEmpty():
        edges = find_links(memberships)
    else:
        hot_texts = _get_hot_bucket_texts(hot_memberships, distinct, texts)
        candidates = hot_memberships.join(
            find_isolated_nodes(hot_texts, **match_options), "node", "left_anti"
        )
        memberships = memberships.filter(~_is_hot_bucket()).unionByName(candidates)
        if count_links:
            known_edges = find_clique_links(hot_texts, **match_options)
        else:
            memberships = _assign_blocks(memberships)
            known_edges = find_connected_components(
                find_links(_limit_to_adjacent_blocks(memberships))
            )
            memberships = memberships.filter(_is_hot_bucket())
        memberships = _assign_blocks(memberships, known_edges)
        edges = union_by_name([known_edges, find_links(memberships)])
    roots = find_connected_components(edges)

    per_text = (
        distinct.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(roots, "node", "left")
        .select(
            "digest",
            "size",
            F.coalesce("parent", "node").alias("root"),
            (F.zeroifnull("links") + F.col("size") - 1).alias("links"),
        )
    )
    per_row = salted_join(
        signatures.select("key", "digest"), stored(per_text), "digest"
    )
    classes = per_row.select("key", "root", "links").distinct()
    return classes if count_links else classes.drop("links")


def _build_bucket_memberships(
    members: DataFrame, distinct: DataFrame, block_texts: int
) -> DataFrame:
    """Return a row per bucket and text, with its matching ``trees`` and its ``load`` on a block."""
    load = F.greatest("shingles", F.lit(MAX_BLOCK_SHINGLES // block_texts)).alias(
        "load"
    )
    memberships = members.groupBy("leader", "node").agg(
        F.collect_set("tree").alias("trees")
    )
    return stored(memberships.join(distinct.select("node", load), "node"))


def _assign_blocks(seats: DataFrame, known_edges: DataFrame | None = None) -> DataFrame:
    """Assign each bucket member a ``block``, and the ``first`` and ``last`` block to compare with.

    Texts with the same ``parent`` in ``known_edges`` need no comparison, so a bucket with only one
    such group is dropped. In a large bucket, the largest group gets dedicated blocks, numbered
    from -1 downward.
    """
    seats = seats.select("leader", "node", "trees", "load", F.col("node").alias("root"))
    groups = seats.withColumn("texts", F.lit(1))
    if known_edges is not None:
        with_parent = seats.join(known_edges.select("node", "parent"), "node", "left")
        seats = stored(
            with_parent.withColumn("root", F.coalesce("parent", "node")).drop("parent")
        )
        groups = seats.groupBy("leader", "root").agg(
            F.count("*").alias("texts"), F.sum("load").alias("load")
        )
    total_load = F.sum("load")
    largest_group = F.max(F.struct("texts", "load", "root"))
    main_group = F.when(
        (total_load > MAX_BLOCK_SHINGLES) & (largest_group["texts"] > 1), largest_group
    )
    main_load = F.zeroifnull(main_group["load"])
    buckets = groups.groupBy("leader").agg(
        F.count("*").alias("groups"),
        F.sum("texts").alias("size"),
        main_group["root"].alias("main"),
        F.ceil(main_load / MAX_BLOCK_SHINGLES).alias("main_blocks"),
        F.ceil((total_load - main_load) / MAX_BLOCK_SHINGLES).alias("blocks"),
    )
    node_hash = F.xxhash64("node")
    in_main = F.col("root") == F.col("main")
    block_columns = {
        "block": F.when(in_main, -1 - F.pmod(node_hash, "main_blocks")).otherwise(
            F.pmod(node_hash, "blocks")
        ),
        "first": F.when(in_main, 0).otherwise(-F.col("main_blocks")),
        "last": F.col("blocks") - 1,
    }
    unresolved_buckets = stored(buckets.filter(F.col("groups") > 1))
    return stored(
        salted_join(seats, unresolved_buckets, "leader").withColumns(block_columns)
    )


def _is_hot_bucket() -> Column:
    return F.col("blocks") > HOT_BUCKET_BLOCK_THRESHOLD


def _limit_to_adjacent_blocks(seats: DataFrame) -> DataFrame:
    """Restrict comparisons in hot buckets to the same or adjacent blocks."""
    radius = F.when(_is_hot_bucket(), 1).otherwise(F.col("blocks"))
    lower = F.col("block") - radius
    upper = F.col("block") + radius
    return seats.withColumns(
        {"first": F.greatest("first", lower), "last": F.least("last", upper)}
    )


def _get_hot_bucket_texts(
    seats: DataFrame, distinct: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return one row per member text, with its block assignment in its largest bucket."""
    largest_bucket = F.max(F.struct("size", "leader", "blocks", "block")).alias("home")
    assignments = seats.groupBy("node").agg(largest_bucket).join(distinct, "node")
    assignments = stored(
        assignments.select("node", "shingles", F.col("size").alias("copies"), "home.*")
    )
    return stored(_with_text(assignments, texts))


def _tiles(seats: DataFrame, distinct: DataFrame, texts: DataFrame) -> DataFrame:
    """Return a row per text and tile, keyed by bucket and ``low`` and ``high`` block."""
    membership = F.struct("leader", "trees", "root", "block", "first", "last")
    memberships_by_node = seats.groupBy("node").agg(
        F.collect_list(membership).alias("seats")
    )
    return (
        _with_text(memberships_by_node.join(distinct, "node"), texts)
        .select("node", "size", "signature", "text", F.inline("seats"))
        .withColumn("other", F.explode(F.sequence("first", "last")))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )


def _with_text(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    return nodes.join(texts.withColumnRenamed("key", "node"), "node").dropDuplicates(
        ["node"]
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], forest: Forest, width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        hashes, rows, shingle_counts = shingle_hashes(chunk["text"], width)
        if len(rows):
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(rows),
                    "digest": chunk["digest"].take(rows),
                    "shingles": shingle_counts,
                    "signature": forest.signatures(
                        hashes, sizes_to_offsets(shingle_counts)[:-1]
                    ),
                }
            )


def _verify_candidate_pairs(
    tile: pa.Table, forest: Forest, lengths: np.ndarray, threshold: Fraction, width: int
) -> pa.Table:
    """Return each linked text's link count and minimum connected node within a tile."""
    (texts,) = tile.sort_by("node").combine_chunks().to_batches()
    block = texts["block"].to_numpy()
    copy_counts = texts["size"].to_numpy()
    low = texts["low"][0].as_py()
    high = texts["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    roots = np.column_stack(texts["root"].flatten())
    roots_differ = (roots[left, None] != roots[right]).any(axis=2)
    is_linked = roots_differ & match_by_jaccard(
        texts["text"], left, right, threshold, width
    )
    left_idx, right_idx = np.nonzero(
        np.triu(is_linked, 1) if low == high else is_linked
    )

    # The extra column is a sentinel for tree -1 (no collision) and is always false.
    in_bucket = np.zeros((len(texts), forest.trees + 1), bool)
    in_bucket[pc.list_parent_indices(texts["trees"]), texts["trees"].flatten()] = True
    prefix_hashes = forest.prefix_hashes(texts["signature"])
    link_counts = np.zeros(len(texts), np.int64)
    parents = np.arange(len(texts))
    for start in range(0, len(left_idx), PAIR_BATCH_SIZE):
        batch = slice(start, start + PAIR_BATCH_SIZE)
        src = left[left_idx[batch]]
        dst = right[right_idx[batch]]
        is_owned = in_bucket[
            src, find_first_collision_tree(prefix_hashes, lengths, src, dst)
        ]
        src, dst = np.append(src[is_owned], dst[is_owned]), np.append(
            dst[is_owned], src[is_owned]
        )
        np.add.at(link_counts, src, copy_counts[dst])
        parents = _union_components(parents, src, dst)
    result = {
        "node": texts["node"],
        "parent": texts["node"].take(parents),
        "links": link_counts,
    }
    return pa.table(result).filter(link_counts > 0)


def _union_components(
    parents: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each node to its component's minimum after adding edges, given in both directions."""
    while (parents[src] != parents[dst]).any():
        np.minimum.at(parents, parents[src], parents[dst])
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return parents
