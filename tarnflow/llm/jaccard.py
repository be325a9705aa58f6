"""Self-join of a corpus on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

1. Identical texts are deduplicated into one node with one MinHash signature.
2. Nodes whose signatures match in a band share an LSH bucket and become candidates.
3. Neighbouring candidates are grouped into blocks of bounded size. Two blocks that share a bucket form
   a tile, so each candidate pair belongs to exactly one tile and a skewed bucket is spread over many tasks.
4. In each tile, signatures are compared incrementally, and a pair is pruned once the posterior
   probability that it reaches the threshold falls below the tolerance.
5. Text is fetched only for nodes that still have a candidate pair, and those pairs are verified exactly.

Each tile returns its link counts and a spanning forest, so pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.batches import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    repartition_if_small,
    iter_sorted_groups,
    split_text_batches,
)
from tarnflow.llm.lookups import Workspace, join_lookup, anti_join
from tarnflow.llm.minhash import (
    SIGNATURE_TYPE,
    CandidateFilter,
    binary_rows,
    exact_similarities,
    compute_signatures,
)
from tarnflow.llm.words import Alphabet, Words
from tarnflow.operators.graphs import connected_components
from tarnflow.storage import Snapshot, materialize

_NOT_SPACE = Alphabet([r"\S"])
_TILE_KEYS = ("low_block", "high_block")
_TILES_PER_BATCH = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard self-join.

    Texts are linked if the similarity of their ``shingle_words``-word shingle sets reaches ``threshold``.
    ``tolerance`` is the posterior probability below which a pair is pruned, and the probability that
    a pair exactly at the threshold shares no band. The target block size is ``block_docs`` texts or
    ``block_words`` words; it controls how the work is partitioned and does not affect the results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-5
    block_docs: int = 384
    block_words: int = 250_000

    @property
    def sieve(self) -> CandidateFilter:
        return CandidateFilter.design(self.threshold, self.tolerance)


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``class_id`` and ``n_links`` for each row.

    ``class_id`` is the minimum id in the row's connected component, and ``n_links`` is the number of
    other rows it links to.

    Texts are split on whitespace and lowercased. A text shorter than one shingle counts as a single
    shingle, so null, empty and blank texts all match. Long texts are not truncated, and the threshold
    is inclusive. Duplicate rows link to each other, and rows with the same id get the same
    ``class_id``. Rows with a null id are not compared: they get a null ``class_id`` and no links.
    Other columns are ignored.
    """
    texts = select_id_and_text(repartition_if_small(docs))
    with Workspace() as workspace:
        signatures = workspace.save(_with_signatures(texts, config)).rows
        nodes = workspace.save(_deduplicate_texts(signatures)).rows
        tile_members = _assign_tiles(nodes, config, workspace)
        candidates = workspace.save(_prune_candidates(tile_members, config.sieve))
        verified = workspace.save(
            _verify_candidates(_with_text(candidates, texts, workspace), config)
        ).rows
        edges = (
            verified.select("node", "root")
            .union(_find_conflicting_ids(signatures, nodes))
            .toDF("a", "b")
        )
        components = workspace.save(
            connected_components(edges).toDF("node", "class_id")
        )
        link_counts = verified.groupBy("digest").agg(F.sum("links").alias("links"))
        labelled_nodes = join_lookup(
            nodes.select("digest", "node", "copies"), components, "node", "left"
        )
        node_results = labelled_nodes.join(link_counts, "digest", "left").selectExpr(
            "digest",
            "coalesce(class_id, node) AS class_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "node",
        )
        matched_nodes = workspace.save(
            node_results.filter("n_links > 0 OR class_id != node").drop("node")
        )
        doc_results = join_lookup(
            signatures.select("doc_id", "digest"), matched_nodes, "digest", "left"
        )
        return materialize(
            doc_results.selectExpr(
                "doc_id",
                "coalesce(class_id, doc_id) AS class_id",
                "coalesce(n_links, 0) AS n_links",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows of ``docs`` whose id is null or the minimum in their cluster, preserving all columns."""
    duplicate_ids = (
        jaccard_join(docs, config)
        .filter("doc_id != class_id")
        .select("doc_id")
        .distinct()
    )
    return anti_join(docs, F.col("doc_id").cast("long"), duplicate_ids)


def _words(texts: pa.Array) -> Words:
    return _NOT_SPACE.split(texts).folded()


def _text_digest() -> Column:
    return F.when(F.isnotnull("doc_id"), F.unhex(F.sha2("text", 256)))


def _with_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    shingle_size = config.shingle_words
    num_hashes = config.sieve.size

    def compute_batch_signatures(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            words = _words(batch["text"])
            signature = binary_rows(compute_signatures(words, shingle_size, num_hashes))
            yield {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "words": words.counts,
                "signature": signature,
            }

    schema = "doc_id long, digest binary, words long, signature binary"
    return map_batches(
        texts.withColumn("digest", _text_digest()), compute_batch_signatures, schema
    )


def _deduplicate_texts(signatures: DataFrame) -> DataFrame:
    first_values = (F.first(name).alias(name) for name in ("words", "signature"))
    by_digest = signatures.filter("digest IS NOT NULL").groupBy("digest")
    return by_digest.agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), *first_values
    )


def _find_conflicting_ids(signatures: DataFrame, nodes: DataFrame) -> DataFrame:
    """Find ids that have more than one distinct text, and pair each id with the nodes of those texts."""
    text_hash = F.xxhash64("digest")
    conflicts = (
        signatures.groupBy("doc_id")
        .agg((F.min(text_hash) != F.max(text_hash)).alias("differs"))
        .filter("differs")
    )
    return (
        signatures.join(conflicts, "doc_id", "left_semi")
        .join(nodes, "digest")
        .select("doc_id", "node")
    )


def _assign_tiles(
    nodes: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return one row per candidate for each tile in which it shares a bucket with the tile's other block."""
    members = _bucket_members(nodes, config.sieve, workspace)
    blocks = _assign_blocks(nodes, members, config, workspace)
    assignments = join_lookup(members.select("bucket", "node"), blocks, "node")
    bucket_blocks = workspace.save(
        assignments.groupBy("bucket").agg(F.collect_set("block").alias("others")),
        F.size("others"),
    )
    by_node = join_lookup(assignments, bucket_blocks, "bucket").groupBy("node", "block")
    paired_blocks = by_node.agg(
        F.array_distinct(F.flatten(F.collect_set("others"))).alias("others")
    )
    tile_members = join_lookup(
        nodes, workspace.save(paired_blocks, F.size("others")), "node"
    ).withColumn("other", F.explode("others"))
    tile_columns = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    return tile_members.withColumns(tile_columns).select(
        *_TILE_KEYS, "block", "node", "digest", "copies", "signature"
    )


def _bucket_members(
    nodes: DataFrame, candidate_filter: CandidateFilter, workspace: Workspace
) -> DataFrame:
    """Return ``bucket``, ``node`` and ``label`` (the bucket's minimum node) for LSH buckets with multiple texts."""
    width = candidate_filter.band_values * SIGNATURE_TYPE.itemsize
    bands = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(candidate_filter.bands - 1)))
    )
    entries = bands.selectExpr(
        "node",
        f"xxhash64(band, substring(signature, band * {width} + 1, {width})) AS bucket",
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("node").alias("label"), F.count("*").alias("size")
    )
    return workspace.save(
        join_lookup(
            entries,
            workspace.save(bucket_stats.filter("size > 1").drop("size")),
            "bucket",
        )
    ).rows


def _assign_blocks(
    nodes: DataFrame, members: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> Snapshot:
    """Assign a ``block`` to each candidate ``node``.

    Nodes are grouped by the minimum node within two bucket hops, and oversized groups are split by hash.
    """

    def save_min_labels(df: DataFrame, key: str) -> Snapshot:
        return workspace.save(df.groupBy(key).agg(F.min("label").alias("label")))

    unlabelled = members.drop("label")
    bucket_labels = save_min_labels(
        join_lookup(unlabelled, save_min_labels(members, "node"), "node"), "bucket"
    )
    node_labels = save_min_labels(
        join_lookup(unlabelled, bucket_labels, "bucket"), "node"
    )
    labelled = join_lookup(nodes.select("node", "words"), node_labels, "node")
    load_factor = F.greatest(
        F.count("*") / config.block_docs, F.sum("words") / config.block_words
    )
    oversized = workspace.save(
        labelled.groupBy("label")
        .agg(F.ceil(load_factor).alias("slices"))
        .filter("slices > 1")
    )
    block = F.xxhash64("label", F.pmod(F.xxhash64("node"), F.col("slices")))
    return workspace.save(
        join_lookup(labelled, oversized, "label", "left").select(
            "node", block.alias("block")
        )
    )


def _map_tiles(
    tile_members: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        results = map(func, iter_sorted_groups(batches, _TILE_KEYS))
        while chunk := list(islice(results, _TILES_PER_BATCH)):
            yield pa.concat_batches(chunk)

    return map_batches(
        tile_members.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS),
        process_partition,
        schema,
    )


def _find_candidate_pairs(
    tile: pa.RecordBatch, candidate_filter: CandidateFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that pass the filter, across the tile's two blocks or within one if they are the same."""
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), SIGNATURE_TYPE
    ).reshape(len(tile), -1)
    order_keys = (
        np.arange(len(tile))
        if tile["low_block"][0] == tile["high_block"][0]
        else tile["block"].to_numpy()
    )
    return candidate_filter.pairs(signatures, order_keys[:, None] < order_keys)


def _prune_candidates(
    tile_members: DataFrame, candidate_filter: CandidateFilter
) -> DataFrame:
    return _map_tiles(
        tile_members,
        lambda tile: tile.take(
            np.union1d(*_find_candidate_pairs(tile, candidate_filter))
        ),
        tile_members.schema.toDDL(),
    )


def _with_text(
    candidates: Snapshot, texts: DataFrame, workspace: Workspace
) -> DataFrame:
    candidate_ids = workspace.save(
        candidates.rows.selectExpr("node AS doc_id").distinct()
    )
    candidate_texts = join_lookup(texts, candidate_ids, "doc_id", "left_semi").select(
        _text_digest().alias("digest"), "text"
    )
    return candidates.rows.join(candidate_texts.dropDuplicates(["digest"]), "digest")


def _verify_candidates(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity, returning one row per tile and linked text.

    ``links`` counts the rows the text links to in that tile, and ``root`` is a node in the same component.
    """
    candidate_filter = config.sieve
    shingle_size = config.shingle_words
    threshold = config.threshold

    def verify_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        tile = tile.sort_by("node")
        left, right = _find_candidate_pairs(tile, candidate_filter)
        is_link = (
            exact_similarities(_words(tile["text"]), shingle_size, left, right)
            >= threshold
        )
        src = np.concatenate([left[is_link], right[is_link]])
        dst = np.concatenate([right[is_link], left[is_link]])
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, src, tile["copies"].to_numpy()[dst])
        roots = tile["node"].take(_label_components(len(tile), src, dst))
        result = pa.record_batch(
            {
                "digest": tile["digest"],
                "node": tile["node"],
                "root": roots,
                "links": link_counts,
            }
        )
        return result.take(np.flatnonzero(link_counts))

    return _map_tiles(
        candidates, verify_tile, "digest binary, node long, root long, links long"
    )


def _label_components(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex with the minimum vertex in its connected component. Edges must be given in both directions."""
    roots = np.arange(num_vertices)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
