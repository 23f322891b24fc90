"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Exact duplicates are removed by text digest.
2. Sketch blocks are counted per size band. A text with more unique blocks than it may differ by from a match cannot
   have one. This prunes most of a corpus without shuffling any text or shingle set.
3. The remaining candidates get finer sketches. Prefix filtering indexes each under just enough of its rarest blocks
   that every match shares one (see ``parity``), so common lines and passages produce few candidate pairs.
4. Candidate pairs are compared in tiles of bounded size, first by Hamming distance and then exactly. A linear-cost
   first pass connects each cluster of near-duplicates. A second pass covers every pair that shares a block and is not
   yet connected, so no edge between components is missed and the pairs within a cluster are never enumerated.

Joins on potentially skewed keys have a materialized table on the other side, so that adaptive query execution (AQE)
can split the skewed partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillwise.llm import tiles
from tillwise.llm.chunks import iter_chunks
from tillwise.llm.components import connected_components, compose_labels, relabel_nodes
from tillwise.llm.frames import (
    broadcast_if_small,
    select_keyed_texts,
    stored,
    text_digest,
    unique_column_name,
)
from tillwise.llm.parity import JaccardThreshold, shingle_sets
from tillwise.llm.shipping import ship_library

_SCREEN_SPREAD = 1.15
_JOIN_SPREAD = 2.5
_SKETCH_ARROW_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "size": pa.int64(),
        "band": pa.int32(),
        "keys": pa.list_(pa.int64()),
    }
)
_SKETCH_SCHEMA = "node long, size long, band int, keys array<long>"
_EDGE_ARROW_SCHEMA = pa.schema(
    {"one": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
)
_EDGE_SCHEMA = "one long, other long, similarity double"


@dataclass(frozen=True)
class JaccardJoin:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent / 100``.

    Texts are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than ``shingle_words`` words is a
    single shingle. Null, empty and blank texts have no shingles and never match. Texts are not truncated, and shingles
    are compared by their 64-bit hashes. A task holds about ``2 * tile_load`` shingles at a time, or a few longer texts.
    """

    percent: int = 75
    shingle_words: int = 5
    tile_load: int = 250_000

    def __post_init__(self) -> None:
        if self.percent not in range(1, 101) or self.shingle_words < 1:
            raise ValueError(
                "percent must be a whole number from 1 to 100, and shingle_words at least 1"
            )

    def components(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

        Each row is matched on its own text, even when ids or entire rows are duplicated. A null id is used as the
        minimum only if the component has no other id. Empty input gives empty output, and other columns are not read.
        """
        keyed_df = select_keyed_texts(docs, id_col, text_col)
        component_id = when(col("size") == 0, col("id")).otherwise(col("first_id"))
        joined = keyed_df.drop("text").join(self._grouped_texts(keyed_df), "digest")
        return joined.select("id", "size", component_id).toDF(
            id_col, "n_shingles", "component_id"
        )

    def keep_one(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Deduplicate to exactly one row per component, preserving all input columns regardless of their names.

        Keeps the row with the minimum id, breaking ties by minimum digest. Rows with no words are always kept.
        """
        duplicates = self._grouped_texts(
            select_keyed_texts(docs, id_col, text_col)
        ).filter("size > 0 AND members > 1")
        digest_col = unique_column_name(docs, "digest")
        first_id_col = unique_column_name(docs, "first_id")
        duplicate_count = duplicates.count()
        duplicate_digests = broadcast_if_small(
            duplicates.select(col("digest").alias(digest_col)), duplicate_count
        )
        canonical_keys = duplicates.filter("is_first").select(
            col("digest").alias(digest_col), col("first_id").alias(first_id_col)
        )
        same_text = text_digest(text_col) == col(digest_col)
        canonical_docs = docs.join(
            broadcast_if_small(canonical_keys, duplicate_count),
            same_text & col(id_col).eqNullSafe(col(first_id_col)),
        )
        return docs.join(duplicate_digests, same_text, "left_anti").union(
            canonical_docs.dropDuplicates([digest_col]).drop(digest_col, first_id_col)
        )

    def pairs(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each matching pair of distinct texts once, as ``left_id``, ``right_id`` and ``similarity``.

        Texts are identified by their id from ``representatives``. The output is quadratic in the size of a
        near-duplicate cluster, which ``components`` avoids.
        """
        candidates, _, sets_df = self._screened(
            select_keyed_texts(docs, id_col, text_col)
        )
        prefix_index = self._rarest_blocks(sets_df).withColumn("label", col("node"))
        edges = self._compared(
            self._open_tiles(prefix_index, sets_df), sets_df, spanning=False
        ).distinct()
        id_lookup = sets_df.join(candidates, "digest").select("node", "first_id")
        id_pairs = edges.join(id_lookup.toDF("one", "a"), "one").join(
            id_lookup.toDF("other", "b"), "other"
        )
        return id_pairs.select(
            least("a", "b").alias("left_id"),
            greatest("a", "b").alias("right_id"),
            "similarity",
        )

    @staticmethod
    def representatives(
        docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id and ``representative_id``, the minimum id among rows with identical text."""
        keyed_df = select_keyed_texts(docs, id_col, text_col).drop("text")
        min_ids = stored(
            keyed_df.groupBy("digest").agg(F.min("id").alias("representative_id"))
        )
        return keyed_df.join(min_ids, "digest").select(
            col("id").alias(id_col), "representative_id"
        )

    @property
    def _threshold(self) -> JaccardThreshold:
        return JaccardThreshold(self.percent)

    def _grouped_texts(self, keyed_df: DataFrame) -> DataFrame:
        """Return each digest's ``size``, its component's ``first_id`` and row count, and whether it is the canonical text."""
        candidates, pruned, sets_df = self._screened(keyed_df)
        labelled = candidates.join(
            sets_df.select("digest", "size", col("node").alias("label")), "digest"
        )
        labelled = stored(relabel_nodes(labelled, "label", self._labels(sets_df)))
        canonical = F.min(struct(col("first_id").isNull(), "first_id", "digest")).alias(
            "first"
        )
        component_stats = stored(
            labelled.groupBy("label").agg(canonical, F.sum("copies").alias("members"))
        )
        is_first = (col("digest") == col("first.digest")).alias("is_first")
        clustered = labelled.join(component_stats, "label").select(
            "digest", "size", "first.first_id", "members", is_first
        )
        return stored(
            clustered.union(
                pruned.select("digest", "size", "first_id", "copies", lit(True))
            )
        )

    def _screened(self, keyed_df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the candidate texts, the pruned texts that cannot match, and the candidates' shingle sets with node ids."""
        ship_library(keyed_df.sparkSession)
        digest_stats = stored(
            keyed_df.groupBy("digest").agg(
                F.min("id").alias("first_id"), count("*").alias("copies")
            )
        )
        texts = keyed_df.select("digest", "text")
        duplicate_digests = broadcast_if_small(
            digest_stats.filter(col("copies") > 1).select("digest")
        )
        distinct_texts = texts.join(duplicate_digests, "digest", "left_anti").union(
            _select_distinct_by_digest(texts, duplicate_digests)
        )
        node_id = xxhash64("digest").alias("node")
        sketches = distinct_texts.select(node_id, "text").mapInArrow(
            self._text_sketches, _SKETCH_SCHEMA
        )
        sketch_aggs = [F.min(name).alias(name) for name in ("node", "size", "band")]
        unique_blocks = (
            _explode_block_keys(sketches)
            .groupBy("key")
            .agg(count("*").alias("holders"), *sketch_aggs)
            .filter("holders = 1")
        )
        pruned_bands = unique_blocks.groupBy("node", "size", "band").count()
        pruned_bands = pruned_bands.filter(
            col("count") > self._threshold.allowance_column()
        )
        pruned_nodes = pruned_bands.groupBy("node", "size").count()
        pruned_nodes = pruned_nodes.filter(
            col("count") == self._threshold.band_count_column()
        )
        digest_stats = stored(
            digest_stats.select("*", node_id)
            .join(pruned_nodes, "node", "left")
            .drop("node", "count")
        )
        candidates = digest_stats.filter(col("size").isNull()).drop("size")
        sets_df = _select_distinct_by_digest(
            texts, broadcast_if_small(candidates.select("digest"))
        )
        sets_df = sets_df.mapInArrow(
            self._sets, "digest binary, size long, shingles binary"
        )
        sets_df = stored(sets_df.withColumn("node", monotonically_increasing_id()))
        return candidates, digest_stats.filter(col("size").isNotNull()), sets_df

    def _rarest_blocks(self, sets_df: DataFrame) -> DataFrame:
        """Build the prefix index: each sketch's ``allowance + 1`` rarest blocks, excluding those no other sketch has.

        A block's ``holders`` is its frequency, and its ``leader`` is the minimum node id that contains it. Blocks with
        the same leader and frequency usually occur in exactly the same sets, so they share one join key, which can
        only add candidate pairs. A sketch's ``kin`` is the leader of its median block, and is the same for most
        members of a near-duplicate cluster.
        """
        sketches = sets_df.select("node", "shingles").mapInArrow(
            self._set_sketches, _SKETCH_SCHEMA
        )
        blocks = _explode_block_keys(
            sketches.withColumn(
                "spare", size("keys") - self._threshold.allowance_column() - 1
            )
        )
        block_stats = blocks.groupBy("key").agg(
            count("*").alias("holders"), F.min("node").alias("leader")
        )
        block_groups = blocks.join(stored(block_stats.filter("holders > 1")), "key")
        block_groups = block_groups.groupBy(
            "node", "size", "band", "spare", "holders", "leader"
        ).count()
        frequency_window = Window.partitionBy("node", "band").orderBy(
            desc("holders"), desc("leader")
        )
        sketch_window = frequency_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_count = F.sum("count").over(frequency_window)
        total_count = F.sum("count").over(sketch_window)
        ranked = block_groups.withColumns(
            {"so_far": running_count, "total": total_count}
        )
        median_leader = first(
            when(expr("2 * so_far >= total"), col("leader")), True
        ).over(sketch_window)
        prefix_blocks = ranked.withColumn("kin", median_leader).filter("so_far > spare")
        return stored(
            prefix_blocks.select(
                "node",
                "size",
                "kin",
                xxhash64("holders", "leader").alias("key"),
                "leader",
            )
        )

    def _labels(self, sets_df: DataFrame) -> DataFrame:
        prefix_index = self._rarest_blocks(sets_df).withColumn("label", col("node"))
        initial_groups = prefix_index.select(
            col("kin").alias("leader"), "node", "size", "label"
        ).distinct()
        initial_labels = connected_components(
            self._compared(tiles.star_tiles(initial_groups, self.tile_load), sets_df)
        )
        remaining_tiles = self._open_tiles(
            relabel_nodes(prefix_index, "label", initial_labels), sets_df
        )
        return compose_labels(
            initial_labels,
            connected_components(self._compared(remaining_tiles, sets_df)),
        )

    def _open_tiles(self, prefix_index: DataFrame, sets_df: DataFrame) -> DataFrame:
        """Build tiles covering all pairs that share a key but have different labels. Keys are grouped by ``leader``.

        ``is_aloof`` flags a set whose unique shingles exceed its half of the allowed symmetric difference. Two flagged
        sets can never match, which avoids an all-pairs comparison of pages generated from the same template.
        """
        multi_label_keys = stored(
            prefix_index.groupBy("key")
            .agg((F.min("label") != F.max("label")).alias("mixed"))
            .filter("mixed")
        )
        members = stored(
            prefix_index.join(multi_label_keys, "key")
            .select("leader", "node", "size", "label")
            .distinct()
        )
        member_sets = sets_df.join(
            broadcast_if_small(members.select("node")), "node", "left_semi"
        ).select("node", "shingles")
        shingles = _explode_block_keys(
            member_sets.mapInArrow(_unpack_shingles, "node long, keys array<long>")
        )
        shingle_stats = shingles.groupBy("key").agg(
            count("*").alias("holders"), F.min("node").alias("node")
        )
        unique_counts = shingle_stats.filter("holders = 1").groupBy("node").count()
        exceeds_unique_limit = zeroifnull("count") * (100 + self.percent) > col(
            "size"
        ) * (100 - self.percent)
        members = stored(
            members.join(unique_counts, "node", "left").withColumn(
                "is_aloof", exceeds_unique_limit
            )
        )
        return tiles.covering_tiles(members, self.tile_load)

    def _compared(
        self, tile_assignments: DataFrame, sets_df: DataFrame, spanning: bool = True
    ) -> DataFrame:
        grouped_by_tile = tile_assignments.join(
            sets_df.select("node", "shingles"), "node"
        ).groupBy("leader", "low", "high")
        return grouped_by_tile.applyInArrow(
            lambda tile: self._tile_links(tile, spanning), _EDGE_SCHEMA
        )

    def _tile_links(self, tile: pa.Table, spanning: bool) -> pa.Table:
        """Return all edges in a tile or, if ``spanning``, one edge from each label to the minimum label in its component."""
        tile = tile.sort_by("node")
        sets = [
            np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()
        ]
        old_labels = tile["label"].to_numpy()
        new_labels = old_labels.copy()
        edges = [
            (old_labels[i], old_labels[j], similarity)
            for i, j, similarity in self._threshold.links(sets, new_labels, spanning)
        ]
        if spanning:
            edges = {
                (new, old, None)
                for new, old in zip(new_labels.tolist(), old_labels.tolist())
                if new != old
            }
        return pa.Table.from_batches([_to_record_batch(edges, _EDGE_ARROW_SCHEMA)])

    def _sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = list(shingle_sets(chunk["text"], self.shingle_words))
            packed = [shingles.tobytes() for shingles in sets]
            yield pa.record_batch(
                {
                    "digest": chunk["digest"],
                    "size": list(map(len, sets)),
                    "shingles": packed,
                }
            )

    def _text_sketches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield self._sketches(
                chunk["node"],
                shingle_sets(chunk["text"], self.shingle_words),
                _SCREEN_SPREAD,
            )

    def _set_sketches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "shingles"):
            sets = (
                np.frombuffer(packed, np.uint64)
                for packed in chunk["shingles"].to_pylist()
            )
            yield self._sketches(chunk["node"], sets, _JOIN_SPREAD)

    def _sketches(
        self, nodes: pa.Array, sets: Iterator[np.ndarray], spread: float
    ) -> pa.RecordBatch:
        threshold = self._threshold
        sketches = [
            (node, len(shingles), band, threshold.block_keys(shingles, band, spread))
            for node, shingles in zip(nodes.to_pylist(), sets)
            for band in threshold.bands(len(shingles))
        ]
        return _to_record_batch(sketches, _SKETCH_ARROW_SCHEMA)


def _select_distinct_by_digest(texts: DataFrame, digests: DataFrame) -> DataFrame:
    return texts.join(digests, "digest", "left_semi").dropDuplicates(["digest"])


def _explode_block_keys(sketches: DataFrame) -> DataFrame:
    return sketches.withColumn("key", explode("keys")).drop("keys")


def _unpack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "shingles"):
        sets = [
            np.frombuffer(packed, np.int64) for packed in chunk["shingles"].to_pylist()
        ]
        yield pa.record_batch({"node": chunk["node"], "keys": sets})


def _to_record_batch(rows, schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)], schema
    )
