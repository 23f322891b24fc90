"""Find and remove documents that hold benchmark items, in built-in functions only.

Items are sorted into length classes, and every text gets the SimHash of its sliding windows for each class. The
fingerprints are cut into four blocks. Two of them within the Hamming radius differ by at most a quarter of it in some
block, so an equi-join on the blocks finds them all (multi-index hashing, Norouzi, Punjani and Fleet 2012). Each
candidate is then verified on the stretch of the text that lines up with the whole item and has just its length.

The windows of a text move by half their size, and those of an item by one word, so a verbatim copy always meets one
at distance 0. Items of 24 words or more also enter the next shorter class, so the same holds for their copies with one
word changed, added or left out. What votes in a fingerprint are pairs of neighbouring words: single frequent words
would outvote the rest and bring unrelated windows close. Words are runs of letters and digits, without regard to case.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    bit_count,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tillwise.llm import simhash
from tillwise.llm.expressions import indices, let, shingle_hashes, word_hashes
from tillwise.llm.frames import (
    broadcast_if_small,
    text_digest,
    unique_column_name,
    text_or_empty,
)
from tillwise.operators.merging import union_all
from tillwise.scratch import materialize

_SEPARATOR = r"[^\p{L}\p{N}]+"


@dataclass(frozen=True)
class Decontaminator:
    """A passage matches if it holds at least ``threshold`` of the weight of an item's distinct shingles.

    A shingle weighs log(1 + items / items that have it), so that instructions shared by many items count for
    little. An item with fewer words than a shingle is one shingle. An item of one word matches only a text of that
    word, and an item without words nothing.

    The search shuffles candidate passages, never texts or their windows. The items' index is broadcast in shards of
    about ``index_rows`` rows, each good for some ten thousand short items, with one pass over the texts per shard.
    """

    radius: int = 7
    shingle_words: int = 5
    threshold: float = 0.75
    index_rows: int = 1_000_000

    def matches(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """The best passage for each document and item it holds: id, item_id, similarity, start_word, end_word.

        ``benchmark`` has ``item_id`` and ``text``. Words count from 0, and of equally good passages the first is
        given. Whole texts are searched; null and empty ones match nothing, and either table may be empty. Repeated
        rows and ids, null ids included, give one row. Other columns are not read.
        """
        passages = self._passages(
            docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text")),
            benchmark,
        )
        item_ids = benchmark.select(
            "item_id", text_digest("text").alias("item_digest")
        ).distinct()
        ranked = struct((-col("similarity")).alias("loss"), "start_word", "end_word")
        best = (
            passages.join(item_ids, "item_digest")
            .groupBy("id", "item_id")
            .agg(F.min(ranked).alias("best"))
        )
        similarity = (-col("best.loss")).alias("similarity")
        return best.select(
            col("id").alias(id_col),
            "item_id",
            similarity,
            "best.start_word",
            "best.end_word",
        )

    def clean(
        self, docs: DataFrame, benchmark: DataFrame, text_col: str = "text"
    ) -> DataFrame:
        """The rows whose text holds no item, with all their columns. Null texts and repeated clean rows stay."""
        texts = docs.select(
            text_digest(text_col).alias("id"), text_or_empty(text_col).alias("text")
        )
        name = unique_column_name(docs, "leaked")
        leaked = materialize(
            self._passages(texts, benchmark).select(col("id").alias(name)).distinct()
        )
        return docs.join(
            broadcast_if_small(leaked), text_digest(text_col) == col(name), "left_anti"
        )

    def _passages(self, texts: DataFrame, benchmark: DataFrame) -> DataFrame:
        items = _deduplicate_items(benchmark)
        held = F.filter(
            "weights", lambda entry: array_contains("shingles", entry["shingle"])
        )
        return (
            self._candidates(texts, items)
            .withColumn("shingles", shingle_hashes(col("passage"), self.shingle_words))
            .join(self._shingle_weights(items), "item")
            .withColumn("similarity", _sum_weights(held) / _sum_weights(col("weights")))
            .filter(F.round("similarity", 9) >= self.threshold)
        )

    def _candidates(self, texts: DataFrame, items: DataFrame) -> DataFrame:
        """The stretches of the texts that line up with an item, by all pairs of windows within the radius."""
        sized = items.withColumn(
            "size", explode(simhash.candidate_window_sizes(col("size")))
        )
        windows = sized.select(
            "*", explode(indices(F.size("pairs") - col("size") + 1)).alias("offset")
        )
        known = simhash.simhash_at(col("pairs"), col("offset"), col("size")).alias(
            "known"
        )
        windows = materialize(
            windows.select("item", "n_words", "size", "offset", known)
        )
        counts = dict(windows.groupBy("size").count().collect())
        sizes = sorted(counts) or simhash.WINDOW_SIZES[:1]
        # Generated code passes a text's words along by reference, and copies only what a candidate cuts out.
        seen = (
            texts.select("id", _text_word_hashes().alias("words"))
            .select(
                "id",
                "words",
                inline(
                    simhash.strided_simhashes(shingle_hashes(col("words"), 2), sizes)
                ),
            )
            .select(
                "id",
                "words",
                "size",
                "stride",
                posexplode("simhashes").alias("step", "seen"),
            )
        )
        # Either side may list the blocks near its own. The index does while it fits, which saves lookups.
        rows = sum(counts.values()) * simhash.BLOCKS
        flips = simhash.block_flip_masks(self.radius)
        index_flips, probe_flips = (
            (flips, None) if rows * len(flips) <= self.index_rows else (None, flips)
        )
        index = _explode_block_keys(windows, "known", index_flips)
        probes = _explode_block_keys(seen, "seen", probe_flips)
        shards = max(1, math.ceil(rows / self.index_rows))
        aligned = col("step") * col("stride") - col("offset")
        start = greatest(aligned, lit(0))
        end = least(aligned + col("n_words"), F.size("words"))
        passage = F.slice("words", start + 1, end - start).alias("passage")

        def found_by(shard: int) -> DataFrame:
            return materialize(
                probes.join(
                    broadcast(
                        index.filter(pmod(xxhash64("item", "offset"), shards) == shard)
                    ),
                    "key",
                )
                .filter(bit_count(col("seen").bitwiseXOR(col("known"))) <= self.radius)
                .select(
                    "id",
                    "item",
                    start.alias("start_word"),
                    end.alias("end_word"),
                    passage,
                )
                .distinct()
            )

        return union_all(map(found_by, range(shards)))

    def _shingle_weights(self, items: DataFrame) -> DataFrame:
        distinct = array_distinct(shingle_hashes(col("words"), self.shingle_words))
        shingles = items.select(
            "item", "item_digest", explode(distinct).alias("shingle")
        )
        weights = shingles.groupBy("shingle").agg(
            log1p(items.count() / count("*")).alias("weight")
        )
        listed = sort_array(collect_list(struct("shingle", "weight"))).alias("weights")
        return (
            shingles.join(weights, "shingle").groupBy("item", "item_digest").agg(listed)
        )


def _text_word_hashes() -> Column:
    return word_hashes(col("text"), _SEPARATOR)


def _explode_block_keys(
    windows: DataFrame, fingerprint: str, flips: list[int] | None
) -> DataFrame:
    keyed = windows.withColumn(
        "key", explode(simhash.block_keys(col(fingerprint), col("size")))
    ).drop("size")
    return (
        keyed.withColumn("flip", explode(lit(flips))).withColumn(
            "key", expr("key ^ flip")
        )
        if flips
        else keyed
    )


def _sum_weights(entries: Column) -> Column:
    return aggregate(entries, lit(0.0), lambda total, entry: total + entry["weight"])


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    texts = benchmark.select(text_or_empty("text").alias("text")).distinct()
    items = texts.select(
        text_digest("text").alias("item_digest"), _text_word_hashes().alias("words")
    ).filter(F.size("words") > 0)
    items = items.withColumns(
        {"n_words": F.size("words"), "pairs": shingle_hashes(col("words"), 2)}
    )
    size = simhash.max_window_size(F.size("pairs"))
    return materialize(
        items.withColumns({"item": monotonically_increasing_id(), "size": size})
    )
