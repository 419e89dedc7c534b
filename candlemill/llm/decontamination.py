"""Benchmark contamination detection in pure Spark SQL.

1. Split benchmark items and documents into lower-cased word shingles. Shingles that occur in fewer items get higher
   weights, so shared templates contribute little.
2. Compute a weighted SimHash for each item-length window of a document. Shingles that occur in no item are excluded
   because they would only add noise, and windows with too many of them to reach the threshold are pruned.
3. Use multi-index hashing (Norouzi et al. 2012) to find every item whose fingerprint is within the Hamming radius of a
   window's: at least one of the ``blocks`` bit blocks must differ in at most ``radius // blocks`` bits.
4. Verify each candidate pair with the exact weighted Jaccard similarity of the two bags of shingles.

Windows are deduplicated by content, so steps 2 to 4 run once no matter how many documents quote the same item.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.frames import document_key, join_materialised, pack_rows_with_key
from candlemill.workspace import materialise

FINGERPRINT_BITS = 64
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Integer weights keep SimHash votes and similarities independent of summation order.
FULL_WEIGHT = 1000


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document window to a benchmark item.

    The default radius reflects that a window at similarity 0.8 is about 7 +/- 2.5 bits from its item. Items longer
    than ``longest_window`` shingles are split into equal parts, and a match on any part counts.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 14
    blocks: int = 5
    longest_window: int = 256

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_similarity <= 1
            or not 2 <= self.blocks <= FINGERPRINT_BITS
            or self.radius < 0
        ):
            raise ValueError(
                "The similarity must lie in (0, 1], blocks between 2 and 64, and the radius from 0 up."
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that the document contains.

    The output has ``document``, ``item_id``, and the ``start_word`` (0-based), ``n_words``, ``distance`` and
    ``similarity`` of the most similar window, with ties going to the earliest. Case, punctuation and whitespace are
    ignored. A document shorter than an item is treated as one window. Texts that are null or shorter than a shingle
    never match, duplicate rows count once, null ids are preserved, and the result is empty if either input is empty.
    """
    item_shingles = materialise(_extract_item_shingles(benchmark, config))
    vocabulary = materialise(
        item_shingles.groupBy("shingle").agg(
            F.ceil(FULL_WEIGHT / F.sqrt(F.count_distinct("item.text_hash"))).alias(
                "weight"
            ),
            F.collect_set("size").alias("sizes"),
        )
    )
    items = materialise(
        item_shingles.join(vocabulary, "shingle")
        .groupBy("item", "size")
        .agg(
            F.collect_list(F.struct("shingle", "weight")).alias("bag"),
            F.sum("weight").alias("item_weight"),
        )
        .select(
            "item",
            "size",
            "item_weight",
            simhash(F.col("bag")).alias("item_fingerprint"),
        )
    )
    windows = materialise(_build_candidate_windows(docs, vocabulary, config))
    unique_windows = (
        windows.drop("document", "start")
        .distinct()
        .withColumn("fingerprint", simhash(F.col("bag")))
    )
    scored = _with_jaccard_similarity(
        _join_within_hamming_radius(materialise(unique_windows), items, config),
        item_shingles,
    )
    verified = materialise(scored.filter(F.col("similarity") >= config.min_similarity))
    window = F.struct(
        F.col("start").alias("start_word"),
        (F.col("length") + config.shingle_words - 1).alias("n_words"),
        "distance",
        "similarity",
    )
    return (
        join_materialised(
            windows.select("document", "start", "content"), verified, ["content"]
        )
        .groupBy("document", "item.item_id")
        .agg(
            F.min(F.struct(-F.col("similarity"), window.alias("window"))).alias("best")
        )
        .select("document", "item_id", "best.window.*")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks` and return the remaining rows unchanged."""
    contaminated = materialise(find_leaks(docs, benchmark, config).select("document"))
    return join_materialised(
        pack_rows_with_key(docs), contaminated, ["document"], "anti"
    ).select("row.*")


def simhash(bag: Column) -> Column:
    """Compute the SimHash of an array of (``shingle``, ``weight``) by weighted majority vote on each bit."""
    zero = F.lit(0).cast("bigint")

    def append_bit(fingerprint: Column, bit: Column) -> Column:
        votes = F.aggregate(
            bag,
            zero,
            lambda acc, x: acc + x.weight * (2 * F.getbit(x.shingle, bit) - 1),
        )
        return F.shiftleft(fingerprint, 1).bitwiseOR((votes > 0).cast("bigint"))

    return F.aggregate(
        F.sequence(F.lit(FINGERPRINT_BITS - 1), F.lit(0)), zero, append_bit
    )


def _extract_shingles(texts: DataFrame, key: str, shingle_words: int) -> DataFrame:
    """Return one row per shingle with the text's key, the ``position``, the hash and the ``total`` shingle count."""
    # Tokenise inside a generator, or predicate pushdown of the filter below would tokenise every text twice.
    words = F.explode(
        F.array(F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0))
    ).alias("words")
    num_shingles = F.size("words") - shingle_words + 1
    shingle = F.xxhash64(
        *(F.get("words", F.col("position") + offset) for offset in range(shingle_words))
    )
    return (
        texts.select(key, words)
        .filter(num_shingles > 0)
        .select(
            key,
            "words",
            F.explode(F.sequence(F.lit(0), num_shingles - 1)).alias("position"),
        )
        .select(key, "position", shingle.alias("shingle"), num_shingles.alias("total"))
    )


def _extract_item_shingles(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each ``shingle`` occurrence with its ``item`` (id, text hash, part) and the part's ``size`` in shingles."""
    texts = benchmark.select(
        F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item"), "text"
    )
    num_shingles = F.col("total").cast("bigint")
    num_parts = F.ceil(num_shingles / config.longest_window)
    part = F.floor(F.col("position") * num_parts / num_shingles)
    part_size = F.ceil((part + 1) * num_shingles / num_parts) - F.ceil(
        part * num_shingles / num_parts
    )
    return _extract_shingles(texts.distinct(), "item", config.shingle_words).select(
        F.col("item").withField("part", part).alias("item"),
        part_size.cast("int").alias("size"),
        "shingle",
    )


def _build_candidate_windows(
    docs: DataFrame, vocabulary: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return every item-sized window that could reach the threshold, with its ``bag`` of in-vocabulary shingles.

    Out-of-vocabulary shingles have full weight and never match, so the in-vocabulary fraction is an upper bound on the
    similarity. ``content`` is a hash of every column that the later steps depend on.
    """
    shingles = _extract_shingles(
        docs.select(document_key(), "text"), "document", config.shingle_words
    )
    by_document = (
        join_materialised(shingles, vocabulary, ["shingle"])
        .groupBy("document", "total")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("position", "shingle", "weight"))
            ).alias("known"),
            F.array_distinct(F.flatten(F.collect_set("sizes"))).alias("sizes"),
        )
    )
    size, first = F.col("size"), F.col("first")
    min_matches = F.greatest(F.floor(size * config.min_similarity), F.lit(1)).cast(
        "int"
    )
    length = F.least(size, "total")
    # Range of start positions for windows whose first in-vocabulary shingle is at index `first` and that contain at
    # least `min_matches` such shingles.
    min_start = F.greatest(
        F.lit(0),
        F.get("known", first - 1).position + 1,
        F.get("known", first + min_matches - 1).position - size + 1,
    )
    max_start = F.least(F.get("known", first).position, F.col("total") - length)
    bag = F.transform("inside", lambda x: x.dropFields("position"))
    return (
        by_document.withColumn("size", F.explode("sizes"))
        .filter(F.size("known") >= min_matches)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), F.size("known") - min_matches))
        )
        .filter(min_start <= max_start)
        .withColumns(
            {
                "ahead": F.slice("known", first + 1, size),
                "earliest": min_start,
                "latest": max_start,
            }
        )
        .withColumn("start", F.explode(F.sequence("earliest", "latest")))
        .withColumn(
            "inside", F.filter("ahead", lambda x: x.position < F.col("start") + size)
        )
        .select("document", "start", "size", length.alias("length"), bag.alias("bag"))
        .withColumn("content", F.xxhash64("size", "length", "bag"))
    )


def _join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join windows to same-sized items whose fingerprints are within the Hamming radius, emitting each pair once."""
    block_bounds = list(
        pairwise(
            FINGERPRINT_BITS * i // config.blocks for i in range(config.blocks + 1)
        )
    )
    block_radius = config.radius // config.blocks

    def split_blocks(bits: Column) -> list[Column]:
        return [
            F.shiftrightunsigned(bits, low).bitwiseAND(2 ** (high - low) - 1)
            for low, high in block_bounds
        ]

    def build_masks(width: int) -> Column:
        bit_subsets = (
            bits
            for count in range(block_radius + 1)
            for bits in combinations(range(width), count)
        )
        return F.from_json(
            F.lit(str([sum(2**bit for bit in bits) for bits in bit_subsets])),
            "array<bigint>",
        )

    index = materialise(
        items.select(
            "*",
            F.posexplode(F.array(*split_blocks(F.col("item_fingerprint")))).alias(
                "block", "own"
            ),
        )
        .withColumn(
            "flip",
            F.explode(
                F.array(*(build_masks(high - low) for low, high in block_bounds))[
                    F.col("block")
                ]
            ),
        )
        .select(
            *items.columns,
            "block",
            F.col("own").bitwiseXOR(F.col("flip")).alias("bits"),
        )
    )
    probes = windows.select(
        "*",
        F.posexplode(F.array(*split_blocks(F.col("fingerprint")))).alias(
            "block", "bits"
        ),
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    block_matches = F.array(
        *(F.bit_count(block) <= block_radius for block in split_blocks(diff_bits))
    )
    return (
        join_materialised(probes, index, ["size", "block", "bits"])
        .withColumn("distance", F.bit_count(diff_bits))
        .filter(
            (F.col("distance") <= config.radius)
            & (F.array_position(block_matches, True) == F.col("block") + 1)
        )
    )


def _with_jaccard_similarity(
    candidates: DataFrame, item_shingles: DataFrame
) -> DataFrame:
    """Compute each candidate's weighted Jaccard ``similarity``: weighted min counts divided by weighted max counts."""
    pair_cols = ["content", "length", "item", "item_weight", "distance"]
    item_counts = materialise(
        item_shingles.groupBy("item", "shingle").agg(F.count("*").alias("in_item"))
    )
    # Repartition before exploding so both aggregations share one shuffle, unless the benchmark is too large to broadcast.
    window_counts = (
        candidates.repartition("content")
        .select(*pair_cols, F.inline("bag"))
        .groupBy(*pair_cols, "shingle", "weight")
        .agg(F.count("*").alias("in_window"))
    )
    intersection = F.sum(
        F.col("weight") * F.least("in_window", F.coalesce("in_item", F.lit(0)))
    )
    window_weight = F.sum(F.col("weight") * F.col("in_window")) + FULL_WEIGHT * (
        F.col("length") - F.sum("in_window")
    )
    return (
        join_materialised(window_counts, item_counts, ["item", "shingle"], "left")
        .groupBy(*pair_cols)
        .agg(
            (
                intersection / (F.col("item_weight") + window_weight - intersection)
            ).alias("similarity")
        )
    )
