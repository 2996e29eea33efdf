"""Review text and survey reports.

* keyword counts per score: words come from Spark's regex split, counted with
  one aggregation (occurrences and reviews in the same pass);
* clusters of orders that share a review: connected components by iterative
  minimum-label propagation with pointer jumping over the review-order edges,
  run until no label changes and checkpointed each round so the lineage
  stays short;
* survey response time: exact means and an exact lower median, found from a
  per-score histogram of durations instead of collecting each score's values;
* near-duplicate comments: banded MinHash over word-3-gram sets, computed
  with built-in hash functions and a map-side aggregation, proposes
  candidate pairs; large buckets are paired block by block across tasks,
  and the exact Jaccard similarity decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.measures import ratio
from marketlake.functions.parse import parse_int, parse_timestamp
from marketlake.operators.pairs import pairs_within_groups
from marketlake.sources.raw import read_raw

# A word is a run of letters or digits; everything else separates words.
WORD_SEPARATOR = r"[^\p{L}\p{N}]+"


def words(text: Column) -> Column:
    """Lower-cased words of a text (accents kept), empty pieces dropped."""
    return F.array_remove(F.split(F.lower(text), WORD_SEPARATOR), "")


def scored_comments(order_reviews: DataFrame) -> DataFrame:
    """Distinct review rows with a comment and a score between 1 and 5."""
    score = parse_int("review_score")
    return (
        order_reviews.distinct()
        .where(F.col("review_comment_message").isNotNull())
        .withColumn("_score", score)
        .where(F.col("_score").between(1, 5))
    )


TOP_WORDS = 20


def build_review_keyword_counts(order_reviews: DataFrame, top: int = TOP_WORDS) -> DataFrame:
    """The ``top`` most frequent words per review score, with occurrences and reviews."""
    rows = scored_comments(order_reviews).select(
        F.col("_score").alias("review_score"), words(F.col("review_comment_message")).alias("_w")
    )
    every = rows.select("review_score", F.explode("_w").alias("word"), F.lit(1).alias("_occ"), F.lit(0).alias("_rev"))
    once = rows.select(
        "review_score", F.explode(F.array_distinct("_w")).alias("word"), F.lit(0).alias("_occ"), F.lit(1).alias("_rev")
    )
    counts = every.unionByName(once).groupBy("review_score", "word").agg(
        F.sum("_occ").cast("bigint").alias("occurrences"), F.sum("_rev").cast("bigint").alias("reviews")
    )
    w = Window.partitionBy("review_score").orderBy(F.col("occurrences").desc(), F.col("word"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("review_score", F.col("rank").cast("int"), "word", "occurrences", "reviews")


def review_keyword_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most frequent comment words per review score."""
    return build_review_keyword_counts(read_raw(spark, source_dir, "order_reviews"))


# ---------------------------------------------------------------------------
# Order clusters

def build_review_order_clusters(order_reviews: DataFrame) -> DataFrame:
    """Orders linked through shared review_ids, grouped into connected components.

    Each order starts with its own id as label. Every round, a review takes
    the smallest label of its orders and each order the smallest label of its
    reviews; then each order jumps to the label its label holds (pointer
    jumping), which halves long chains each round instead of moving one step.
    Labels are always order ids of the same component and only decrease, so
    the loop ends, and it ends only when no label changes: then all orders of
    a component share its smallest order_id. Each round is checkpointed to the
    shared folder so lineage stays short.
    """
    from marketlake.runtime import shared_root

    shared_root(order_reviews.sparkSession)
    edges = order_reviews.select("review_id", "order_id").where(F.col("order_id").isNotNull()).distinct()
    # Only a review with two or more orders links anything; orders reached through
    # single-order reviews alone are clusters of one and never reported. Keeping
    # just the linking reviews makes every round work on the linked part only.
    linking = edges.groupBy("review_id").agg(F.count(F.lit(1)).alias("_orders")).where(F.col("_orders") >= 2)
    edges = edges.join(linking.select("review_id"), "review_id", "left_semi").checkpoint(eager=True)
    labels = edges.select("order_id").distinct().withColumn("label", F.col("order_id")).checkpoint(eager=True)
    while True:
        review_label = edges.join(labels, "order_id").groupBy("review_id").agg(F.min("label").alias("_rl"))
        proposed = edges.join(review_label, "review_id").groupBy("order_id").agg(F.min("_rl").alias("_new"))
        stepped = labels.join(proposed, "order_id", "left").select(
            "order_id", "label", F.least("label", F.coalesce("_new", "label")).alias("_step")
        )
        hop = stepped.select(F.col("order_id").alias("_step"), F.col("_step").alias("_hop"))
        updated = (
            stepped.join(hop, "_step", "left")
            .select("order_id", "label", F.least("_step", F.coalesce("_hop", "_step")).alias("_next"))
            .checkpoint(eager=True)
        )
        changed = updated.where(F.col("_next") < F.col("label")).limit(1).count()
        labels = updated.select("order_id", F.col("_next").alias("label"))
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes.where(F.col("cluster_size") >= 2), "label")
        .select("order_id", F.col("label").alias("cluster_id"), "cluster_size")
    )


def review_order_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of orders that share reviews."""
    return build_review_order_clusters(read_raw(spark, source_dir, "order_reviews"))


# ---------------------------------------------------------------------------
# Response time


def build_review_response_time(order_reviews: DataFrame) -> DataFrame:
    """Reviews, mean and lower-median hours from survey creation to answer, per score."""
    rows = (
        order_reviews.distinct()
        .select(
            parse_int("review_score").alias("review_score"),
            parse_timestamp("review_creation_date").alias("_sent"),
            parse_timestamp("review_answer_timestamp").alias("_answered"),
        )
        .where(F.col("review_score").between(1, 5) & F.col("_sent").isNotNull() & F.col("_answered").isNotNull())
        .select("review_score", F.timestamp_diff("SECOND", F.col("_sent"), F.col("_answered")).alias("_s"))
    )
    # Histogram of durations per score: bounded by the distinct durations, not by rows.
    histogram = rows.groupBy("review_score", "_s").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy("review_score").orderBy("_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_score = Window.partitionBy("review_score")
    cumulative = histogram.select(
        "review_score",
        "_s",
        "_n",
        F.sum("_n").over(upto).alias("_cum"),
        F.sum("_n").over(per_score).alias("_total"),
        F.sum(F.col("_s") * F.col("_n")).over(per_score).alias("_seconds"),
    )
    half = F.ceil(F.col("_total") / 2)
    median = cumulative.where((F.col("_cum") >= half) & (F.col("_cum") - F.col("_n") < half))
    return median.select(
        "review_score",
        F.col("_total").alias("reviews"),
        ratio(F.col("_seconds"), F.col("_total") * 3600).alias("avg_hours"),
        ratio(F.col("_s"), F.lit(3600)).alias("median_hours"),
    )


def review_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey answer delay per review score."""
    return build_review_response_time(read_raw(spark, source_dir, "order_reviews"))


# ---------------------------------------------------------------------------
# Near-duplicate comments

SIMILARITY_THRESHOLD = 0.8
MIN_WORDS = 5
SHINGLE_WORDS = 3
# Banded MinHash: a pair becomes a candidate when all ROWS_PER_BAND min-hashes
# of some band agree. For Jaccard s that happens with probability
# 1 - (1 - s**5)**10: 0.98 at s = 0.8, 0.27 at s = 0.5, 0.01 at s = 0.3.
BANDS = 10
ROWS_PER_BAND = 5


def shingles(word_array: Column, n: int = SHINGLE_WORDS) -> Column:
    """Distinct runs of ``n`` consecutive words, joined by a space; empty for shorter texts.

    Never NULL, so it stays safe to hash even if Spark evaluates it before
    the filters that drop short or missing texts.
    """
    runs = F.array_distinct(
        F.transform(
            F.sequence(F.lit(1), F.size(word_array) - (n - 1)),
            lambda i: F.array_join(F.slice(word_array, i, n), " "),
        )
    )
    return F.coalesce(F.when(F.size(word_array) >= n, runs), F.array().cast("array<string>"))


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def band_keys(sets: DataFrame, id_col: str, set_col: str, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """Rows (``id_col``, _band, _key): per set and band, a hash of ``rows`` min-hashes.

    Min-hash ``i`` of a set is the smallest 64-bit hash of its elements under
    seed ``i``; two sets share it with probability equal to their Jaccard
    similarity. Elements are exploded into rows so that hashing runs in
    generated code, and ``min`` combines each set's rows before the shuffle,
    leaving one row of min-hashes per set.
    """
    elements = sets.select(id_col, F.explode(set_col).alias("_e"))
    mins = elements.groupBy(id_col).agg(
        *[F.min(F.xxhash64("_e", F.lit(i))).alias(f"_m{i}") for i in range(bands * rows)]
    )
    keyed = F.array(
        *[
            F.struct(
                F.lit(b).alias("band"),
                F.xxhash64(F.lit(b), *[F.col(f"_m{i}") for i in range(b * rows, (b + 1) * rows)]).alias("key"),
            )
            for b in range(bands)
        ]
    )
    return mins.select(id_col, F.explode(keyed).alias("_bk")).select(
        id_col, F.col("_bk.band").alias("_band"), F.col("_bk.key").alias("_key")
    )


def build_near_duplicate_reviews(order_reviews: DataFrame) -> DataFrame:
    """Pairs of distinct comments whose word-3-gram sets have Jaccard similarity of at least 0.8.

    Banded MinHash proposes candidate pairs (messages sharing a band key);
    the exact Jaccard similarity of each candidate decides. Every pair in the
    result is exact; a true pair is missed only if no band of it agrees.
    """
    from marketlake.runtime import shared_root

    shared_root(order_reviews.sparkSession)
    messages = (
        order_reviews.select(F.col("review_comment_message").alias("message"))
        .where(F.col("message").isNotNull())
        .distinct()
        .withColumn("_w", words(F.col("message")))
        .where(F.size("_w") >= MIN_WORDS)
        .select("message", shingles(F.col("_w")).alias("_sh"))
    )
    # Numbered once and materialised, so the ids stay fixed for both joins below.
    messages = messages.withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    buckets = band_keys(messages, "_id", "_sh")
    # A large bucket is paired block by block over many tasks; pairs found in several bands count once.
    candidates = pairs_within_groups(buckets, ["_band", "_key"], "_id", "_a", "_b").select("_a", "_b").distinct()
    side_a = messages.select(F.col("_id").alias("_a"), F.col("message").alias("_ma"), F.col("_sh").alias("_sa"))
    side_b = messages.select(F.col("_id").alias("_b"), F.col("message").alias("_mb"), F.col("_sh").alias("_sb"))
    scored = (
        candidates.join(side_a, "_a")
        .join(side_b, "_b")
        .withColumn("similarity", jaccard(F.col("_sa"), F.col("_sb")).cast("double"))
        .where(F.col("similarity") >= SIMILARITY_THRESHOLD)
    )
    return scored.select(
        F.least("_ma", "_mb").alias("message_a"), F.greatest("_ma", "_mb").alias("message_b"), "similarity"
    )


def near_duplicate_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearly identical review comments."""
    return build_near_duplicate_reviews(read_raw(spark, source_dir, "order_reviews"))
