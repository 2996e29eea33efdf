"""Benchmark text inside training documents, found through a positional inverted index.

Benchmark items are cut into windows of ten words. For each window the two
words that are rarest in the training texts are looked up: the index lists
where each such word stands in which document. Both lists are shifted by the
word's place in the item and intersected, which leaves the few places where
the item may lie. There its words are compared one by one for exact matches.
Near matches forgive a word that is put in, left out or replaced: the two words
may stand some places off, and nine in ten of the window's words must stand around
them. A window whose change hits one of its two rarest words has no near match.

Only words that some window looks up are stored, so frequent words cost
nothing unless an item has no others. All steps are DataFrame and SQL
expressions; benchmark-sized tables are broadcast only after measuring them.
"""

from __future__ import annotations

import string
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.runtime import new_run_folder, shared_root
from marketlake.sources.raw import read_raw

WINDOW_WORDS = 10
SLACK = 2  # places that words of a near match may be off
NEAR_SHARE = 0.9  # of a window's words that a near match must have
BROADCAST_BYTES = 30_000_000  # larger tables are joined by a shuffle
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased; no words for a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _small(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcast if its rows, written out as text, are small together."""
    table = table.checkpoint(eager=True)
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("long"))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def _needed(words: Column) -> Column:
    """How many of these words a near match must have."""
    return F.ceil(F.size(words) * NEAR_SHARE)


def _content(text: str) -> Column:
    """Names a text by its hash; equal texts hold the same matches. Places found are compared word by word."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


class PhraseIndex:
    """Places of looked-up words in the training texts.

    ``items`` has one row per distinct benchmark text: ``item``, ``ids`` and
    ``words``. Texts without words are left out. Near matches are looked for
    if a ``slack`` is given.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        folder: str,
        text: str = "text",
        window: int = WINDOW_WORDS,
        slack: int | None = None,
    ):
        self.window, self.text, self.slack, self.folder = window, text, slack, folder
        texts = benchmark.select(F.col("item_id").cast("string").alias("_id"), words_of(F.col("text")).alias("words"))
        self.items = (
            texts.where(F.size("words") > 0)
            .groupBy("words")
            .agg(F.collect_set("_id").alias("ids"))
            .select(F.xxhash64("words").alias("item"), "ids", "words")
            .checkpoint(eager=True)
        )
        places = self.items.select("item", F.posexplode("words").alias("at", "word"))
        tokens = docs.select(_content(text).alias("doc"), F.posexplode(words_of(F.col(text))).alias("place", "word"))
        frequency = (
            tokens.join(_small(places.select("word").distinct()), "word").groupBy("word").agg(F.count(F.lit(1)).alias("times"))
        )
        self.lookups = self._rarest(places, frequency).checkpoint(eager=True)
        wanted = self.lookups.select(F.col("word_a").alias("word")).union(self.lookups.select("word_b")).distinct()
        tokens.join(_small(wanted), "word").distinct().write.parquet(f"{folder}/postings")
        self.postings = docs.sparkSession.read.parquet(f"{folder}/postings")

    def _rarest(self, places: DataFrame, frequency: DataFrame) -> DataFrame:
        """Per window its two rarest words that occur at all, and their places in the item.

        A window with an absent word cannot occur; one that lacks only a few can have near matches.
        """
        sizes = self.items.select("item", F.size("words").alias("_n"))
        counted = places.join(frequency, "word", "left").join(sizes, "item")
        # The windows that cover a place, by their first word.
        first = F.sequence(F.greatest(F.lit(0), F.col("at") - self.window + 1), F.least("at", F.greatest(F.lit(0), F.col("_n") - self.window)))
        windows = counted.select("item", "_n", F.explode(first).alias("start"), F.struct(F.coalesce("times", F.lit(0)).alias("times"), "at", "word").alias("w"))
        ranked = windows.groupBy("item", "start").agg(F.array_sort(F.collect_list("w")).alias("w"))
        present = F.filter("w", lambda w: w["times"] > 0)
        needed = F.size("w") if self.slack is None else _needed(F.col("w"))
        second = F.coalesce(F.get("_p", F.lit(1)), F.get("_p", F.lit(0)))  # a single word is looked up twice
        return (
            ranked.withColumn("_p", present)
            .where(F.size("_p") >= F.greatest(needed, F.lit(1)))
            .select(
                "item",
                F.col("_p")[0]["word"].alias("word_a"),
                F.col("_p")[0]["at"].alias("at_a"),
                second["word"].alias("word_b"),
                second["at"].alias("at_b"),
            )
            .distinct()
        )

    def aligned(self) -> DataFrame:
        """(doc, item, shift, in_place): where the rarest words of some window stand as in the item, or nearly so."""
        a = self.postings.select("doc", F.col("place").alias("place_a"), F.col("word").alias("word_a"))
        b = self.postings.select("doc", F.col("place").alias("place_b"), F.col("word").alias("word_b"))
        shifted = a.join(_small(self.lookups), "word_a").select(
            "doc", "item", "word_b", (F.col("place_a") - F.col("at_a")).alias("shift"), "at_b"
        )
        off = F.explode(F.sequence(F.lit(-(self.slack or 0)), F.lit(self.slack or 0)))
        sought = shifted.select("*", off.alias("_off")).withColumn("place_b", F.col("shift") + F.col("at_b") + F.col("_off"))
        found = sought.join(b, ["doc", "word_b", "place_b"])
        return found.groupBy("doc", "item", "shift").agg(F.max(F.col("_off") == 0).alias("in_place"))

    @cached_property
    def candidates(self) -> DataFrame:
        """(_doc, _found): per text the items to compare it with. Stored, so a text with very many copies can be split."""
        found = F.collect_list(F.struct("shift", "in_place", "words", "ids"))
        table = self.aligned().join(_small(self.items), "item").groupBy(F.col("doc").alias("_doc")).agg(found.alias("_found"))
        table.write.parquet(f"{self.folder}/candidates")
        return self.postings.sparkSession.read.parquet(f"{self.folder}/candidates")

    def phrase_matches(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``n_words``, ``hits`` (places of words inside a whole window) and ``items`` (their ids).

        With a slack, ``near_items`` lists the items that only have near
        matches. Columns of these names in ``docs`` are replaced.
        """
        ids_of = lambda found: F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda f: f["ids"]))))
        in_place = F.filter(F.coalesce("_found", F.array()), lambda f: f["in_place"])
        checked = F.transform(in_place, lambda f: F.struct(self._whole_windows(F.col("_words"), f).alias("places"), f["ids"].alias("ids")))
        matched = (
            docs.withColumn("_doc", _content(self.text))
            .join(self.candidates.hint("shuffle_hash"), "_doc", "left")
            .withColumn("_words", words_of(F.col(self.text)))
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("_checked", F.filter(checked, lambda c: F.size(c["places"]) > 0))
            .withColumn("hits", F.array_distinct(F.flatten(F.col("_checked.places"))))
            .withColumn("items", ids_of(F.col("_checked")))
        )
        if self.slack is not None:
            near = F.filter(F.coalesce("_found", F.array()), lambda f: self._is_near(F.col("_words"), f))
            matched = matched.withColumn("near_items", F.array_except(ids_of(near), "items"))
        return matched.drop("_words", "_found", "_checked", "_doc")

    def _is_near(self, words: Column, found: Column) -> Column:
        """Whether most words of some window stand in the document around the window's place."""
        item, shift = found["words"], found["shift"]
        length = F.least(F.lit(self.window), F.size(item))

        def near(at: Column) -> Column:
            window = F.array_distinct(F.slice(item, at + 1, length))
            start = F.greatest(shift + at - self.slack, F.lit(0))
            around = F.slice(words, start + 1, F.greatest(shift + at + length + self.slack - start, F.lit(0)))
            return F.size(F.array_intersect(window, around)) >= _needed(window)

        return F.exists(F.sequence(F.lit(0), F.size(item) - length), near)

    def _whole_windows(self, words: Column, found: Column) -> Column:
        """Places in the document that lie in a window whose words all agree with the item's."""
        item, shift = found["words"], found["shift"]
        length = F.least(F.lit(self.window), F.size(item))
        starts = F.sequence(F.greatest(F.lit(0), -shift), F.least(F.size(item), F.size(words) - shift) - length)
        same = lambda at: F.slice(words, shift + at + 1, length) == F.slice(item, at + 1, length)
        possible = F.least(F.size(item), F.size(words) - shift) - length >= F.greatest(F.lit(0), -shift)
        matching = F.filter(F.when(possible, starts).otherwise(F.array().cast("array<int>")), same)
        return F.flatten(F.transform(matching, lambda at: F.sequence(shift + at, shift + at + length - 1)))


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that repeat ten or more consecutive words of a benchmark item, and items nearly repeated."""
    docs = read_raw(spark, source_dir, "documents").select("doc_id", "text")
    shared_root(spark)
    index = PhraseIndex(docs, read_raw(spark, source_dir, "benchmark"), new_run_folder(spark, "phrase_index"), slack=SLACK)
    return index.phrase_matches(docs).select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.array_join("near_items", ",").alias("near_items"),
    )
