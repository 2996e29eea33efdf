"""Spelling variants of the words in a corpus, grouped under their usual form.

Two words are near if one inserted, deleted or replaced letter tells them
apart. Such words also have nearly the same letters: as sets of numbered
letters (the first e, the second e, ...) they differ in two members at most.
So if the alphabet is dealt into four parts, at least two parts hold the same
letters in both words, and each choice of two parts is a signature on which an
equality join finds the pair. A single edit also leaves the first or the
second half of a word as it is; with that half in the signature, few words
share one by chance. Every candidate pair is then checked by edit distance.
"""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.runtime import shared_root

ACCENTED = "".join(map(chr, range(0xC0, 0x100)))
ALPHABET = ascii_lowercase + ACCENTED
NOT_LETTERS = r"[^A-Za-zÀ-ÿ]+"
# Long texts are split in stretches of about this many characters, which end with a word.
STRETCH = r"(?s).{1,65536}[A-Za-zÀ-ÿ]*+"
MIN_LETTERS = 6
MIN_COUNT = 5
TIMES_MORE = 5  # how much more often the usual form occurs than its variant
LETTER_PARTS = 4
CHANGED_PARTS = 2  # parts of the alphabet that a single edit can touch


def document_words(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, word) of every run of letters in every text, with A-Z in lower case; none for a null text."""
    lowered = F.translate(F.col(text).cast("string"), ascii_uppercase, ascii_lowercase)
    stretches = docs.select(F.col(key).alias("doc_id"), F.explode(F.regexp_extract_all(lowered, F.lit(STRETCH), 0)).alias("_s"))
    words = stretches.select("doc_id", F.explode(F.split("_s", NOT_LETTERS)).alias("word"))
    return words.where(F.col("word") != "")


def _signatures(word: Column, length: Column) -> Column:
    """Join keys of a word: letters in two parts of the alphabet, and one half of the word.

    A word of n letters meets words of the same length under keys for n, and
    longer or shorter ones by a letter under keys for the smaller length;
    ``longer`` marks the keys with which it is the longer of the two.
    """
    parts = [ALPHABET[i::LETTER_PARTS] for i in range(LETTER_PARTS)]
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    chosen = [
        F.translate(letters, "".join(dropped), "") for dropped in combinations(parts, CHANGED_PARTS)
    ]
    keys = []
    for longer in (0, 1):
        size = length - longer
        half = F.floor(size / 2).cast("int")
        halves = F.substring(word, F.lit(1), half), F.substring(word, half + 1 + longer, length)
        keys += [
            F.struct(F.xxhash64(F.lit(choice), kept, F.lit(side), size, piece).alias("key"), F.lit(bool(longer)).alias("longer"))
            for choice, kept in enumerate(chosen)
            for side, piece in enumerate(halves)
        ]
    return F.array(*keys)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every ordered pair of near words; ``vocabulary`` has distinct words and their counts ``n``."""
    signed = vocabulary.select("word", "n", F.explode(_signatures(F.col("word"), F.length("word"))).alias("_s")).select(
        "word", "n", "_s.key", "_s.longer"
    )
    others = signed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("longer").alias("_longer"))
    pairs = (
        signed.join(others, "key")
        .where((F.col("word") < F.col("near")) & ~(F.col("longer") & F.col("_longer")))
        .where(F.levenshtein("word", "near", 1) == 1)
        .select("word", "n", "near", "near_n")
        .distinct()
    )
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): from each ``word``, ``form`` followed to its end, twice as far in each round."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        hops = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = roots.join(hops, "root", "left").checkpoint(eager=True)
        roots = moved.select("word", F.coalesce("_next", "root").alias("root"))
        if moved.where(F.col("_next").isNotNull()).isEmpty():
            return roots


def group_spellings(
    words: DataFrame, word: str = "word", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every distinct word that is long and frequent enough.

    ``words`` has a row for each occurrence, so repeated rows count each time;
    nulls and other columns are left out. ``n_near`` counts the near words.
    ``form`` is the most frequent of them, the first in code-point order if
    several are, and null unless it occurs at least five times as often as the
    word. ``root`` is where the forms lead in the end, the word itself if it
    has none.
    """
    shared_root(words.sparkSession)
    long_words = words.select(F.col(word).cast("string").alias("word")).where(F.length("word") >= min_letters)
    vocabulary = (
        long_words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count).checkpoint(eager=True)
    )
    nearest = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("_rank"), F.col("near"))).alias("_top")
    )
    top_n = -F.col("_top._rank")
    formed = (
        vocabulary.join(nearest, "word", "left")
        .withColumn("_has_form", F.coalesce(top_n >= F.col("n") * TIMES_MORE, F.lit(False)))
        .select(
            "word",
            F.when(F.col("_has_form"), F.col("_top.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(F.col("_has_form"), top_n).alias("form_n"),
        )
        .checkpoint(eager=True)
    )
    roots = _last_forms(formed.where(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
