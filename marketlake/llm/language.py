"""Language identification by unigram models over a fixed public vocabulary of text pieces.

Each language has a probability for every piece of the vocabulary. A word can
be cut into pieces in many ways; its probability in a language is the sum over
all of them, computed from left to right. A text gets the language under which
its words are likeliest together. Words are lower-cased runs of letters with
their vowel signs and accents, of any length: scripts without spaces form long ones.
"""

from __future__ import annotations

import os
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.quality import fold
from marketlake.sources.raw import read_raw

WORD_CHARS = 40  # longer words are scored one by one
UNKNOWN = 1e-7  # probability of a character that no piece covers
FOLDS, HELD_OUT = 4, 2
START = "▁"  # stands for the space before a word in the vocabulary
SLICE_CHARS = 2_000_000
CHARS_KEPT = 5_000_000  # in words whose scores are remembered
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def default_vocabulary(name: str = "piece_bpe_32k.model") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters, each with the mark of a word's start."""
    return [START + word for word in _WORD.findall((text or "").lower())]


@lru_cache(maxsize=2)
def piece_numbers(path: str) -> dict[str, int]:
    """The vocabulary's pieces, numbered from 0."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_byte(i) and not model.is_control(i))
    return {piece: i for i, piece in enumerate(pieces)}


class PieceLookup:
    """Finds vocabulary pieces in many words at once, by a rolling hash of their characters."""

    def __init__(self, path: str):
        pieces = piece_numbers(path)
        hashes = np.zeros(len(pieces), np.uint64)
        lengths = np.array([len(p) for p in pieces])
        self.longest = int(lengths.max())
        codes = self._codes(list(pieces), self.longest)
        for at in range(self.longest):
            hashes = np.where(lengths > at, self._step(hashes, codes[:, at]), hashes)
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], np.arange(len(pieces))[order]
        self.count = len(pieces)
        self.possible = np.zeros(1 << 19, bool)  # by the hash's leading bits: rules out most strings at once
        self.possible[hashes >> np.uint64(45)] = True

    @staticmethod
    def _codes(words: Sequence[str], width: int) -> np.ndarray:
        return np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)

    @staticmethod
    def _step(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return (hashes + codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ (hashes >> np.uint64(29))

    def spans(self, words: Sequence[str], width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(end, length, rows of ``words``, piece) for all pieces in words of ``width`` characters, by ascending end."""
        codes = self._codes(words, width)
        running: list[np.ndarray] = []  # hashes of what starts at each earlier character
        for end in range(1, width + 1):
            running.append(np.zeros(len(words), np.uint64))
            running = running[-self.longest :]
            running = [self._step(h, codes[:, end - 1]) for h in running]
            for length, hashes in enumerate(reversed(running), 1):
                rows = np.flatnonzero(self.possible[hashes >> np.uint64(45)])
                at = np.minimum(np.searchsorted(self.hashes, hashes[rows]), self.count - 1)
                same = self.hashes[at] == hashes[rows]
                if same.any():
                    yield end, length, rows[same], self.numbers[at[same]]


@lru_cache(maxsize=2)
def piece_lookup(path: str) -> PieceLookup:
    return PieceLookup(path)


def pieces_by_end(word: str, path: str) -> Iterator[list[tuple[int, int]]]:
    """For each character of one word, (length, piece) of all pieces that end there."""
    numbers, longest = piece_numbers(path), piece_lookup(path).longest
    for end in range(1, len(word) + 1):
        found = ((length, numbers.get(word[end - length : end])) for length in range(1, min(end, longest) + 1))
        yield [(length, piece) for length, piece in found if piece is not None]


def long_word_score(word: str, weights: np.ndarray, path: str) -> np.ndarray:
    """As ``word_scores`` for one word of any length; sums are scaled on the way, as they would shrink to 0."""
    longest = piece_lookup(path).longest
    recent, score = deque([np.ones(weights.shape[1])], longest), np.zeros(weights.shape[1])
    for end, pieces in enumerate(pieces_by_end(word, path), 1):
        reached = recent[-1] * UNKNOWN
        for length, piece in pieces:
            reached += recent[-length] * weights[piece]
        recent.append(reached)
        if end % longest == 0:
            score += np.log(reached)
            recent = deque((earlier / reached for earlier in recent), longest)
    return score + np.log(recent[-1])


def word_scores(words: Sequence[str], weights: np.ndarray, path: str) -> np.ndarray:
    """Log probability of each word per language; ``weights`` holds a probability per piece and language."""
    out = np.zeros((len(words), weights.shape[1]))
    lengths = np.array([len(word) for word in words])
    for row in np.flatnonzero(lengths > WORD_CHARS).tolist():
        out[row] = long_word_score(words[row], weights, path)
    for width in np.unique(lengths[lengths <= WORD_CHARS]).tolist():
        rows = np.flatnonzero(lengths == width)
        reached = np.zeros((width + 1, len(rows), weights.shape[1]))
        reached[0] = 1
        last = 0
        for end, length, found, pieces in piece_lookup(path).spans([words[r] for r in rows], width):
            for skipped in range(last + 1, end + 1):
                reached[skipped] += reached[skipped - 1] * UNKNOWN
            last = end
            reached[end, found] += reached[end - length, found] * weights[pieces]
        for skipped in range(last + 1, width + 1):
            reached[skipped] += reached[skipped - 1] * UNKNOWN
        out[rows] = np.log(reached[width])
    return out


class LanguageModel:
    """Piece probabilities per language."""

    def __init__(self, languages: list[str], counts: np.ndarray, vocabulary: str):
        self.languages, self.vocabulary = languages, vocabulary
        smoothed = counts + 0.1
        self.weights = smoothed / smoothed.sum(axis=0)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # rows of ``scores``
        self.known_chars = 0
        self.scores = np.empty((0, len(self.languages)))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "known_chars": 0, "scores": self.scores[:0].copy()}

    def predict(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        """(language, probability) of each text; ``und`` and 0 for a text without letters."""
        counted = [Counter(words_of(text)) for text in texts]
        if self.known_chars > CHARS_KEPT:
            self._forget()
        new = list({word for words in counted for word in words} - self.known.keys())
        self.scores = np.concatenate([self.scores, word_scores(new, self.weights, self.vocabulary)])
        self.known.update(zip(new, range(len(self.known), len(self.scores)), strict=True))
        self.known_chars += sum(map(len, new))
        out = []
        for words in counted:
            if not words or not self.languages:
                out.append(("und", 0.0))
                continue
            rows = np.fromiter(map(self.known.__getitem__, words), int, len(words))
            total = np.fromiter(words.values(), float, len(words)) @ self.scores[rows]
            best = int(total.argmax())
            out.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return out


def fit_languages(docs: DataFrame, vocabulary: str, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the vocabulary's pieces in all texts of ``docs`` with a language.

    Each task sums the pieces of its own rows, so what is gathered per
    language is bounded by the vocabulary. Every place where a piece occurs in
    a word counts, whichever way the word may be cut.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, totals = piece_lookup(vocabulary), {}
        for batch in batches:
            words: dict[str, Counter] = {}
            for language, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words.setdefault(language, Counter()).update(words_of(content.as_py()))
            for language, counted in words.items():
                total = totals.setdefault(language, np.zeros(lookup.count))
                by_width: dict[int, list[str]] = {}
                for word in counted:
                    by_width.setdefault(len(word), []).append(word)
                for width, group in by_width.items():
                    if width > WORD_CHARS:
                        for word in group:
                            found = [piece for pieces in pieces_by_end(word, vocabulary) for _, piece in pieces]
                            total += np.bincount(found, minlength=lookup.count) * counted[word]
                        continue
                    times = np.array([counted[word] for word in group], float)
                    for _, _, rows, pieces in lookup.spans(group, width):
                        total += np.bincount(pieces, times[rows], minlength=lookup.count)
        for language, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(used)), pa.array(used), pa.array(total[used])], ["lang", "piece", "times"]
            )

    known = docs.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string"), F.col(text).cast("string"))
    counts = known.mapInArrow(count, "lang string, piece long, times double").groupBy("lang", "piece").agg(F.sum("times").alias("times"))
    # One row per language and used piece: bounded by the vocabulary.
    found = counts.toPandas()
    languages = sorted(found["lang"].unique())
    table = np.zeros((len(piece_numbers(vocabulary)), len(languages)))
    table[found["piece"], pd.Categorical(found["lang"], languages).codes] = found["times"]
    return LanguageModel(languages, table, vocabulary)


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every row; null texts and texts without letters are ``und`` with score 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, at = batch.column(1), 0
            while at < batch.num_rows:
                taken, chars = [], 0
                while at + len(taken) < batch.num_rows and chars < SLICE_CHARS:
                    taken.append(texts[at + len(taken)].as_py())
                    chars += len(taken[-1] or "")
                found, scores = zip(*model.predict(taken), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(taken)), pa.array(found), pa.array(scores)], ["doc_id", "lang_pred", "score"]
                )
                at += len(taken)

    columns = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return columns.mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, by models that never saw the held-out quarter."""
    docs = read_raw(spark, source_dir, "documents")
    held_out = F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False))
    model = fit_languages(docs.where(~held_out), default_vocabulary())
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
