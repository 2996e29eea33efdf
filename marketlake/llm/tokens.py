"""Token ids of whole texts, encoded once per distinct piece.

A byte-level tokenizer first cuts a text into pieces: runs of letters and
digits with the space before them, runs of other signs, white space. It encodes
each piece independently of its surroundings. Texts repeat most of their pieces:
:class:`TextEncoder` cuts at the same places, asks the tokenizer for each
distinct piece once and joins the stored ids. The result equals encoding the
whole text in one call, special tokens included.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

PIECES_KEPT = 1_000_000  # distinct pieces remembered between batches (about 250 MB); beyond it the memory starts afresh
PIECES_PER_CALL = 20_000
STRETCH = 2_000_000  # characters of a text that are cut into pieces at a time
ID_BYTES = 4
# English contractions, runs of letters and digits, of other signs, and white space, whose last space goes with what follows.
PIECE = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W_]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
WORD_START = re.compile(r"(?<=\S)(?= [^\W_])")
# Python counts these four as white space, the tokenizer does not.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stretches(text: str) -> Iterator[str]:
    """``text`` in parts of bounded length, which end where a word begins."""
    at = 0
    while len(text) - at > STRETCH and (cut := WORD_START.search(text, at + STRETCH)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with one byte-level tokenizer file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level vocabulary writes each byte as one character.
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.id_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        # Texts with one of these are encoded whole.
        self.exceptions = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()] + [*SEPARATORS]
        self.pieces: dict[str, bytes] = {}

    def _plain(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.asarray(one.ids, dtype="<u4").tobytes() for one in encoded]

    def _learn(self, pieces: set[str]) -> None:
        """Encode many words in one call and cut the ids where their bytes end; other pieces one by one."""
        words = [piece for piece in pieces if piece[0] == " " and piece[1:].isalnum()]
        for at in range(0, len(words), PIECES_PER_CALL):
            block = words[at : at + PIECES_PER_CALL]
            [ids] = self._plain(["".join(block)])
            ends = np.cumsum(self.id_bytes[np.frombuffer(ids, dtype="<u4")])
            word_ends = np.cumsum([len(word.encode()) for word in block])
            cuts = [0, *((np.searchsorted(ends, word_ends) + 1) * ID_BYTES).tolist()]
            self.pieces.update((word, ids[a:b]) for word, (a, b) in zip(block, pairwise(cuts), strict=True))
        others = list(pieces - self.pieces.keys())
        self.pieces.update(zip(others, self._plain(others), strict=True))

    def _by_piece(self, texts: Sequence[str]) -> list[bytes]:
        cut = [PIECE.findall(text) for text in texts]
        if len(self.pieces) > PIECES_KEPT:
            self.pieces.clear()
        self._learn(set(chain.from_iterable(cut)) - self.pieces.keys())
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in cut]

    def encode(self, texts: Sequence[str | None], end_id: int) -> list[bytes]:
        """The ids of each text followed by ``end_id``; a null text counts as empty."""
        end = np.asarray([end_id], dtype="<u4").tobytes()
        given = [text or "" for text in texts]
        whole = [any(exception in text for exception in self.exceptions) for text in given]
        usual = iter(self._by_piece([text for text, odd in zip(given, whole, strict=True) if not odd and len(text) <= STRETCH]))
        found = []
        for text, odd in zip(given, whole, strict=True):
            if odd:
                found.extend(self._plain([text]))
            elif len(text) <= STRETCH:
                found.append(next(usual))
            else:
                found.append(b"".join(self._by_piece([part])[0] for part in stretches(text)))
        return [ids + end for ids in found]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and file, so its memory serves all tasks of the worker."""
    return TextEncoder(path)


def encoded_rows(
    batches: Iterable[pa.RecordBatch], path: str, end_id: int, slice_chars: int = 2_000_000
) -> Iterator[tuple[int | None, bytes]]:
    """(key, ids) of each row of two-column batches, encoding about ``slice_chars`` characters at a time."""
    encoder = text_encoder(path)
    for batch in batches:
        keys, texts = batch.column(0), batch.column(1)
        at = 0
        while at < batch.num_rows:
            taken, chars = [], 0
            while at + len(taken) < batch.num_rows and chars < slice_chars:
                taken.append(texts[at + len(taken)].as_py())
                chars += len(taken[-1] or "")
            yield from zip(keys.slice(at, len(taken)).to_pylist(), encoder.encode(taken, end_id), strict=True)
            at += len(taken)
