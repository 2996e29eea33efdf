"""Ids joined from pieces equal those of one call to the tokenizer."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlake.llm import tokens


@pytest.mark.parametrize("stretch", [tokens.STRETCH, 30])
def test_ids_equal_encoding_whole_texts(monkeypatch, stretch):
    monkeypatch.setattr(tokens, "STRETCH", stretch)
    monkeypatch.setattr(tokens, "PIECES_KEPT", 500)
    # Made-up texts of signs that tokenizers treat in different ways.
    draw = random.Random(4)
    signs = [*"ab Z9 ²½_'st  \n\t\r\x85\x1c .,é中一ि́😀", "<|endoftext|>", "'ll", "'re", " the"]
    texts = [None, "", *("".join(draw.choice(signs) for _ in range(draw.randrange(60))) for _ in range(5000))]
    library = Tokenizer.from_file(tokens.default_tokenizer())
    encoder = tokens.TextEncoder(tokens.default_tokenizer())
    for at in range(0, len(texts), 500):
        for text, ids in zip(texts[at : at + 500], encoder.encode(texts[at : at + 500], 2), strict=False):
            assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 2], text
