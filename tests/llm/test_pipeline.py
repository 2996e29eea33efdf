"""The whole corpus pipeline on a small folder of tables: what must go is gone, the rest comes back as ids."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from marketlake.llm.tokens import default_tokenizer

WORDS = "sun moon river stone wind tree path light water road house field winter summer bread salt".split()


def test_documents_pass_all_stages(spark, tmp_path):
    # Made-up documents: good prose, junk, a copy, a benchmark passage and a password.
    draw = random.Random(3)

    def prose(n: int) -> str:
        return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ly", "er"]) for _ in range(n)).capitalize() + "."

    def junk() -> str:
        return "".join(draw.choice("$#@!%^&*<>{}|~") for _ in range(240))

    texts = {i: prose(60) if i % 3 else junk() for i in range(1, 400)}
    question = prose(15)
    texts |= {1000: texts[1], 1001: f"{prose(40)} {question} {prose(20)}", 1002: f"{prose(50)} password=hunter22hunter {prose(9)}"}
    rows = [(i, text, "en", "web", len(text)) for i, text in texts.items()]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i % 3 > 0), 0) for i in range(1, 400)], "doc_id long, quality int, toxic int"),
        "benchmark": ([("q1", question)], "item_id string, text string"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    packed = defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        packed[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    library = Tokenizer.from_file(default_tokenizer())
    kept = {i: library.decode([x for _, ids in sorted(pieces) for x in ids][:-1]) for i, pieces in packed.items()}
    assert 1 in kept and 1000 not in kept and 1001 not in kept
    good = [i for i in texts if i < 1000 and i % 3]
    assert len(kept.keys() & set(good)) > 0.95 * len(good)
    assert len(kept.keys() - set(good) - {1002}) < 0.05 * len(good)
    assert all(kept[i] == texts[i] for i in kept if i != 1002)
    assert 1002 in kept and "hunter22" not in kept[1002]
