"""The whole pipeline on small made-up tables: which texts reach the packed sequences."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from lakeworks.llm.tokens import word_tokenizer
from tests.llm.conftest import LONG, sentence


def test_what_reaches_the_packed_sequences(spark, tmp_path):
    copies, passage = sentence(1, 200), sentence(2, 20)
    texts = {i: f"{sentence(100 + i, 30)}\n{LONG}" for i in range(6)}
    texts |= {10: copies, 11: copies.upper(), 12: f"{copies} tail", 20: f"{passage} and more", 30: "", 31: sentence(3, 9000)}
    rows = [(i, text, "en", "web", len(text)) for i, text in texts.items()] + [(40, None, None, None, None)]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, passage)], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    pieces = {}
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces.setdefault(row.doc_id, {})[row.piece] = row.ids
    expected = {i: text.replace(f"\n{LONG}", "") if i < 5 else text for i, text in texts.items() if i not in (11, 12, 20)} | {40: ""}
    tokenizer = Tokenizer.from_file(word_tokenizer())
    assert pieces.keys() == expected.keys()
    for i, parts in pieces.items():
        ids = np.frombuffer(b"".join(parts[piece] for piece in sorted(parts)), "<u4").tolist()
        assert ids == [*tokenizer.encode(expected[i], add_special_tokens=False).ids, 1]
