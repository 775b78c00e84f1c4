"""Encoding against the ``tokenizers`` library with the same vocabulary file."""

from __future__ import annotations

import hashlib
import os
import random
import unicodedata

import numpy as np
import pytest

from plugwatch.llm.tokenizer import VOCABULARY_FILE, Tokenizer, decode_ids, document_tokens, encode_texts

tokenizers = pytest.importorskip("tokenizers")

# Made up for the test: special tokens inside texts, control characters, combining marks.
ODD = ["", " ", "\x1c\x1da \x85b", "<|endoftext|>x<|endoftext|", "a<|startoftext|>b", "ΑΣ ΑΣ", "é İI", "!!!! 'S it'd",
       "a" * 39, "a" * 5001, "é" * 3001, "12٣ 漢字かな"]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, VOCABULARY_FILE)


@pytest.fixture(scope="module")
def definition(path):
    with open(path, encoding="utf-8") as file:
        return file.read()


def _differences(texts, path, definition):
    library, own = tokenizers.Tokenizer.from_file(path), Tokenizer(definition)
    ids, bounds = own.encode(texts)
    for i, (text, want) in enumerate(zip(texts, library.encode_batch(texts, add_special_tokens=False))):
        found = ids[bounds[i]:bounds[i + 1]]
        if found.tolist() != want.ids or own.decode(found) != library.decode(want.ids, skip_special_tokens=False):
            yield text


def test_ids_and_texts_equal_the_librarys(path, definition):
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choices("aabbeinst '.", k=draw.randrange(60))) for _ in range(3000)]
    texts += ["".join(draw.choices("abehinorst", k=n)) for n in (1999, 2500, 20_000)]
    texts += [f"A{chr(c)}b {chr(c)}{chr(c)}" for c in range(1, 0x3100) if unicodedata.category(chr(c)) != "Cn"]
    assert list(_differences(texts, path, definition)) == []


def test_merges_out_of_order():
    """A product that begins a pair of lower rank is merged on before the next place of its own pair."""
    from plugwatch.llm.tokenizer import Merges
    # ranks: 0 (4 0) -> 5, 1 (0 1) -> 4; the word 0 1 0 1 gives 4 0 1, then 5 1
    merges = Merges(np.array([[4, 0], [0, 1]]), np.array([5, 4]))
    assert merges.merge(np.array([0, 1, 0, 1]), np.zeros(4, int))[0].tolist() == [5, 1]
    assert merges.merge_long(np.array([0, 1, 0, 1])).tolist() == [5, 1]


def test_documents(spark, tables_small, path):
    library = tokenizers.Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables_small}/documents.parquet").collect()}
    found = document_tokens(spark, tables_small).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_odd_rows(spark, definition):
    rows = spark.createDataFrame([(1, "a cat", 7), (1, "a cat", 8), (None, None, 9), (2, "", 10)], "id long, text string, ids long")
    found = decode_ids(encode_texts(rows, definition, "id"), definition).collect()
    assert sorted(((r.id, r.decoded) for r in found), key=str) == [
        (1, "a</w> cat</w>"), (1, "a</w> cat</w>"), (2, ""), (None, "")]
    assert encode_texts(rows.limit(0), definition, "id").count() == 0
