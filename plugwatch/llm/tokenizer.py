"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

Each distinct run between white space is cut into words and encoded once per task.
The symbols of many words lie in one flat array.  A round looks every pair of
neighbours up in the sorted pair keys by binary search and merges, in every
word at once, the pair of the lowest rank; a word without a known pair is done.

Vocabularies are read from a ``tokenizers`` JSON file of the kind that marks
word ends: NFC, lower case, a split pattern whose matches are the words, and
byte letters.  Other kinds are refused.  Code points newer than the installed
Unicode tables may be classed otherwise than by that library.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugwatch.llm.store import table

VOCABULARY_FILE = "word_bpe_49k.json"
# Words with more symbols are merged pair by pair: a round costs as much as
# the word is long, and a long word needs very many.
LONG_WORD = 2000
# Texts of about this many characters are encoded together.
BLOCK_CHARS = 4 << 20
# Symbols of encoded words that a task remembers before it starts afresh.
REMEMBERED_SYMBOLS = 8 << 20
_NONE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next free one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {b: chr(b) for b in printable}
    for b in range(256):
        letters.setdefault(b, chr(0x100 + len(letters) - len(printable)))
    return [letters[b] for b in range(256)]


class Merges:
    """Ranked merges of symbol pairs, as arrays sorted by pair."""

    def __init__(self, pairs: np.ndarray, products: np.ndarray):
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks, self.products = keys[order], order, products
        # All places of a pair can be merged at once unless its product begins
        # a pair of lower rank, which would come before the next place.
        first_use = np.full(int(max(pairs.max(), products.max())) + 1, _NONE)
        np.minimum.at(first_use, pairs.ravel(), np.repeat(np.arange(len(pairs)), 2))
        self.at_once = first_use[products] > np.arange(len(pairs))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.ranks[place], _NONE)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merged symbols of many words; ``word`` numbers the word of each symbol, in order."""
        done = []
        while len(symbols):
            ranks = np.full(len(symbols), _NONE)
            ranks[:-1] = self.pair_ranks(symbols[:-1], symbols[1:])
            last = np.append(word[1:] != word[:-1], True)
            ranks[last] = _NONE
            starts = np.append(0, np.flatnonzero(last)[:-1] + 1)
            lengths = np.diff(np.append(starts, len(symbols)))
            best = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            unfinished = best < _NONE
            done.append((symbols[~unfinished], word[~unfinished]))
            chosen = np.flatnonzero(unfinished & (ranks == best))
            # Of overlapping places (a a a) every other one is merged, from the left.
            begins = np.append(True, np.diff(chosen) > 1)[:len(chosen)]
            chosen = chosen[(chosen - np.maximum.accumulate(np.where(begins, chosen, 0))) % 2 == 0]
            leftmost = np.append(True, word[chosen[1:]] != word[chosen[:-1]])[:len(chosen)]
            chosen = chosen[leftmost | self.at_once[best[chosen]]]
            symbols[chosen] = self.products[best[chosen]]
            unfinished[chosen + 1] = False
            symbols, word = symbols[unfinished], word[unfinished]
        symbols, word = (np.concatenate(part) for part in zip(*done)) if done else (symbols, word)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The same for one long word, with the waiting pairs in a heap."""
        at = symbols.tolist()
        after, before = list(range(1, len(at) + 1)), list(range(-1, len(at) - 1))
        ranks = self.pair_ranks(symbols[:-1], symbols[1:])
        waiting = [(r, i) for i, r in enumerate(ranks.tolist()) if r < _NONE]
        heapq.heapify(waiting)
        known = dict(zip(self.keys.tolist(), self.ranks.tolist()))
        while waiting:
            rank, i = heapq.heappop(waiting)
            j = after[i]
            if at[i] < 0 or j >= len(at) or known.get(at[i] << 32 | at[j]) != rank:
                continue  # one of its symbols was merged meanwhile
            at[i], at[j], after[i] = int(self.products[rank]), -1, after[j]
            if after[i] < len(at):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(at):
                    new = known.get(at[k] << 32 | at[after[k]])
                    if new is not None:
                        heapq.heappush(waiting, (new, k))
        return np.array([s for s in at if s >= 0], dtype=np.int64)


class Tokenizer:
    """Encodes texts with a vocabulary given as the text of its JSON file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        steps = [s["type"] for s in parts["normalizer"]["normalizers"]]
        split, letters = parts["pre_tokenizer"]["pretokenizers"]
        if (model["type"] != "BPE" or model["end_of_word_suffix"] is None or model["unk_token"]
                or steps != ["NFC", "Replace", "Lowercase"] or not split["invert"]
                or letters["type"] != "ByteLevel" or parts["decoder"]):
            raise ValueError("only BPE vocabularies with word ends, NFC and lower case can be read")
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = Merges(np.array([[ids[a], ids[b]] for a, b in pairs], dtype=np.int64),
                             np.array([ids[a + b] for a, b in pairs], dtype=np.int64))
        alphabet = byte_letters()
        self.inner = np.array([ids[c] for c in alphabet], dtype=np.int64)
        self.final = np.array([ids[c + suffix] for c in alphabet], dtype=np.int64)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.marks = regex.compile(f"({'|'.join(map(regex.escape, self.special)) or '(?!)'})")
        # White space as Unicode defines it; Python also counts four control characters.
        self.pattern = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.space = regex.compile(r"\p{White_Space}+")
        self.tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.symbols = np.zeros(0, dtype=np.uint32)
        self.bounds = np.zeros(1, dtype=np.int64)

    def _runs(self, text: str) -> list[str]:
        """The runs between white space; no word or special token crosses it."""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return [run for run in self.space.split(text) if run]
        return text.split()

    def _words(self, run: str) -> list[str]:
        # A final capital sigma becomes the ordinary small one, as letters are lowered one by one.
        return self.pattern.findall(unicodedata.normalize("NFC", run).replace("Σ", "σ").lower())

    def _learn(self, runs: list[str]) -> None:
        """Encode new runs and remember their ids."""
        words, owners, special = [], [], {}
        for i, run in enumerate(runs):
            for k, part in enumerate(self.marks.split(run) if "<" in run else (run,)):
                if k % 2:  # a special token: one placeholder symbol, replaced below
                    special[len(words)] = self.special[part]
                found = ["."] if k % 2 else self._words(part)
                words += found
                owners += [i] * len(found)
        coded = [w.encode() for w in words]
        lengths = np.array([len(c) for c in coded], dtype=np.int64)
        data = np.frombuffer(b"".join(coded), np.uint8)
        symbols, ends = self.inner[data], np.cumsum(lengths)
        symbols[ends - 1] = self.final[data[ends - 1]]
        for i, token in special.items():
            symbols[ends[i] - 1] = token
        word = np.repeat(np.arange(len(words)), lengths)
        long = np.flatnonzero(lengths > LONG_WORD)
        short = lengths[word] <= LONG_WORD
        merged = [self.merges.merge(symbols[short], word[short])]
        for i in long:
            alone = self.merges.merge_long(symbols[ends[i] - lengths[i]:ends[i]])
            merged.append((alone, np.full(len(alone), i)))
        symbols, word = (np.concatenate(part) for part in zip(*merged))
        if len(long):
            order = np.argsort(word, kind="stable")
            symbols, word = symbols[order], word[order]
        sizes = np.bincount(np.array(owners, dtype=np.int64)[word], minlength=len(runs))
        self.index.update(zip(runs, range(len(self.index), len(self.index) + len(runs))))
        self.symbols = np.concatenate([self.symbols, symbols.astype(np.uint32)])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(token ids of all texts, where each text's ids begin and the last ones end)."""
        if len(self.symbols) > REMEMBERED_SYMBOLS:
            self._forget()
        split = [self._runs(t) for t in texts]
        new = set().union(*split).difference(self.index)
        if new:
            self._learn(list(new))
        counts = np.array([len(runs) for runs in split], dtype=np.int64)
        which = np.fromiter(map(self.index.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        begins, lengths = self.bounds[which], self.bounds[which + 1] - self.bounds[which]
        ends = np.append(0, np.cumsum(lengths))
        ids = self.symbols[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], lengths)]
        return ids, ends[np.append(0, np.cumsum(counts))]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own texts, joined by spaces, special tokens included."""
        return " ".join([self.tokens[i] for i in ids.tolist()])


def encode_texts(texts: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``id_col`` and ``ids`` (unsigned 32-bit integers, little-endian, as binary).

    Special tokens written in a text are encoded as such; none are added.
    Null and empty texts, and texts of white space alone, have no ids.  Nulls
    and repeats in ``id_col`` are kept; other columns are not read.
    """
    shared = texts.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(shared.value)
        for batch in batches:
            column = batch.column("text")
            sizes = np.cumsum(np.maximum(1, pa.compute.utf8_length(column.fill_null("")).to_numpy(False)))
            row = 0
            while row < len(batch):
                end = max(row + 1, int(np.searchsorted(sizes, (sizes[row - 1] if row else 0) + BLOCK_CHARS)))
                part = column.slice(row, end - row).fill_null("").to_pylist()
                ids, bounds = tokenizer.encode(part)
                packed = pa.Array.from_buffers(pa.binary(), len(part), [
                    None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.record_batch({"id": batch.column("id").slice(row, len(part)), "ids": packed})
                row = end

    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {id_type}, ids binary").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, definition: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the text of its token ids (null counts as none)."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(shared.value)
        for batch in batches:
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                texts = [tokenizer.decode(np.frombuffer(ids or b"", "<u4")) for ids in part.column(ids_col).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{columns}, decoded string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digests of each document's token ids, and of the text decoded from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        definition = file.read()
    encoded = encode_texts(table(spark, tables_dir, "documents"), definition)
    return decode_ids(encoded, definition).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
