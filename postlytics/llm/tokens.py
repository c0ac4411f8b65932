"""Byte-pair encoding of whole texts through a table of distinct words.

A byte-level BPE tokenizer never merges across the words that its split pattern
makes, so a text's ids are the ids of its words, one after another.  Each task
splits its texts into words, looks every distinct word up in a table, encodes
only the words that the table lacks, and joins the ids back by position.
Decoding joins each id with its piece of bytes.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlytics.llm.arrays import chunks, frugal, ranges, span_hashes, text_buffer

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Distinct words that a task keeps; beyond it the table starts anew, which changes no result.
TABLE_WORDS = 1 << 20

_LETTER, _NUMBER, _OTHER, _SPACE = 1, 2, 3, 4


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, as published with GPT-2."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _vocabulary(path: str) -> tuple[dict[bytes, int], dict[bytes, int]]:
    """Ids by piece of bytes: those that merges make, and the special ones."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    alphabet = _byte_alphabet()
    special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
    return {bytes(alphabet[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece.encode() not in special}, special


class PieceTable:
    """The bytes that each id stands for."""

    def __init__(self, path: str):
        ordinary, special = _vocabulary(path)
        pieces = {i: piece for piece, i in (ordinary | special).items()}
        self._data = np.frombuffer(b"".join(pieces.get(i, b"") for i in range(max(pieces) + 1)), np.uint8)
        self._len = np.array([len(pieces.get(i, b"")) for i in range(max(pieces) + 1)], np.int32)
        self._at = np.cumsum(self._len) - self._len

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts whose ids stand end to end in ``ids``."""
        size = self._len[ids]
        data = self._data[ranges(self._at[ids], size)]
        total = np.concatenate([[0], np.cumsum(size)])
        offsets = total[np.concatenate([[0], np.cumsum(counts)])].astype(np.int64)
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


class WordTable:
    """Encodes texts with one tokenizer; keeps the ids of the words seen so far."""

    def __init__(self, path: str):
        ordinary, self.special = _vocabulary(path)
        self._pre = Tokenizer.from_file(path).pre_tokenizer
        self._bpe = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ordinary, special_tokens={})._core_bpe
        self._kind = np.zeros(0x110000, np.uint8)
        self._learn_kinds(np.arange(128))
        self.forget()

    def forget(self) -> None:
        """Drop the words seen so far, so that an idle worker holds no memory for them."""
        self._keys = np.zeros(0, np.uint64)
        self._at = self._len = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn_kinds(self, codes: np.ndarray) -> None:
        """Ask the tokenizer's own splitter whether characters are letters, numbers, white space or others."""
        for code in codes.tolist():
            char = chr(code)
            spans = [span for _, span in self._pre.pre_tokenize_str(f"a{char}1!")]
            if char == " " or self._pre.pre_tokenize_str(f"{char}!")[0][1] == (0, 1) and spans[0] == (0, 1) and spans[1] == (1, 2):
                self._kind[code] = _SPACE
            else:
                self._kind[code] = _LETTER if spans[0] == (0, 2) else _NUMBER if spans[1] == (1, 3) else _OTHER

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """The kind of the character to which each byte belongs."""
        kinds = self._kind[data]
        lead = np.flatnonzero(data >= 0xC0)
        if len(lead):
            padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
            first = padded[lead]
            size = 2 + (first >= 0xE0) + (first >= 0xF0)
            code = first & (0x7F >> size)
            for k in (1, 2, 3):
                code = np.where(size > k, code << 6 | padded[lead + k] & 0x3F, code)
            seen = np.unique(code)
            self._learn_kinds(seen[self._kind[seen] == 0])
            own = self._kind[code]
            for k in range(4):
                kinds[lead[size > k] + k] = own[size > k]
        return kinds

    def split(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where each word of the texts starts in ``data``, in order, by the tokenizer's split pattern."""
        n = len(data)
        kinds = self._kinds(data)
        parts = np.zeros(n + 1, bool)
        parts[offsets] = True
        raw, whole = data.tobytes(), []
        for token in self.special:
            at = raw.find(token)
            while at >= 0:
                if not parts[at + 1:at + len(token)].any():
                    parts[[at, at + len(token)]] = True
                    whole.append(slice(at + 1, at + len(token)))
                at = raw.find(token, at + len(token))
        start = parts.copy()
        start[1:n] |= kinds[1:] != kinds[:-1]
        start[n] = True
        runs = np.flatnonzero(start)
        begin, end = runs[:-1], runs[1:]
        kind = kinds[begin]
        # the last white-space character before a word stands alone, or joins the word if it is a space
        space = (kind == _SPACE) & ~parts[end]
        last = end[space] - 1
        for _ in range(3):
            last = np.where((data[last] & 0xC0) == 0x80, last - 1, last)
        start[last] = True
        start[end[space][data[last] == 0x20]] = False
        # 's 't 'm 'd 're 've 'll after a lone apostrophe
        quote = (kind == _OTHER) & (end - begin == 1) & (data[begin] == ord("'")) & start[begin] & ~parts[end]
        quote = np.flatnonzero(quote[:-1]) if len(quote) else np.zeros(0, np.int64)
        letters, stop = begin[quote + 1] if len(quote) else quote, end[quote + 1] if len(quote) else quote
        one = np.isin(data[letters], np.frombuffer(b"stmd", np.uint8))
        follow = data[np.minimum(letters + 1, n - 1)]
        pair = data[letters].astype(np.int64) << 8 | follow
        two = np.isin(pair, [int.from_bytes(x, "big") for x in (b"re", b"ve", b"ll")]) & (letters + 1 < stop)
        start[letters[one | two]] = False
        start[letters[one] + 1] = True
        start[letters[two] + 2] = True
        for inside in whole:
            start[inside] = False
        return np.flatnonzero(start[:n])

    def _look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each word in the table; words that it lacks are encoded and added."""
        distinct, first, place = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._keys) + len(distinct) > TABLE_WORDS:
            self.forget()
        at = np.searchsorted(self._keys, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self._keys)
        new[inside] = self._keys[at[inside]] != distinct[inside]
        if new.any():
            raw = data.tobytes()
            words = [raw[s:e] for s, e in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            ids = [[self.special[w]] if w in self.special else self._bpe.encode_single_piece(w) for w in words]
            length = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for x in ids for i in x), np.uint32, int(length.sum()))
            begin = np.cumsum(length) - length + len(self._ids)
            self._keys = np.insert(self._keys, at[new], distinct[new])
            self._at = np.insert(self._at, at[new], begin)
            self._len = np.insert(self._len, at[new], length)
            self._ids = np.concatenate([self._ids, flat])
            at = np.searchsorted(self._keys, distinct)
        return at[place]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For neighbouring texts at a time: their ids end to end, and the number of ids of each text."""
        data, offsets = text_buffer(texts)
        for a, b in chunks(np.diff(offsets)):
            part, own = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            starts = self.split(part, own)
            row = self._look_up(part, starts, np.append(starts[1:], len(part)))
            sizes = self._len[row]
            ids = self._ids[ranges(self._at[row], sizes)]
            total = np.concatenate([[0], np.cumsum(sizes)])
            yield ids, np.diff(total[np.searchsorted(starts, own)])


@lru_cache(maxsize=2)
def word_table(path: str) -> WordTable:
    """One table per tokenizer and Python worker."""
    return WordTable(path)


@lru_cache(maxsize=2)
def piece_table(path: str) -> PieceTable:
    return PieceTable(path)


def encode_text(text: Column | str, tokenizer: str | None = None) -> Column:
    """The ids of a whole text as little-endian unsigned 32-bit numbers; null and empty texts give none."""
    path = tokenizer or default_tokenizer()

    @F.arrow_udf("binary")
    @frugal
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = word_table(path)
        for texts in batches:
            done = []
            for ids, counts in table.encode(texts):
                offsets = np.concatenate([[0], np.cumsum(counts) * 4]).astype(np.int32)
                done.append(pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]))
            yield pa.concat_arrays(done) if done else pa.array([], pa.binary())
        table.forget()

    return encode(text)


def decode_ids(ids: Column | str, tokenizer: str | None = None) -> Column:
    """The text that ids from ``encode_text`` stand for; bytes that are no UTF-8 become U+FFFD."""
    path = tokenizer or default_tokenizer()

    @F.arrow_udf("string")
    @frugal
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            data, offsets = text_buffer(column)
            done = []
            for a, b in chunks(np.diff(offsets)):
                part = np.frombuffer(data[offsets[a]:offsets[b]].tobytes(), "<u4")
                texts = piece_table(path).decode(part, np.diff(offsets[a:b + 1]) // 4)
                try:
                    done.append(texts.cast(pa.large_string()).cast(pa.string()))
                except pa.ArrowInvalid:
                    done.append(pa.array([t.as_py().decode("utf-8", "replace") for t in texts], pa.string()))
            yield pa.concat_arrays(done) if done else pa.array([], pa.string())

    return decode(ids)
