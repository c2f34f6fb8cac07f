"""Byte-level BPE encoding and decoding with a given tokenizer file.

Texts are split into words, and each distinct word is merged once. All new
words of a batch are merged side by side: in each step, every word applies the
earliest of its merge rules, so a batch takes as many steps as its longest word.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: How byte-level tokenizers split text into words.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLANK_AND_SPACE = regex.compile(r" \s")
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Characters of text that are split into words at a time, and most chunks of it remembered.
PIECE_CHARS, REMEMBERED = 1 << 20, 400_000
#: Most bytes of text and tokens remembered, since a text without blanks is one chunk.
REMEMBERED_BYTES = 64 << 20
#: Bytes up to which words are merged side by side.
SHORT_WORD = 64
WORD_END = b"\xff"  # no byte of UTF-8 text


def _byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in tokenizer files: visible
    Latin-1 characters for themselves, the others from U+0100 on."""
    shown = {b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encodes and decodes with the vocabulary and merges of a tokenizer file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        symbols = _byte_symbols()
        as_bytes = lambda token: bytes(symbols[c] for c in token)
        vocabulary = spec["model"]["vocab"]
        self.ids = {as_bytes(token): i for token, i in vocabulary.items()}
        self.merges = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.merges[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.added.items()}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.end = max(self.texts) + 2  # the number before it stands for the end of a word
        self.never = len(spec["model"]["merges"])
        self.first_ids = np.array([self.ids.get(bytes([b]), -1) for b in range(256)])
        self.first_ids[WORD_END[0]] = self.end - 1
        rules = sorted((left * self.end + right, rank, merged) for (left, right), (rank, merged) in self.merges.items())
        self.pairs, self.ranks = (np.array([rule[k] for rule in rules], np.int64) for k in (0, 1))
        self.results = np.zeros(self.never, np.int64)
        self.results[self.ranks] = [merged for _, _, merged in rules]
        self.pieces = pa.array([self.texts.get(i, b"") for i in range(self.end)], pa.large_binary())
        self.added_ids = {t: array("i", [i]).tobytes() for t, i in self.added.items()}
        self.chunks: dict[str, bytes] = {}
        self.held = 0  # bytes in chunks
        self.split = regex.compile(WORD).findall

    def _rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the rule that merges each pair of tokens, or ``len(self.merges)`` without one."""
        pairs = left * self.end + right
        place = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pairs, self.ranks[place], self.never)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The tokens of words by merging, as 32-bit numbers: the earliest rule first, then the leftmost place."""
        if not (words and self.merges):
            return [self.first_ids[list(w)].astype(np.int32).tobytes() for w in words]
        tokens = self.first_ids[np.frombuffer(WORD_END.join([b"", *words, b""]), np.uint8)]
        places = np.arange(len(tokens))
        after, before = places + 1, places - 1
        # A rule and its place in one number, so the least one of a word comes first. None reaches over the end of a word.
        rules = np.append(self._rules(tokens[:-1], tokens[1:]), self.never) << 32 | places
        starts = np.cumsum([1, *[len(w) + 1 for w in words[:-1]]])
        while len(best := (least := np.minimum.reduceat(rules, starts))[least < self.never << 32]):
            i = best & 0xFFFFFFFF
            merged = after[i]
            tokens[i], tokens[merged], rules[merged] = self.results[best >> 32], -1, self.never << 32
            after[i] = following = after[merged]
            before[following] = i
            for left, right in ((before[i], i), (i, following)):
                rules[left] = self._rules(tokens[left], tokens[right]) << 32 | left
        left = (tokens >= 0) & (tokens < self.end - 1)
        ends = 4 * np.cumsum(np.add.reduceat(left, starts, dtype=np.int64))
        data = tokens[left].astype(np.int32).tobytes()
        return [data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """The tokens of a word of any length from those of its bytes, with the places to merge in a queue."""
        last, rules = len(tokens), self.merges
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        queue = [(*rule, i, left, right) for i, (left, right) in enumerate(zip(tokens, tokens[1:])) if (rule := rules.get((left, right)))]
        queue = [(rank, i, merged, left, right) for rank, merged, i, left, right in queue]
        heapq.heapify(queue)
        while queue:
            _, i, merged, left, right = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != left or j >= last or tokens[j] != right:
                continue  # one of the two has changed since
            tokens[i], tokens[j] = merged, -1
            after[i] = k = after[j]
            if k < last:
                before[k] = i
            for h, k in ((before[i], i), (i, k)):
                if h >= 0 and k < last and (rule := rules.get((tokens[h], tokens[k]))):
                    heapq.heappush(queue, (rule[0], h, rule[1], tokens[h], tokens[k]))
        return [t for t in tokens if t >= 0]

    def _merge_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Each word with its tokens."""
        data = {w: w.encode() for w in words}
        short = [w for w, own in data.items() if len(own) <= SHORT_WORD]
        merged = dict(zip(short, self.merge([data[w] for w in short])))
        for word in data.keys() - merged.keys():
            merged[word] = array("i", self._merge_long(self.first_ids[list(data[word])].tolist())).tobytes()
        return merged

    def _learn_chunks(self, chunks: Iterable[str]) -> None:
        """Encode stretches of text that end where a word ends, unless they are remembered."""
        if self.held > REMEMBERED_BYTES or len(self.chunks) > REMEMBERED:
            self.chunks.clear()
            self.held = 0
        new = {c: self.split(c) for c in chunks if c not in self.chunks}
        merged = self._merge_words(set(chain.from_iterable(new.values())))
        for chunk, words in new.items():
            ids = self.chunks[chunk] = merged[words[0]] if len(words) == 1 else b"".join([merged[w] for w in words])
            self.held += len(chunk) + len(ids)

    def _chunks(self, text: str) -> list[str]:
        """A text without added tokens, cut where that can't change its words.

        A blank goes with the word after it, so text can be cut before each
        blank, unless more white space follows, which then belongs together.
        """
        if not text:
            return []
        if BLANK_AND_SPACE.search(text):
            return self.split(text)
        first, *others = text.split(" ")
        return [first, *[" " + c for c in others]]

    def encode(self, texts: list[str | None]) -> tuple[bytes, list[int]]:
        """The token ids of all texts in one row of 32-bit numbers, and where each text's ids end."""
        out, ends, end, waiting, chars = [], [], 0, [], 0
        for i, text in enumerate(texts, 1):
            parts = self.added_pattern.split(text or "") if self.added_pattern else [text or ""]
            waiting.append([[p] if k % 2 else self._chunks(p) for k, p in enumerate(parts)])
            chars += len(text or "")
            if chars > PIECE_CHARS or i == len(texts):
                self._learn_chunks(set(chain.from_iterable(part for parts in waiting for part in parts[::2])))
                for parts in waiting:
                    ids = b"".join([self.added_ids[part[0]] if k % 2 else b"".join(map(self.chunks.__getitem__, part))
                                    for k, part in enumerate(parts)])
                    out.append(ids)
                    end += len(ids) // 4
                    ends.append(end)
                waiting, chars = [], 0
        return b"".join(out), ends

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; see ``decode_rows``."""
        return self.decode_rows(np.array(ids, np.int64), np.array([len(ids)]))[0].as_py()

    def decode_rows(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts of rows of ids, whose ends are given. Bytes that are not UTF-8 become U+FFFD; unknown ids have no text."""
        pieces = self.pieces.take(pa.array(np.where((ids >= 0) & (ids < self.end), ids, self.end - 1)))
        _, places, data = pieces.buffers()
        bounds = np.frombuffer(places, np.int64)[np.append(0, ends)] if len(ids) else np.zeros(len(ends) + 1, np.int64)
        texts = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(bounds), data])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


_codecs: dict[str, BytePairCodec] = {}


def _codec(content: str) -> BytePairCodec:
    """One codec per Python worker, since it remembers words."""
    if content not in _codecs:
        _codecs.clear()
        _codecs[content] = BytePairCodec(content)
    return _codecs[content]


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file; by default that of ``TOKENIZER_FILE`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids of whole texts; none for a null or empty text. ``tokenizer`` is a tokenizer file's content."""
    @arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        flat, ends = _codec(tokenizer).encode(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(np.frombuffer(flat, np.int32), pa.int32()))

    return ids(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """The texts of token ids, added tokens included; empty for none or null."""
    @arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        return _codec(tokenizer).decode_rows(rows.flatten().to_numpy(zero_copy_only=False), ends)

    return texts(ids)
