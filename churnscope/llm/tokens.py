"""Encoding texts with a public tokenizer, fast: each distinct word is encoded once per worker."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from churnscope.llm.common import text_blocks, word_hashes

MAX_WORDS = 3_000_000

# A text may be cut in front of "space, visible character", on either side of a
# line feed between visible characters, and between a letter and punctuation.
# Lead bytes of characters that may
# be white space count as invisible.
_VISIBLE = np.arange(256) > 32
_VISIBLE[[127, 0xC2, 0xE1, 0xE2, 0xE3]] = False
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_PUNCTUATION = (np.arange(256) > 32) & (np.arange(256) < 127) & ~_LETTER
_PUNCTUATION[48:58] = False
_MARK = "\n\x01\n"


class WordEncoder:
    """Ids of whole texts, equal to ``Tokenizer.encode(text, add_special_tokens=False).ids``.

    For byte-level BPE vocabularies whose words take in one space in front of
    them, or none; their word boundaries include every cut made here. Words
    are known by a 64-bit hash; up to ``MAX_WORDS`` are remembered.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self.vocabulary = self._tokenizer.get_vocab_size()
        mark = self._ids(_MARK)
        self._side, self._mark = len(mark) // 2, mark[len(mark) // 2]
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._starts, self._lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._pool = np.zeros(0, np.uint32)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words: plain ones in one text, kept apart by a mark, the rest one by one."""
        plain = np.array([w.strip(" ").isprintable() and " " not in w[1:] and len(w.split()) == 1 for w in words], bool)
        joined = self._ids(_MARK.join(w for w, p in zip(words, plain) if p))
        marks = np.flatnonzero(joined == self._mark)
        odd = [self._ids(w) for w, p in zip(words, plain) if not p]
        starts, lengths = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        if plain.any():
            starts[plain] = np.append(0, marks + self._side + 1)
            lengths[plain] = np.append(marks - self._side, len(joined)) - starts[plain]
        lengths[~plain] = [len(ids) for ids in odd]
        starts[~plain] = len(joined) + np.cumsum(lengths[~plain]) - lengths[~plain]
        where = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, where, hashes)
        self._starts = np.insert(self._starts, where, starts + len(self._pool))
        self._lengths = np.insert(self._lengths, where, lengths)
        self._pool = np.concatenate((self._pool, joined, *odd))

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        visible = _VISIBLE[data]
        after = np.append(visible[1:], False)
        before = np.insert(visible[:-1], 0, False)
        feed = (data == 10) & before & after
        cut = ((data == 32) & after) | feed
        cut[1:] |= feed[:-1] | (_LETTER[data[:-1]] & _PUNCTUATION[data[1:]])
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes, first, word = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._hashes) > MAX_WORDS:
            self._forget()
        at = np.minimum(np.searchsorted(self._hashes, hashes), max(0, len(self._hashes) - 1))
        new = self._hashes[at] != hashes if len(self._hashes) else np.ones(len(hashes), bool)
        if new.any():
            text = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self._learn(hashes[new], [text[a:b].decode() for a, b in spans])
        at = np.searchsorted(self._hashes, hashes)[word]
        lengths = self._lengths[at]
        total = np.concatenate(([0], np.cumsum(lengths)))
        ids = self._pool[np.repeat(self._starts[at] - total[:-1], lengths) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, ids, offsets of each row's ids) for runs of rows; null counts as empty."""
        for row, data, offsets in text_blocks(texts):
            if len(data):
                yield row, *self._encode(data, offsets)
            else:
                yield row, np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
