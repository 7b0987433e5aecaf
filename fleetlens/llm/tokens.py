"""Token ids of whole texts, from a byte-level BPE file of the ``tokenizers`` library.

Such a BPE never merges across the white space that starts the next word,
nor from letters into punctuation, so a text is encoded as its words (each
with the white space before it) and marks one after the other.  Words
repeat; their ids are kept in a table of fixed size, and only words that
are not in it go through the tokenizer.  The result equals encoding the
whole text at once.
"""

from __future__ import annotations

import os
import re

import numpy as np

from fleetlens.llm.texts import span_hashes

_SLOTS = 1 << 21
_POOL_IDS = 1 << 24

#: Classes of bytes, as bits of a translation table.
_BLANK, _VISIBLE, _LETTER, _MARK, _C2, _C3, _E1_TO_E3, _MAYBE_END_OF_BLANK = (1 << k for k in range(8))


def _byte_class(b: int) -> int:
    """Marks end a run of letters; the apostrophe may open a contraction and the bar is part of special tokens."""
    is_ascii, c = b < 0x80, chr(b)
    return (
        _BLANK * (b in (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D))
        | _VISIBLE * (b > 0x20 and b != 0x7F)
        | _LETTER * (is_ascii and c.isalpha())
        | _MARK * (0x21 <= b < 0x7F and not c.isalnum() and c not in "'|")
        | _C2 * (b == 0xC2)
        | _C3 * (b == 0xC3)
        | _E1_TO_E3 * (b in (0xE1, 0xE2, 0xE3))
        | _MAYBE_END_OF_BLANK * (b in (0x85, 0xA0))
    )


_CLASSES = bytes(map(_byte_class, range(256)))

#: A word of Latin letters with at most one space before it: one piece for the BPE.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4\xc5][\x80-\xbf])+")


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if visible, else the next from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(visible)]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + k) for k, b in enumerate(others)}


def default_tokenizer() -> str:
    """Path of the byte-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_pieces() -> str:
    """Path of the SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where units begin: each text, each ASCII blank after a character that is surely not blank, each mark after a letter.

    Some blanks outside ASCII begin with the bytes C2, E1, E2 or E3.  After a
    character that might be one of them no unit begins, which only makes a
    longer unit.
    """
    begins = np.zeros(len(data), bool)
    if len(data) > 3:
        kind = np.frombuffer(data.tobytes().translate(_CLASSES), np.uint8)
        here, before, two, three = kind[3:], kind[2:-1], kind[1:-2], kind[:-3]
        after_blank = (before & _MAYBE_END_OF_BLANK != 0) & (two & _C2 != 0)
        after_blank |= (three & _E1_TO_E3 != 0) & (data[2:-1] >= 0x80)
        letter = (before & _LETTER != 0) | (two & _C3 != 0) & (data[2:-1] != 0x97) & (data[2:-1] != 0xB7)
        begins[3:] = (here & _BLANK != 0) & (before & _VISIBLE != 0) & ~after_blank | (here & _MARK != 0) & letter
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


class WordCachedEncoder:
    """Encodes slices of texts; keeps the ids of up to about two million words between calls."""

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._model = self._tokenizer.model
        self._characters = _byte_characters()
        self.dtype = np.dtype("<u2") if self._tokenizer.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        self._pool = np.zeros(_POOL_IDS, self.dtype)
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(_SLOTS, np.uint64)
        self._at = np.zeros(_SLOTS, np.int32)
        self._counts = np.zeros(_SLOTS, np.int32)
        self._used = 0

    def _word_ids(self, unit: bytes) -> list[int]:
        if _PLAIN_WORD.fullmatch(unit):
            return [t.id for t in self._model.tokenize(unit.decode("latin-1").translate(self._characters))]
        return self._tokenizer.encode(unit.decode("utf-8"), add_special_tokens=False).ids

    def _ids_of(self, units: list[bytes]) -> list[list[int]]:
        return [self._word_ids(unit) for unit in units]

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _unit_starts(data, offsets)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in ``data``, and the offset of each text's first id (one more at the end)."""
        starts = self._starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data, starts, ends)
        slots = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        missing = np.flatnonzero(self._keys[slots] != hashes)
        at, counts = self._at[slots], self._counts[slots]
        if len(missing):
            _, first, where = np.unique(hashes[missing], return_index=True, return_inverse=True)
            chosen = missing[first]
            raw = data.tobytes()
            ids = self._ids_of([raw[s:e] for s, e in zip(starts[chosen].tolist(), ends[chosen].tolist(), strict=True)])
            new_counts = np.fromiter(map(len, ids), np.int32, len(ids))
            flat = np.array([t for x in ids for t in x], self.dtype)
            if self._used + len(flat) > len(self._pool):
                self._clear()
                if len(data) > len(self._pool):
                    self._pool = np.zeros(2 * len(data), self.dtype)
                return self.encode(data, offsets)
            new_at = (self._used + np.cumsum(new_counts) - new_counts).astype(np.int32)
            self._pool[self._used : self._used + len(flat)] = flat
            self._used += len(flat)
            kept = slots[chosen]
            self._keys[kept], self._at[kept], self._counts[kept] = hashes[chosen], new_at, new_counts
            at[missing], counts[missing] = new_at[where], new_counts[where]
        before = np.zeros(len(counts) + 1, np.int64)
        np.cumsum(counts, out=before[1:])
        position = np.arange(before[-1]) + np.repeat(at - before[:-1], counts)
        return self._pool[position], before[np.searchsorted(starts, offsets, "left")]


_encoders: dict[str, WordCachedEncoder] = {}


def encoder(tokenizer_path: str) -> WordCachedEncoder:
    """The encoder of this Python process for a tokenizer file."""
    if tokenizer_path not in _encoders:
        _encoders[tokenizer_path] = WordCachedEncoder(tokenizer_path)
    return _encoders[tokenizer_path]
