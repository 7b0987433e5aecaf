"""Tokens with their lengths in bytes, for comparing tokenizers on the same text.

Texts are encoded with one space before them.  One tokenizer adds it by
itself, the other gets it as part of the text, so that both sides cover the
same bytes.
"""

from __future__ import annotations

import numpy as np
from fleetlens.llm.tokens import WordCachedEncoder

_SPACE = "▁"
_SPACE_BYTES = _SPACE.encode()


class ByteLevelTokens(WordCachedEncoder):
    """A byte-level BPE that reads special tokens inside texts as plain text."""

    def __init__(self, path: str):
        super().__init__(path)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        #: Bytes per token; every character of a byte-level entry stands for one.
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.lengths[i] = len(token)


class PieceTokens(WordCachedEncoder):
    """A SentencePiece BPE in whose pieces a space only follows other spaces, so that texts fall apart before spaces.

    ``unequal`` is the id given to words whose pieces do not have the word's bytes.
    """

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = self._model.get_piece_size()
        pieces = [self._model.id_to_piece(i) for i in range(count)]
        if any(_SPACE in p.lstrip(_SPACE) for p in pieces):
            raise ValueError(f"{path} has pieces that cross words")
        self._space = self._model.piece_to_id(_SPACE)
        self.unequal = count
        #: Bytes of text per piece; ``unequal`` and unknown pieces have none, which no text matches.
        self.lengths = np.zeros(count + 1, np.int64)
        for i, piece in enumerate(pieces):
            if not self._model.is_unknown(i):
                self.lengths[i] = 1 if self._model.is_byte(i) else len(piece.replace(_SPACE, " ").encode())
        self.dtype = np.dtype("<u2") if count < 1 << 16 else np.dtype("<u4")
        self._pool = np.zeros(1 << 24, self.dtype)
        self._clear()

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        blank = data == 0x20
        begins = blank.copy()
        begins[1:] &= ~blank[:-1]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(begins)

    def _ids_of(self, units: list[bytes]) -> list[list[int]]:
        # Every unit begins with a space, which the model adds again; it also takes its own mark for one.
        found = self._model.encode([unit[1:].decode("utf-8") for unit in units], num_threads=1)
        return [[self.unequal] if _SPACE_BYTES in unit else ids or [self._space] for unit, ids in zip(units, found, strict=True)]
