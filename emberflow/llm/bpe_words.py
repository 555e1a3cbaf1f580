"""BPE ids of single words, so that a text is encoded by looking its words up.

Both kinds of BPE vocabulary used here split a text into pieces before merging, and never
across the place where white space follows something else. A text can therefore be cut there, and
every distinct word needs the tokenizer only once.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np

# Latin words with one leading space at most and no apostrophe can be cut further, between
# letters, digits and other characters; this brings "word," and "word." to one entry.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(f" ?[!-&(-;=-~{_LETTERS}]+")
_PIECES = re.compile(f" ?[{_LETTERS}]+| ?[0-9]+| ?[^ 0-9{_LETTERS}]+")
_WORD = re.compile(f"[{_LETTERS}]+")
_MOST_PIECES = 1 << 20
_AT_ONCE = 1000


class WordEncoder:
    """Encodes distinct words with a tokenizer file; ids come as little-endian bytes."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._pieces: dict[str, bytes] = {}
        # Some vocabularies mark the last id of each word.
        suffix, vocabulary = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self._last = np.zeros(max(vocabulary.values()) + 1, bool) if suffix else None
        if suffix:
            self._last[[i for piece, i in vocabulary.items() if piece.endswith(suffix)]] = True

    def encode(self, words: list[str]) -> list[bytes]:
        if len(self._pieces) > _MOST_PIECES:
            self._pieces.clear()
        cut = [_PIECES.findall(w) if _PLAIN.fullmatch(w) else [w] for w in words]
        known = self._pieces
        new = list({p for pieces in cut for p in pieces if p not in known})
        if self._last is not None:
            self._encode_joined([p for p in new if _WORD.fullmatch(p)])
            new = [p for p in new if p not in known]
        for piece, coded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            known[piece] = np.array(coded.ids, self.dtype).tobytes()
        return [known[c[0]] if len(c) == 1 else b"".join([known[p] for p in c]) for c in cut]

    def _encode_joined(self, words: list[str]) -> None:
        """Encode words of letters as texts of many words, which costs less than a text per word; the last id of each tells where it ends."""
        parts = [words[i : i + _AT_ONCE] for i in range(0, len(words), _AT_ONCE)]
        texts = self.tokenizer.encode_batch_fast([" ".join(p) for p in parts], add_special_tokens=False)
        for part, coded in zip(parts, texts, strict=True):
            ids = np.array(coded.ids, self.dtype)
            ends = ((np.flatnonzero(self._last[ids]) + 1) * self.dtype.itemsize).tolist()
            if len(ends) == len(part):  # else they are encoded one by one
                data = ids.tobytes()
                self._pieces.update(zip(part, [data[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True))


def shared_encoder(tokenizer_file: str) -> WordEncoder:
    """The process's encoder for this file, so that a task knows the pieces that earlier tasks have encoded."""
    return _encoder(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns)


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, changed: int) -> WordEncoder:
    return WordEncoder(tokenizer_file)
