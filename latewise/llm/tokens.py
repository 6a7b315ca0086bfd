"""Token ids of whole texts by a ``tokenizers`` vocabulary file.

White space and signs after letters separate most texts into parts that the
vocabulary encodes independently. Arrow splits a block of texts, numbers its
different parts and puts their ids together, so each part is looked up once in
a block. Each worker process remembers the ids of the parts it has met; the ids
equal those of the whole text.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import TYPE_CHECKING, Any

import numpy as np

if TYPE_CHECKING:
    import pyarrow as pa

# Parts in one generation of a worker's memory, which keeps two, and the characters of the longest
# one remembered: texts without spaces are long parts that hardly repeat.
REMEMBERED_PARTS = 500_000
REMEMBERED_LENGTH = 64
# Parts in a generation of an encoder's memory, and bytes of the texts encoded together. Both trade memory for time.
ENCODER_PARTS = 300_000
BLOCK_BYTES = 2_000_000
_MARK = "\0"
# Letters that need no normalisation but lower case, of one letter each.
_LATIN = "[A-Za-zÀ-ÖØ-öø-įı-ɏ]"
_LATIN_WORD = re.compile(_LATIN + "+")
# Signs that never belong to the word before them, as an apostrophe may.
_SIGN_AFTER_LETTER = f"({_LATIN})([!-&(-/:-@\\[-`{{-~])"
# Up to two white space characters before a word are encoded one by one, longer runs and those at the end together.
_WHITE = r"[\t-\r\x1c-\x20\x{85}\pZ]"
_LONG_SPACE = f"{_WHITE}{{2}}(?:{_WHITE}|$)"
_BEFORE_WORD = re.compile(r"(?= \S)")
# Byte-level vocabularies write the bytes that are not visible Latin-1 characters as the characters from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARS = {b: 0x100 + i for i, b in enumerate(b for b in range(0x100) if b not in _VISIBLE)}
_SPACE = chr(BYTE_CHARS[0x20])


class Remembered(dict):
    """Results of ``learn`` by part. When a generation is full, only parts met again survive the next."""

    def __init__(self, learn: Callable[[str], Any], limit: int = REMEMBERED_PARTS):
        self._learn, self._limit, self._older = learn, limit, {}

    def __missing__(self, part: str) -> Any:
        value = self._older.get(part)
        if value is None:
            value = self._learn(part)
        if len(part) > REMEMBERED_LENGTH:
            return value
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        self[part] = value
        return value


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder for ``path`` that the tasks of a worker process share."""
    return TextEncoder(path)


def forget_encoders() -> None:
    """Free what this worker process remembers of the texts that earlier jobs encoded."""
    if text_encoder.cache_info().currsize:
        text_encoder.cache_clear()
        gc.collect()  # an encoder refers to itself


class TextEncoder:
    """Encodes texts without special tokens added, truncation or padding."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self._special = [t["content"] for t in settings["added_tokens"]]
        splitter, model = settings["pre_tokenizer"] or {}, settings["model"]
        steps = [s["type"] for s in (settings["normalizer"] or {}).get("normalizers", [])]
        byte_level = splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
        word_level = (
            [s["type"] for s in splitter.get("pretokenizers", [])] == ["Split", "ByteLevel"]
            and splitter["pretokenizers"][0]["behavior"] == "Removed"
            and steps == ["NFC", "Replace", "Lowercase"]
        )
        # Only these two ways of splitting are known to keep parts independent.
        self._in_parts = model["type"] == "BPE" and not model["dropout"] and (byte_level and not steps or word_level)
        self._byte_level, self._fold = byte_level, str if byte_level else str.lower
        self._known = Remembered(self._learn, ENCODER_PARTS)

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()

    def _learn(self, part: str) -> bytes:
        letters = part.removeprefix(" ")
        if not (letters.isalpha() and (letters.isascii() or _LATIN_WORD.fullmatch(letters))):
            return self._encode(part)
        word = self._fold(letters)
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_CHARS)
        tokens = self._model.tokenize(_SPACE + word if len(letters) < len(part) else word)
        return array(self.dtype.char, [token.id for token in tokens]).tobytes()

    def _marked(self, text: str, long_space: bool) -> str | None:
        """``text`` with marks between its parts; None if it must be encoded whole."""
        if not self._in_parts or _MARK in text or any(s in text for s in self._special):
            return None
        if not self._byte_level:  # white space has no ids
            return text.replace("\n", _MARK).replace(" ", _MARK)
        if long_space:
            return _BEFORE_WORD.sub(_MARK, text)
        return text.replace("\n", f"{_MARK}\n{_MARK}").replace(" ", f"{_MARK} ")

    def _block(self, texts: pa.Array) -> Iterator[np.ndarray]:
        import pyarrow as pa
        import pyarrow.compute as pc

        texts = texts.fill_null("")
        whole, long_space = texts.to_pylist(), pc.match_substring_regex(texts, _LONG_SPACE).to_pylist()
        marked = pa.array(map(self._marked, whole, long_space), pa.large_string())
        marked = pc.replace_substring_regex(marked, _SIGN_AFTER_LETTER, rf"\1{_MARK}\2")
        parts = pc.split_pattern(marked, _MARK)
        numbered = parts.values.dictionary_encode()
        known = map(self._known.__getitem__, numbered.dictionary.to_numpy(zero_copy_only=False))
        joined = pa.array(known, pa.large_binary()).take(numbered.indices)
        ids = np.frombuffer(joined.buffers()[2] or b"", self.dtype)
        ends = np.append(0, np.cumsum(pc.binary_length(joined)) // self.dtype.itemsize)[parts.offsets]
        for text, in_parts, start, end in zip(whole, marked.is_valid().to_pylist(), ends, ends[1:]):
            yield ids[start:end] if in_parts else np.frombuffer(self._encode(text), self.dtype)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text; none for a missing or empty one."""
        import pyarrow.compute as pc

        block = np.cumsum(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64) // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
        for first, last in zip(cuts, cuts[1:]):
            yield from self._block(texts[first:last])

    def ids(self, text: str | None) -> np.ndarray:
        """The token ids of one text."""
        import pyarrow as pa

        return next(self.encode(pa.array([text], pa.string())))
