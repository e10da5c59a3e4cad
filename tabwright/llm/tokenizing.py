"""Tokenize text on the executors using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import string
import struct
from collections.abc import Container, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tabwright.operators.bounded import MAX_BROADCAST_BYTES, TooLargeError

REMEMBERED_WORD_BYTES = 16 << 20
# Latin, Greek and Cyrillic letters. No Unicode normalization form composes them with an adjacent letter.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PROBE_TEXT = "It's a  probe,\tof 12 words\n\n- more or less - für Σ. CamelCase?! "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON for broadcasting, disabling truncation, padding and offset-trimming post-processing."""
    if os.path.getsize(path) > MAX_BROADCAST_BYTES:
        raise TooLargeError(f"{path} is too large to be sent to the executors")
    config = json.loads(Path(path).read_text("utf-8"))
    return json.dumps(
        config | dict.fromkeys(("truncation", "padding", "post_processor"))
    )


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(tokenizer_json)


class TextEncoder:
    """Encodes each text in full, using 16-bit ids if the vocabulary and ``end_id`` fit and 32-bit ids otherwise."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._id_format = (
            "H" if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16 else "I"
        )
        self._end = self._pack([end_id])
        self.id_bytes = len(self._end)

    def _pack(self, ids: Sequence[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._id_format}", *ids)

    def _tokenize(self, text: bytes) -> bytes:
        (encoded,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return self._pack(encoded.ids)

    def _tokenize_all(self, texts: Sequence[bytes]) -> list[bytes]:
        return list(map(self._tokenize, texts))

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return each UTF-8 text's token ids followed by the end id, as little-endian integers of ``id_bytes`` each."""
        return [ids + self._end for ids in self._tokenize_all(texts)]


def _split_words(texts: Sequence[bytes], delimiters: Container[str]) -> pa.ListArray:
    """Split texts before each ASCII whitespace character, and between an ASCII letter and a following delimiter."""
    joined = b"".join(texts)
    starts = np.cumsum([0, *map(len, texts)])

    def char_mask(characters: Container[str]) -> np.ndarray:
        return np.frombuffer(
            joined.translate(bytes(chr(byte) in characters for byte in range(256))),
            bool,
        )

    is_boundary = np.append(char_mask(string.whitespace), True)
    is_boundary[1:-1] |= (
        char_mask(string.ascii_letters)[:-1] & char_mask(delimiters)[1:]
    )
    is_boundary[starts] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(joined)],
    )
    return pa.ListArray.from_arrays(offsets.searchsorted(starts), words)


class WordEncoder(TextEncoder):
    """A caching encoder that produces the same ids as :class:`TextEncoder`, ten times as fast.

    Requires a tokenizer that drops whitespace and splits letters from punctuation. Only words missing from this
    worker's cache are tokenized, and words made of plain letters go directly to the tokenizer's model. The cache
    has a fixed size limit and keeps the first words seen, which include the frequent ones.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        super().__init__(tokenizer_json, end_id)
        self._words = self._word_ids = pa.array([], pa.binary())
        self._spelling = {
            ord(letter): normalized
            for letter in _LETTERS
            if (normalized := self._spell(letter))
        }
        self._model, self._letters = self._tokenizer.model, frozenset(
            map(chr, self._spelling)
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._stops = set(string.punctuation).difference(*added_tokens)
        probes = [probe.encode() for probe in (_PROBE_TEXT, *added_tokens)]
        if self._tokenize_all(probes) != super()._tokenize_all(probes):
            raise ValueError("this tokenizer cannot be applied word by word")

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into the pieces passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def _spell(self, letter: str) -> str | None:
        """Return a letter's normalized form, or None if it depends on position or the letter splits a word."""
        normalized = "".join(self._pieces(letter))
        return (
            normalized
            if self._pieces("a".join(letter * 3)) == ["a".join([normalized] * 3)]
            else None
        )

    def _tokenize_word(self, word: bytes) -> bytes:
        letters = word.lstrip().decode(errors="replace")
        if not self._letters.issuperset(letters):
            return self._tokenize(word)
        return self._pack(
            [
                token.id
                for token in self._model.tokenize(letters.translate(self._spelling))
            ]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the distinct ``words``, tokenizing any cache misses.

        The hash table is built on ``words`` and probed with the cached words, since the cache is much larger.
        """
        matches = pc.index_in(self._words, words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = pa.array(
            map(self._tokenize_word, new_words.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        word_ids = pa.concat_arrays([self._word_ids, new_ids])
        if self._words.nbytes + new_words.nbytes <= REMEMBERED_WORD_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(indices)

    def _tokenize_all(self, texts: Sequence[bytes]) -> list[bytes]:
        words = _split_words(texts, self._stops)
        encoded = words.values.dictionary_encode()
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, self._look_up(encoded.dictionary).take(encoded.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()
