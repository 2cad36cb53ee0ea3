"""Token ids from a byte-level BPE file of the tokenizers library, which is asked once per distinct word."""

import codecs
import json
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerloom.llm.batches import (
    CachedWordMapper,
    build_binary_array,
    flatten_binary_array,
)
from ledgerloom.llm.vocabulary import ID_BYTES, ID_TYPE

_WORDS_PER_CALL = 256
_PLAIN_WORDS_PER_TEXT = 32
# Latin letters behind an optional space, which the library's pattern never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# No valid UTF-8 has this byte, so it takes part in no merge and keeps neighbouring words apart.
_WORD_SEPARATOR = b"\xff"
# A byte-level vocabulary spells these bytes with the characters from 256 on, and all others as in Latin-1.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)
# The first bytes of all white space outside ASCII.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class ByteTokenizer:
    """A tokenizer's definition, which travels with the tasks that need it.

    The strings of added tokens in a text become those tokens, as they do in the library by default.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        parts = json.loads(self._definition)
        splitter = parts["pre_tokenizer"] or {}
        added = parts["added_tokens"]
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
        altering = [parts[name] for name in ("normalizer", "truncation", "padding")]
        altering += [
            token[flag]
            for token in added
            for flag in ("lstrip", "rstrip", "single_word")
        ]
        barriers = [
            token
            for token in parts["model"]["vocab"]
            if _ALPHABET[ord(_WORD_SEPARATOR)] in token
        ]
        if (
            not plain
            or splitter["add_prefix_space"]
            or any(altering)
            or barriers != [_bytes_to_unicode(_WORD_SEPARATOR)]
        ):
            raise ValueError(
                f"{path} is not a byte-level tokenizer that takes text as it is"
            )
        self._added = [token["content"].encode() for token in added]

    def encoder(self) -> CachedWordMapper:
        """A function from an array of valid UTF-8 texts to their ids, one binary value of ``ID_TYPE`` each."""
        return CachedWordMapper(
            self._word_starts,
            _WordEncoder(Tokenizer.from_str(self._definition), self._added),
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Places where the library's own pattern always splits: after letters, and at a space before a non-space."""
        letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
        visible = np.logical_and.reduce(
            [data > ord(" "), *(data != lead for lead in _UNICODE_SPACE_LEAD_BYTES)]
        )
        starts = np.roll(letter, 1) & ~letter & (data < 0x80)
        starts |= (data == ord(" ")) & np.roll(visible, -1)
        text = data.tobytes()
        for token in self._added:
            place = -1
            while (place := text.find(token, place + 1)) >= 0:
                # White space just before the token is split as if the text ended there.
                starts[max(place - 1, 0) : place + len(token)] = False
        return starts


class _WordEncoder:
    """The ids of each of a list of words. Plain words skip the library's splitting, which costs more than merging."""

    def __init__(self, tokenizer: Tokenizer, added: list[bytes]):
        self._tokenizer = tokenizer
        self._merger = Tokenizer(tokenizer.model)
        self._added = added
        self._barrier_id = tokenizer.token_to_id(_bytes_to_unicode(_WORD_SEPARATOR))
        # An ordinary token is spelled with one character per byte.
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(id_))
                for id_ in range(tokenizer.get_vocab_size())
            ]
        )
        for token in added:
            self._token_bytes[tokenizer.token_to_id(token.decode())] = len(token)

    def __call__(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string())
        plain = np.asarray(pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN))
        for token in self._added:
            plain &= ~np.asarray(pc.match_substring(texts, token))
        encoded = [
            self._merge(words.filter(plain)),
            self._split_and_merge(texts.filter(~plain)),
        ]
        return pa.concat_arrays(encoded).take(
            np.where(plain, np.cumsum(plain), plain.sum() + np.cumsum(~plain)) - 1
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(
            pc.binary_join_element_wise(words, b"", _WORD_SEPARATOR)
        )
        texts = (
            _bytes_to_unicode(part.tobytes())
            for part in np.split(data, offsets[::_PLAIN_WORDS_PER_TEXT])
        )
        encoded = (
            self._merger.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        barriers = np.flatnonzero(ids == self._barrier_id)
        return build_binary_array(
            np.delete(ids, barriers),
            ID_BYTES * np.append(0, barriers - np.arange(len(barriers))),
        )

    def _split_and_merge(self, words: pa.Array) -> pa.Array:
        calls = ([part] for part in batched(words.to_pylist(), _WORDS_PER_CALL))
        encoded = (
            self._tokenizer.encode_batch_fast(call, True, add_special_tokens=False)[
                0
            ].ids
            for call in calls
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), flatten_binary_array(words)[1], "right"
        )
        return build_binary_array(ids, ID_BYTES * ends)


def _bytes_to_unicode(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _ALPHABET)[0]
