"""Linear-time encoding and decoding with a SentencePiece byte-pair encoding (BPE) model.

Two tokens are *compatible* if applying BPE to their concatenated text yields the same two tokens. A sequence is
the encoding of its text if and only if all adjacent tokens are compatible (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). Each prefix therefore has one possible last token: the Aho-Corasick match
ending there that is compatible with the last token of the preceding prefix. The encoder fills a table of these
tokens from left to right, then backtracks through it to recover the ids.
"""

import math
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, lit, nullif, replace
from sentencepiece import SentencePieceProcessor

from ledgerloom.llm.batches import CachedWordMapper, build_binary_array, slice_by_bytes
from ledgerloom.llm.corpus import encode_utf8
from ledgerloom.llm.vocabulary import ID_BYTES, ID_TYPE, SPACE_MARK, Vocabulary

# Prefix table sentinel: the prefix is empty or ends in an out-of-vocabulary character.
_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 500_000
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_INVALID_BYTE = re.compile("[\udc80-\udcff]")
# Detects unsupported models: one that normalises text or is not BPE encodes this differently from our encoder.
_SAMPLE = (
    "  Internationalization ﬁt\tfor  ＵＴＦ-8:   Größenordnungen, unbelievablenesses\n"
)


class SentencePieceTokenizer:
    """Column functions for a SentencePiece model, which must use byte fallback and must not normalise text."""

    def __init__(self, model_path: str):
        self.vocabulary = Vocabulary.load(model_path)
        pieces = self.vocabulary.pieces
        has_all_characters = pieces.keys() >= set("".join(pieces))
        expected = SentencePieceProcessor(model_file=model_path).encode(_SAMPLE)
        if (
            not has_all_characters
            or PrefixTableEncoder(self.vocabulary).encode(f" {_SAMPLE}") != expected
        ):
            raise ValueError(f"{model_path} is not a plain BPE model")

    def encode(
        self, text: Column | str, *, begin: bool = True, end: bool = True
    ) -> Column:
        """Encode text as a binary value of packed ``ID_TYPE`` token ids, optionally adding the BOS and EOS ids.

        Null or empty text produces no content tokens. Merges with equal scores are applied leftmost first.
        """
        vocabulary = self.vocabulary
        bos_bytes = np.array([vocabulary.begin_id] * begin, ID_TYPE).tobytes()
        eos_bytes = np.array([vocabulary.end_id] * end, ID_TYPE).tobytes()

        @arrow_udf("binary")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = PrefixTableEncoder(vocabulary)
            word_mapper = CachedWordMapper(encoder.word_starts, encoder.encode_words)
            for texts in slice_by_bytes(batches):
                yield pa.array(
                    [
                        bos_bytes + ids + eos_bytes
                        for ids in word_mapper(texts).to_pylist()
                    ],
                    pa.binary(),
                )

        prefixed_text = concat(
            lit(" "), replace(nullif(text, lit("")), lit(SPACE_MARK), lit(" "))
        )
        return encode_pieces(encode_utf8(prefixed_text))

    def decode(self, ids: Column | str) -> Column:
        """Decode packed ids from :meth:`encode`. Return null if the input is null or any id is out of vocabulary.

        Control ids produce no text, and each invalid UTF-8 byte is replaced with U+FFFD.
        """
        vocabulary = self.vocabulary

        @arrow_udf("string")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(vocabulary)
            for batch in slice_by_bytes(batches):
                yield pa.array(map(decoder.decode, batch.to_pylist()), pa.string())

        return decode_pieces(ids)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )


class PrefixTableEncoder:
    """Per-task BPE encoder that caches compatibility checks for token pairs."""

    def __init__(self, vocabulary: Vocabulary):
        self._byte_ids = vocabulary.byte_ids
        self._size = len(vocabulary.scores)
        self._texts = {id_: piece for piece, id_ in vocabulary.pieces.items()}
        self._scores = {
            piece: vocabulary.scores[id_] for piece, id_ in vocabulary.pieces.items()
        }
        self._tested: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for piece, id_ in vocabulary.pieces.items():
            self._automaton.add_word(piece, (id_, len(piece)))
        self._automaton.make_automaton()
        self._inseparable = np.zeros((256, 256), bool)
        self._inseparable[:, _CONTINUATION_BYTES] = True
        for pair in {
            pair for piece in vocabulary.pieces for pair in pairwise(piece.encode())
        }:
            self._inseparable[pair] = True

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Mark guaranteed token boundaries: character starts whose (previous, current) byte pair is in no piece."""
        return ~self._inseparable[np.roll(data, 1), data]

    def encode_words(self, words: pa.Array) -> pa.Array:
        ids, offsets = [], [0]
        for word in words.to_pylist():
            ids += self.encode(_decode_utf8(word))
            offsets.append(len(ids))
        return build_binary_array(np.array(ids, ID_TYPE), ID_BYTES * np.array(offsets))

    def encode(self, text: str) -> list[int]:
        """Return token ids for text that uses plain spaces instead of ``SPACE_MARK`` and already has its leading space."""
        # ``last_tokens[i]`` is the last token of the prefix ending at character i. The extra slot (-1) is the empty prefix.
        last_tokens = array("i", [_NO_TOKEN]) * (len(text) + 1)
        pair_cache = self._tested
        vocab_size = self._size
        resolved_position = -1
        for position, (token, length) in self._automaton.iter(text):
            if position != resolved_position:
                previous_token = last_tokens[position - length]
                is_compatible = pair_cache.get(previous_token * vocab_size + token)
                if is_compatible or (
                    is_compatible is None and self._compatible(previous_token, token)
                ):
                    last_tokens[position], resolved_position = token, position

        ids, position = [], len(text) - 1
        while position >= 0:
            if (token := last_tokens[position]) == _NO_TOKEN:
                ids += (
                    self._byte_ids[byte] for byte in reversed(text[position].encode())
                )
                position -= 1
            else:
                ids.append(token)
                position -= len(self._texts[token])
        return ids[::-1]

    def _compatible(self, previous_token: int, token: int) -> bool:
        """Check whether merging the characters of both tokens, highest score first, reproduces the same tokens."""
        expected = [
            self._texts[id_] for id_ in (previous_token, token) if id_ != _NO_TOKEN
        ]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            position = scores.index(best_score)
            symbols[position : position + 2] = [
                symbols[position] + symbols[position + 1]
            ]
        if len(self._tested) >= _PAIR_CACHE_SIZE:
            self._tested.clear()
        is_compatible = self._tested[previous_token * self._size + token] = (
            symbols == expected
        )
        return is_compatible


class Decoder:
    """Per-task decoder that converts packed token ids to text."""

    def __init__(self, vocabulary: Vocabulary):
        vocab_size = len(vocabulary.scores)
        self._surfaces = np.full(vocab_size, b"", object)
        self._surfaces[list(vocabulary.pieces.values())] = [
            piece.encode() for piece in vocabulary.pieces
        ]
        self._surfaces[vocabulary.byte_ids] = [bytes([byte]) for byte in range(256)]
        self._surfaces[vocabulary.unknown_id] = vocabulary.unknown_text.encode()
        self._is_control = np.isin(np.arange(vocab_size), vocabulary.control_ids)
        self._opens_word = {
            id_ for piece, id_ in vocabulary.pieces.items() if piece.startswith(" ")
        }

    def decode(self, packed_ids: bytes | None) -> str | None:
        if packed_ids is None or len(packed_ids) % ID_BYTES:
            return None
        ids = np.frombuffer(packed_ids, ID_TYPE)
        if ids.max(initial=0) >= len(self._surfaces):
            return None
        is_control = self._is_control[ids]
        # A control id ends a run of bytes, even in the middle of a character.
        runs = pairwise([0, *np.flatnonzero(is_control).tolist(), len(ids)])
        token_bytes = self._surfaces[ids].tolist()
        text = "".join(
            _decode_utf8(b"".join(token_bytes[start:end])) for start, end in runs
        )
        # Strip the leading space added during encoding.
        return (
            text[1:] if text and ids[is_control.argmin()] in self._opens_word else text
        )
