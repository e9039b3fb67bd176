"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tillworks.llm.text import byte_slices, concat_text_bytes

_MAX_CACHED_WORDS = 500_000
_WORDS_PER_CALL = 256

# Words the byte-level pre-tokenizer never splits: Latin letters with an optional leading space.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# The byte-level alphabet: printable bytes map to themselves, the rest to U+0100 onwards.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SYMBOL_OF_BYTE = np.arange(256, dtype="<u2")
_SYMBOL_OF_BYTE[_UNPRINTABLE] = 256 + np.arange(len(_UNPRINTABLE))
# This byte never occurs in UTF-8, so no BPE merge crosses it.
_DELIMITER = b"\xff"


class Encoder:
    """Produces the same ids as the tokenizer. Special tokens are never added or parsed from text.

    A plain byte-level tokenizer splits a text into words before applying merges. For such
    tokenizers, each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        vocabulary = tokenizer.get_vocab()
        delimiter = _DELIMITER.decode("latin-1")
        self.id_limit = max(vocabulary.values()) + 1
        self._by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
            and [token for token in vocabulary if delimiter in token] == [delimiter]
        )
        self._merger = Tokenizer(tokenizer.model)
        self._divider = vocabulary.get(delimiter)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if not self._by_word:
            return [
                np.array(_encode_text(self._tokenizer, text), np.uint32)
                for text in texts.to_pylist()
            ]
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        data, text_bounds = concat_text_bytes(texts, "")
        split_points = _find_safe_split_points(data, text_bounds)
        words = byte_slices(
            data, split_points[:-1], split_points[1:]
        ).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        per_text = pa.ListArray.from_arrays(
            np.searchsorted(split_points, text_bounds), encoded
        )
        return [
            np.frombuffer(ids, np.uint32)
            for ids in pc.binary_join(per_text, b"").to_pylist()
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``words``, packed as bytes."""
        word_bytes = words.to_numpy(zero_copy_only=False)
        packed = np.fromiter(map(self._known.get, word_bytes), object, len(word_bytes))
        uncached = np.flatnonzero(~packed.astype(bool))
        is_plain = pc.match_substring_regex(
            words.take(uncached).cast(pa.string()), _PLAIN_WORD_PATTERN
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        packed[uncached[is_plain]] = self._merge_only(word_bytes[uncached[is_plain]])
        for i in uncached[~is_plain]:
            packed[i] = np.array(
                _encode_text(self._tokenizer, word_bytes[i].decode()), np.uint32
            ).tobytes()
        self._known.update(zip(word_bytes[uncached], packed[uncached]))
        return pa.array(packed, pa.binary())

    def _merge_only(self, words: np.ndarray) -> np.ndarray:
        """Encode plain words with BPE merges only. Pre-tokenizing them is slow and a no-op."""
        chunks = (
            _DELIMITER.join([*batch, b""]) for batch in batched(words, _WORDS_PER_CALL)
        )
        symbols = (
            _SYMBOL_OF_BYTE[np.frombuffer(chunk, np.uint8)].tobytes()
            for chunk in chunks
        )
        encoded = (
            _encode_text(self._merger, chunk.decode("utf-16-le")) for chunk in symbols
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        ends = np.flatnonzero(ids == self._divider)
        starts = np.append(0, ends + 1)[:-1]
        packed = byte_slices(ids.tobytes(), starts * ids.itemsize, ends * ids.itemsize)
        return packed.to_numpy(zero_copy_only=False)


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _find_safe_split_points(data: bytes, text_bounds: np.ndarray) -> np.ndarray:
    """Return byte offsets where the pre-tokenizer always splits, regardless of context.

    It splits between a letter and an ASCII non-letter, before a space that follows non-whitespace,
    and after a line feed with non-whitespace on both sides.
    """
    codes = np.frombuffer(data, np.uint8)
    is_letter = (codes | 0x20) - ord("a") < 26
    is_ascii = codes < 0x80
    # Lead byte 0xC3 starts an accented letter, except for the multiplication and division signs.
    is_letter[1:] |= (codes[:-1] == 0xC3) & (codes[1:] | 0x20 != 0xB7)
    # Two-byte characters are never whitespace, except for some with lead byte 0xC2.
    is_two_byte_lead = (codes > 0xC2) & (codes < 0xE0)
    is_visible = (
        is_ascii & (codes > ord(" ")) | is_two_byte_lead | np.roll(is_two_byte_lead, 1)
    )
    is_split = np.zeros(len(codes) + 1, bool)
    is_split[1:-1] = is_letter[:-1] & is_ascii[1:] & ~is_letter[1:] | is_visible[
        :-1
    ] & (codes[1:] == ord(" "))
    is_split[2:-1] |= is_visible[:-2] & (codes[1:-1] == ord("\n")) & is_visible[2:]
    is_split[text_bounds] = True
    return np.flatnonzero(is_split)
