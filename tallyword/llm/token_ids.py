"""Encode text to token ids with a `tokenizers` file, caching ids per word to avoid re-encoding repeats."""

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyword.functions.word_batch import as_strings
from tallyword.llm.arrays import lengths_to_offsets, slice_by_weight, sums
from tallyword.llm.texts import binary_array, list_array, to_utf8_buffers

_REMEMBERED_BYTES = 24 << 20
_BYTES_PER_CALL = 1 << 17
_BYTES_PER_STRING = 1 << 10

# The normalizers and split pattern of a tokenizer that lowercases text and drops whitespace.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_PLAIN_BYTES = bytes.maketrans(b"\t\n\r", b"   ").lower()
_SEPARATOR = "\x01"


class TextEncoder:
    """Produces the same ids as the underlying tokenizer, without adding or recognizing special tokens.

    Plain byte-level tokenizers and those that drop whitespace never merge across the space before a word.
    For these, texts are split at those spaces and only words missing from the worker's cache are encoded.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._drops_spaces = _drops_white_space(config)
        self._by_word = self._drops_spaces or _is_plain_byte_level(config)
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null texts have no tokens."""
        if not self._by_word:
            return self._encode_whole(texts.fill_null(""))
        data, text_offsets = to_utf8_buffers(texts)
        data, is_boundary = (
            _split_after_letters(data)
            if self._drops_spaces
            else _split_before_words(data)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), sums(
            ids.value_lengths().to_numpy(), np.searchsorted(word_offsets, text_offsets)
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        positions = pc.index_in(self._words, words)
        cached_idx = positions.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[cached_idx] = False
        # Words that start with a space and end with a visible ASCII character can be concatenated in any order.
        can_concat = pc.match_substring_regex(words, r"(?s)^ .*[!-~]$").to_numpy(
            zero_copy_only=False
        )
        concat_idx = np.flatnonzero(is_new & can_concat)
        single_idx = np.flatnonzero(is_new & ~can_concat)
        encode = self._encode_separated if self._drops_spaces else self._encode_chained
        new_ids = [
            encode(words.take(concat_idx)),
            list_array(*self._encode_whole(words.take(single_idx))),
        ]
        ids = pa.concat_arrays([self._ids.filter(positions.is_valid()), *new_ids])
        if self._words.nbytes + self._ids.nbytes < _REMEMBERED_BYTES:
            self._words = pa.concat_arrays(
                [self._words, words.take(concat_idx), words.take(single_idx)]
            )
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return ids.take(
            np.argsort(np.concatenate([cached_idx, concat_idx, single_idx]))
        )

    def _encode_chained(self, words: pa.Array) -> pa.Array:
        ids = self._encode_end_to_end(words)
        return list_array(
            ids,
            np.diff(
                np.searchsorted(
                    lengths_to_offsets(self._token_bytes[ids]),
                    to_utf8_buffers(words)[1],
                )
            ),
        )

    def _encode_separated(self, words: pa.Array) -> pa.Array:
        """Encode words with a separator marking the end of each, for when token lengths do not sum to the text length."""
        [separator_id], _ = self._encode_whole(pa.array([_SEPARATOR]))
        separator = pa.scalar(_SEPARATOR, words.type)
        space = pa.scalar(" ", words.type)
        ids = self._encode_end_to_end(
            pc.binary_join_element_wise(words, separator, space)
        )
        ends = np.flatnonzero(ids == separator_id)
        if len(ends) != len(words):
            return list_array(*self._encode_whole(words))
        return list_array(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)

    def _encode_end_to_end(self, words: pa.Array) -> np.ndarray:
        data, offsets = to_utf8_buffers(words)
        chunk_starts = [
            chunk.start
            for chunk in slice_by_weight(np.diff(offsets), _BYTES_PER_STRING)
        ]
        return self._encode_whole(
            binary_array(data, offsets[[*chunk_starts, len(words)]])
        )[0]

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, np.uint32)], []
        for chunk in slice_by_weight(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            strings = as_strings(texts[chunk].cast(pa.large_string()))
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            lengths += map(len, encoded)
        return np.concatenate(ids), np.array(lengths, np.int64)


@lru_cache(1)
def encoder_for(definition: bytes) -> TextEncoder:
    """Return this worker's cached encoder, which is reused across tasks."""
    return TextEncoder(definition)


def _split_before_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_visible = data - ord("!") <= ord("~") - ord("!")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    return data, is_boundary


def _split_after_letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark word boundaries, and normalize case and whitespace so variants of a word share one cache entry.

    A capital is preserved if a combining accent may follow it, because NFC composition is case-sensitive.
    """
    normalized = np.frombuffer(data.tobytes().translate(_PLAIN_BYTES), np.uint8).copy()
    is_letter = normalized - ord("a") < 26
    next_is_ascii = data[1:] < 0x80
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (normalized[1:] == ord(" ")) | (
        is_letter[:-1] & ~is_letter[1:] & next_is_ascii
    )
    maybe_accented = np.flatnonzero(is_letter[:-1] & ~next_is_ascii)
    normalized[maybe_accented] = data[maybe_accented]
    return normalized, is_boundary


def _is_plain_byte_level(definition: dict) -> bool:
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and expected.items() <= (definition["pre_tokenizer"] or {}).items()
        and all(token["special"] for token in definition["added_tokens"])
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    )


def _drops_white_space(definition: dict) -> bool:
    split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    expected_steps = [split, {"type": "ByteLevel", "add_prefix_space": False}]
    steps = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        len(steps) == len(expected_steps)
        and all(
            expected.items() <= step.items()
            for expected, step in zip(expected_steps, steps)
        )
        and definition["normalizer"]
        == {"type": "Sequence", "normalizers": _LOWERCASE_NORMALIZERS}
        and all(token["special"] for token in definition["added_tokens"])
        and not definition["model"].get("dropout")
    )
