"""Vectorized tokenization of Arrow string batches, avoiding per-word Python loops in tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ASCII = np.arange(256, dtype=np.uint32).clip(max=127).view("U1")


class WordBatch:
    """Dictionary-encoded tokens of a batch: token i is `vocabulary[codes[i]]`, from the text at index `rows[i]`.

    Tokenization matches `text.words`, or `text.terms` if `digits` is set. Texts must not be null.
    """

    def __init__(self, texts: pa.Array, digits: bool = False):
        is_word_char = np.strings.isalnum if digits else np.strings.isalpha
        segments, is_word, text_starts = _split_texts(texts, is_word_char)
        raw_words = segments.filter(is_word).dictionary_encode()
        lowercase_words = _lower(raw_words.dictionary).dictionary_encode()
        self.vocabulary = lowercase_words.dictionary
        self.codes = lowercase_words.indices.to_numpy().astype(np.int64)[
            raw_words.indices
        ]
        self.rows = np.arange(len(texts)).repeat(np.diff(text_starts))[is_word]

    def frequencies(self, group_ids: np.ndarray) -> np.ndarray:
        """Return each token's frequency within its group of texts. `group_ids` has one entry per text."""
        keys = (
            pa.array(group_ids[self.rows] * len(self.vocabulary) + self.codes)
            .dictionary_encode()
            .indices.to_numpy()
        )
        return np.bincount(keys)[keys]


def as_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list. Equivalent to `to_pylist`, but ten times as fast."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def _split_texts(
    texts: pa.Array, is_word_char: np.ufunc
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words and separators. Return the segments, a word mask and each text's segment offset."""
    text_offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(texts), dtype=np.int64)]
    )
    utf8_bytes = np.frombuffer(pa.concat_arrays([texts]).buffers()[2], np.uint8)[
        : text_offsets[-1]
    ]
    in_word = is_word_char(_ASCII).take(utf8_bytes)
    # Every byte of a multi-byte UTF-8 character is >= 0x80, and only its leading byte is >= 0xC0.
    multibyte_indices = np.flatnonzero(utf8_bytes >= 0x80)
    characters = np.frombuffer(
        utf8_bytes[multibyte_indices].tobytes().decode().encode("utf-32-le"), "<U1"
    )
    in_word[multibyte_indices] = is_word_char(characters)[
        np.cumsum(utf8_bytes[multibyte_indices] >= 0xC0) - 1
    ]

    is_boundary = np.diff(in_word, prepend=False, append=False)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(utf8_bytes)
    )
    return segments, in_word[boundaries[:-1]], np.searchsorted(boundaries, text_offsets)


def _lower(words: pa.Array) -> pa.Array:
    """Lowercase words as Spark does. Arrow's one-to-one case mapping differs for dotted İ and word-final Σ."""
    needs_special_casing = pc.match_substring_regex(words, "[İΣ]")
    replacements = pa.array(
        map(str.lower, as_strings(words.filter(needs_special_casing))), words.type
    )
    return pc.replace_with_mask(
        pc.utf8_lower(words), needs_special_casing, replacements
    )
