"""Token counting for model inputs."""

import base64
import os
from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column

from tallyword.functions.python import batch_udf

# Maps each public vocabulary to its file name.
VOCABULARY_FILES = {
    "byte_bpe_50k": "byte_bpe_50k.tiktoken",
    "byte_bpe_multi_50k": "byte_bpe_multi_50k.tiktoken",
    "piece_bpe_32k": "piece_bpe_32k.model",
}

# Pre-tokenization pattern that splits text before byte-level BPE merges are applied.
_BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def count_tokens(text: Column, vocabulary: str, folder: str | None = None) -> Column:
    """Count the tokens in each full text, excluding start and end tokens. Special tokens are treated as plain text.

    `folder` must contain the vocabulary files on every executor; it defaults to the executor's TOKENIZER_DIR.
    """
    _get_vocabulary_file(vocabulary)
    return batch_udf(
        partial(tokens_in, vocabulary=vocabulary, folder=folder), "bigint"
    )(text)


def tokens_in(
    texts: Sequence[str], vocabulary: str, folder: str | None = None
) -> list[int]:
    """Return the number of tokens in each text."""
    return list(
        map(len, map(_load_encoder(_get_vocabulary_file(vocabulary), folder), texts))
    )


def _get_vocabulary_file(vocabulary: str) -> str:
    if vocabulary not in VOCABULARY_FILES:
        raise ValueError(
            f"unknown vocabulary {vocabulary!r}; choose from {sorted(VOCABULARY_FILES)}"
        )
    return VOCABULARY_FILES[vocabulary]


@cache
def _load_encoder(file_name: str, folder: str | None) -> Callable[[str], list[int]]:
    """Loaded once per Python worker. The tokenizer libraries are optional, so they are imported here."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)
    if file_name.endswith(".model"):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=path).encode

    import tiktoken

    with open(path, "rb") as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }
    encoding = tiktoken.Encoding(
        file_name, pat_str=_BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary
