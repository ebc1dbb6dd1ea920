"""Locate the public tokenizer files. They are read on the driver and shipped to the executors with the job."""

import os
from pathlib import Path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at `path`, or `default_name` in the TOKENIZER_DIR directory if no path is given."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a vocabulary, or set TOKENIZER_DIR to a folder that holds {default_name}"
        )
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()
