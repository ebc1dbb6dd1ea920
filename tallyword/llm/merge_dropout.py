"""SentencePiece encoding with seeded merge dropout (BPE-dropout), and decoding.

Dropping merges exposes a model to many segmentations of the same word. Dropout is hash-based rather than random, so
task retries and reruns produce the same ids. Use a different seed for each epoch.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64
from pyspark.sql.types import BinaryType, StructType

from tallyword.llm.arrays import slice_by_weight
from tallyword.llm.piece_merging import PieceCodec
from tallyword.llm.steps import Columns, map_batches, map_texts
from tallyword.llm.vocabularies import PIECE_MODEL, read_vocabulary

_CHUNK_BYTES = _IDS_AT_ONCE = 1 << 18


def encode_pieces(
    documents: DataFrame,
    dropout: float = 0.1,
    seed: int = 0,
    model_path: str | None = None,
) -> DataFrame:
    """Encode each row as (doc_id, ids, lossless), skipping each candidate merge with probability `dropout`.

    `lossless` is true if the ids decode back to the original text. Without dropout, the ids match the SentencePiece
    library's, except that a literal U+2581 (the whitespace marker) uses byte fallback so it does not decode to a space.

    Null text yields null ids, and empty text an empty array. Long texts are merged in chunks, which does not affect
    the ids and limits worker memory to about 20 bytes per character. Dropout depends on the seed, doc_id and position
    in the text, so duplicate rows get the same ids. A null doc_id is treated like any other value. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1")
    model = documents.sparkSession.sparkContext.broadcast(
        read_vocabulary(model_path, PIECE_MODEL)
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        codec = _get_codec(model.value)
        texts = batch["text"]
        ids = codec.encode(texts, batch["key"].to_numpy(), dropout)
        return {
            "ids": pa.ListArray.from_arrays(
                ids.offsets, ids.values, mask=texts.is_null()
            ),
            "lossless": pc.equal(
                codec.decode(ids), texts.fill_null("").cast(pa.large_binary())
            ),
        }

    input_cols = ["text", xxhash64(lit(seed), "doc_id").alias("key")]
    return map_texts(
        documents,
        encode_batch,
        "ids array<int>, lossless boolean",
        ["doc_id"],
        _CHUNK_BYTES,
        input_cols,
    )


def decode_pieces(
    encoded: DataFrame, model_path: str | None = None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode the `ids` column into `text`, passing through the `keep` columns. Null `ids` yield null text.

    Control and unknown ids produce no output. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = encoded.sparkSession.sparkContext.broadcast(
        read_vocabulary(model_path, PIECE_MODEL)
    )
    passthrough_cols = [name for name in keep if name.lower() != "text"]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in slice_by_weight(
                batch.columns[-1].value_lengths().fill_null(0).to_numpy(), _IDS_AT_ONCE
            ):
                *passthrough, ids = batch[chunk].columns
                texts = _get_codec(model.value).decode(ids)
                yield {
                    **dict(zip(passthrough_cols, passthrough)),
                    "text": pc.if_else(ids.is_valid(), texts, None),
                }

    schema = StructType(list(encoded.select(*passthrough_cols).schema)).add(
        "text", BinaryType()
    )
    decoded = map_batches(
        encoded.select(*passthrough_cols, "ids"), decode_batches, schema
    )
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


@lru_cache(1)
def _get_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)
