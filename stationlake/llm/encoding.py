"""Tokenize and detokenize documents without a shuffle. Only the codec is broadcast to the executors."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.arrays import (
    to_arrow_lists,
    to_arrow_strings,
    from_arrow_lists,
    from_arrow_strings,
)
from stationlake.llm.bpe import BytePairCodec
from stationlake.llm.tasks import annotate, broadcast_model

# Each distinct word is encoded once per chunk, so larger chunks save work, but memory use is about 30x the chunk size.
ENCODING_CHUNK_BYTES = 3 << 20

_ID_BYTES = 4
_DECODE_BATCH_SIZE = 512


def encode_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    *,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` for each document's full text. Null or empty texts have no tokens.

    ``packed`` stores the ids as little-endian unsigned 32-bit integers in one binary value, the layout that
    training code memory-maps. ``with_decoded`` adds ``decoded``, the round-tripped text, which shows where
    tokenization is lossy. Each row is encoded independently, regardless of its id.
    """
    broadcast_codec = broadcast_model(docs.sparkSession, codec)

    def encode(chunk: pa.RecordBatch) -> list:
        ids = broadcast_codec.value.encode(chunk["text"])
        columns = [ids.value_lengths(), _pack(ids) if packed else ids]
        return (
            [*columns, broadcast_codec.value.decode(ids)] if with_decoded else columns
        )

    token_schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return annotate(
        docs,
        encode,
        f"{token_schema}, decoded string" if with_decoded else token_schema,
        ENCODING_CHUNK_BYTES,
    )


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode packed or array ``token_ids`` into ``decoded``. Nulls become empty strings; unknown ids are skipped."""
    broadcast_codec = broadcast_model(encoded.sparkSession, codec)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = _unpack(batch) if pa.types.is_binary(batch.type) else batch
            for start in range(0, len(ids), _DECODE_BATCH_SIZE):
                yield broadcast_codec.value.decode(ids.slice(start, _DECODE_BATCH_SIZE))

    return encoded.withColumn("decoded", decode("token_ids"))


def _pack(ids: pa.ListArray) -> pa.Array:
    values, offsets = from_arrow_lists(ids)
    return to_arrow_strings(values.astype("<u4"), _ID_BYTES * offsets, pa.binary())


def _unpack(packed: pa.Array) -> pa.ListArray:
    data, offsets = from_arrow_strings(packed)
    if (offsets % _ID_BYTES).any():
        raise ValueError(f"packed token ids take {_ID_BYTES} bytes each")
    return to_arrow_lists(data.copy().view("<u4"), offsets // _ID_BYTES)
