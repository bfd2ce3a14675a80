"""Encode documents as byte-level BPE token ids and decode them, without a shuffle.

Results match the tokenizers library with no added special tokens, truncation or padding. Null text is treated as empty,
and texts of any length are encoded in full. Each input row produces one output row, so duplicates are preserved and
empty input gives an empty result. Other columns pass through, unless an output column of the same name overwrites them.
"""

from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martwright.llm.batches import list_array_from_offsets, with_arrow_columns
from martwright.llm.pretokens import PreTokenizer
from martwright.llm.vocabulary import Vocabulary
from martwright.sources.files import read_text


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a `tokenizer.json` file from any file system Spark can access. Executors do not need access to it."""
    return Vocabulary(read_text(spark, path))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode `text` into a new `token_ids` column."""
    return with_arrow_columns(
        docs, lambda texts: [encode_texts(texts, vocabulary)], "token_ids array<int>"
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a new `decoded` column, keeping special tokens. Null and unknown ids are skipped."""
    return with_arrow_columns(
        df, lambda ids: [vocabulary.decode(ids)], "decoded string", source="token_ids"
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Apply `encode` and then `decode` in a single Python pass.

    If `packed` is set, `token_ids` is binary: little-endian uint32 values, the format that training jobs memory-map.
    """

    def encode_and_decode(texts: pa.Array) -> tuple:
        ids = encode_texts(texts, vocabulary)
        return _pack_token_ids(ids) if packed else ids, vocabulary.decode(ids)

    return with_arrow_columns(
        docs,
        encode_and_decode,
        f"token_ids {'binary' if packed else 'array<int>'}, decoded string",
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each text. Each distinct pre-token is encoded only once."""
    pre_tokens = PreTokenizer(vocabulary.special).split(texts)
    encoded = vocabulary.encode(pre_tokens.distinct).take(pre_tokens.sequence)
    return list_array_from_offsets(
        encoded.values, encoded.offsets.to_numpy()[pre_tokens.offsets]
    )


def _pack_token_ids(ids: pa.ListArray) -> list[bytes]:
    values = ids.values.to_numpy().astype("<u4")
    return [
        values[start:end].tobytes() for start, end in pairwise(ids.offsets.to_numpy())
    ]
