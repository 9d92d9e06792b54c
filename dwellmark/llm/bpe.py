"""BPE encoding and decoding by forced-boundary splitting.

Words are split between bytes that are never adjacent in a vocabulary token, and the fragments are merged independently
(see `bpe_merges`). Each distinct word in a batch of texts is encoded once. No shuffle is required.

Each input row produces one output row, so duplicates are preserved, null ids pass through and empty input gives empty
output. Null text is treated as empty and has no tokens. Texts are never truncated. `keep` lists the columns to pass
through; a result column replaces a `keep` column of the same name. `tokenizer_file` is a JSON file in the `tokenizers`
library's format, and is read only on the machine that submits the job.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.sql_text import quoted
from dwellmark.llm.batches import from_bytes, map_texts
from dwellmark.llm.bpe_codec import Codec
from dwellmark.llm.inputs import tokenizer_path


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each document, returning `n_tokens` and `token_ids`.

    If `packed` is set, the ids are stored as binary little-endian uint32 values, the format that training jobs
    memory-map. If `decoded` is set, the same task also decodes them into `decoded_text` to show any round-trip loss.
    """
    codec = Codec(tokenizer_path(tokenizer_file))

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        columns = [
            ids.value_lengths().cast(pa.int64()),
            _pack_token_ids(ids) if packed else ids,
        ]
        return [*columns, codec.decode(ids)] if decoded else columns

    result_ddl = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return map_texts(
        docs,
        encode_batch,
        f"{result_ddl}, decoded_text string" if decoded else result_ddl,
        keep,
    )


def decode(
    encoded_df: DataFrame, tokenizer_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each `token_ids` array into `text`. Null and unknown ids are skipped; a null array gives empty text."""
    codec = Codec(tokenizer_path(tokenizer_file))

    @F.arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    keep_cols = (quoted(name) for name in keep if name.lower() != "text")
    return encoded_df.select(*keep_cols, decode_batch("token_ids").alias("text"))


def count_tokens(
    docs: DataFrame, tokenizer_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute `n_tokens` for each document without materialising its token ids."""
    codec = Codec(tokenizer_path(tokenizer_file))
    return map_texts(docs, lambda texts: [codec.count(texts)], "n_tokens long", keep)


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    data = ids.values.to_numpy().astype("<u4").view(np.uint8)
    return from_bytes(data, 4 * ids.offsets.to_numpy().astype(np.int64)).cast(
        pa.binary()
    )
