"""Count BPE tokens per document using rank-synchronous merging (see ``byte_pairs``)."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from signalyard.llm.arrays import lengths_to_offsets, slice_by_bytes
from signalyard.llm.byte_pairs import BpeEncoder
from signalyard.llm.documents import use_small_batches
from signalyard.llm.fragments import (
    LOOKUP_BYTES,
    FragmentCache,
    split_fragments,
    load_tokenizer,
)


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add ``n_tokens``, the number of byte-level BPE tokens in the full ``text``.

    No BOS or EOS token is added, and a special token within a text counts as one token. Null and
    empty texts have 0 tokens. Rows are processed independently, without a shuffle, so duplicates
    are preserved. An existing ``n_tokens`` column is overwritten; all other columns pass through.
    """
    use_small_batches(docs.sparkSession)
    encoder = BpeEncoder(load_tokenizer(tokenizer_path))

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_cache = FragmentCache(
            lambda uncached: encoder.encode(uncached).value_lengths()
        )
        for texts in batches:
            for chunk in slice_by_bytes(texts, LOOKUP_BYTES):
                fragments, bounds = split_fragments(texts[chunk])
                yield pa.array(
                    np.diff(
                        lengths_to_offsets(count_cache(fragments).to_numpy())[bounds]
                    )
                )

    return docs.withColumn("n_tokens", token_count("text"))
