"""Filter wide rows by key when the key set is too large to broadcast."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from skysift.llm.corpus import Store

# Cap the filter at 16 MB. Excess keys raise the false positive rate, but the result stays exact.
MAX_FILTER_WORDS = 2**21
_KEYS_PER_WORD = 2
_BITS_PER_KEY = 8


def bloom_semi_join(rows: DataFrame, keys: DataFrame, store: Store) -> DataFrame:
    """Semi join ``rows`` on all columns of ``keys``, shuffling the keys instead of the full rows.

    A Bloom filter built from the keys prefilters the rows during the scan. The few false positives
    are identified using only the key columns and removed with an anti join, so the result is exact.
    """
    key_cols = keys.columns
    keys = keys.select(
        *(col(name).cast(rows.schema[name].dataType) for name in key_cols)
    )
    filter_words = np.zeros(
        min(keys.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS), np.int64
    )
    word_index = pmod(xxhash64(*key_cols), lit(len(filter_words))).cast("int")
    bit_hash = xxhash64(lit("bits"), *key_cols)
    bits = (
        shiftright(bit_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("long")
    mask = reduce(
        lambda left, right: left.bitwiseOR(right),
        (call_function("shiftleft", one, bit) for bit in bits),
    )

    word_masks = (
        keys.groupBy(word_index.alias("place"))
        .agg(bit_or(mask).alias("word"))
        .toArrow()
    )
    filter_words[word_masks["place"].to_numpy()] = word_masks["word"].to_numpy()
    broadcast_filter = rows.sparkSession.sparkContext.broadcast(filter_words)

    @arrow_udf("boolean")
    def might_contain(word_indices: pa.Array, masks: pa.Array) -> pa.Array:
        return pa.array(
            (masks.to_numpy() & ~broadcast_filter.value[word_indices.to_numpy()]) == 0
        )

    candidates = store(
        rows.dropna(subset=key_cols).filter(might_contain(word_index, mask))
    )
    broadcast_filter.unpersist()
    false_positives = store(
        candidates.select(*key_cols).join(keys, key_cols, "anti").distinct()
    )
    return candidates.join(false_positives, key_cols, "anti")
