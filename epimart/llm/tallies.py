"""Count keys extracted from texts, and look them up in tables of any size."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.llm.batches import lengths_to_offsets, iter_chunks

# Maps texts to their flattened keys and the key count per text, which must be positive.
KeyExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

_PARTIAL_COUNT_ROWS = 1 << 20
_MAX_SHARED_KEY_BYTES = 64
_LEVELS_PER_DOUBLING = 4


def count_keys(
    texts: DataFrame, key_extractor: KeyExtractor, key_type: str
) -> DataFrame:
    """Count each distinct `key` across all texts (`uses`) and across texts flagged `learn` (`count`)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_counts = []
        for chunk in iter_chunks(batches):
            buffered_counts.append(_count_chunk(chunk, key_extractor))
            if sum(map(len, buffered_counts)) > _PARTIAL_COUNT_ROWS:
                buffered_counts = [_merge_counts(buffered_counts)]
                if len(buffered_counts[0]) > _PARTIAL_COUNT_ROWS // 2:
                    yield from buffered_counts.pop().to_batches()
        if buffered_counts:
            yield from _merge_counts(buffered_counts).to_batches()

    partial_counts = texts.select("text", "learn").mapInArrow(
        count_partition, f"key {key_type}, uses bigint, count bigint"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def get_most_frequent_keys(df: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` rows of a staged table with short keys and the highest `uses`, without sorting it."""
    frequency_bucket = F.floor(F.log2("uses") * _LEVELS_PER_DOUBLING)
    candidates = df.where(
        F.octet_length(F.col("key").cast("string")) <= _MAX_SHARED_KEY_BYTES
    )
    for bucket, row_count in sorted(
        candidates.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        limit -= row_count
        if limit < 0:
            return candidates.where(frequency_bucket > bucket)
    return candidates


@dataclass(frozen=True)
class SharedLookup:
    """A broadcast lookup of a table's most frequent keys. Unmatched keys must be resolved by a join."""

    keys_of: KeyExtractor
    rows: Broadcast

    @classmethod
    def of(
        cls, df: DataFrame, key_extractor: KeyExtractor, limit: int
    ) -> "SharedLookup":
        """Broadcast up to `limit` rows of a staged table with `key`, `uses` and numeric value columns."""
        lookup_pdf = (
            get_most_frequent_keys(df, limit)
            .drop("uses")
            .toArrow()
            .to_pandas()
            .set_index("key")
        )
        return cls(key_extractor, df.sparkSession.sparkContext.broadcast(lookup_pdf))

    def add_up(self, texts: pa.Array) -> tuple[dict[str, np.ndarray], pa.ListArray]:
        """Return each text's per-column sums over its broadcast keys, and the list of its unmatched keys."""
        lookup_pdf: pd.DataFrame = self.rows.value
        keys, lengths = self.keys_of(texts)
        encoded = keys.dictionary_encode()
        offsets = lengths_to_offsets(lengths)
        codes = encoded.indices.to_numpy()
        row_indices = lookup_pdf.index.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        sums = {}
        for name, column in lookup_pdf.items():
            values = np.zeros(len(row_indices), column.dtype)
            values[row_indices >= 0] = column.to_numpy()[row_indices[row_indices >= 0]]
            sums[name] = np.add.reduceat(values[codes], offsets[:-1])
        unmatched_indices = np.flatnonzero((row_indices < 0)[codes])
        return sums, pa.ListArray.from_arrays(
            np.searchsorted(unmatched_indices, offsets),
            _to_spark_compatible(keys.take(unmatched_indices)),
        )


def _count_chunk(chunk: pa.RecordBatch, key_extractor: KeyExtractor) -> pa.Table:
    keys, lengths = key_extractor(chunk["text"])
    encoded = keys.dictionary_encode()
    codes = encoded.indices.to_numpy()
    num_distinct = len(encoded.dictionary)
    is_training = np.repeat(chunk["learn"].to_numpy(zero_copy_only=False), lengths)
    counts = {
        "uses": np.bincount(codes),
        "count": np.bincount(codes[is_training], minlength=num_distinct),
    }
    return pa.table({"key": _to_spark_compatible(encoded.dictionary), **counts})


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    combined = pa.concat_tables(partial_counts)
    encoded = combined["key"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    sums = {
        name: np.bincount(codes, combined[name].to_numpy()).astype(np.int64)
        for name in ("uses", "count")
    }
    return pa.table({"key": encoded.dictionary, **sums})


def _to_spark_compatible(keys: pa.Array) -> pa.Array:
    return keys.cast(pa.binary()) if pa.types.is_large_binary(keys.type) else keys
