"""Build a globally sorted index of web archive captures with an external k-way merge.

Each task sorts its captures into a run. All runs are range-partitioned on the same splitters, drawn
from a bounded sample, and one task merges the segments of each range with a loser tree. Partitioning
uses the full sort key, so even the captures of a single URL can be spread across many tasks.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from epimart.llm.batches import lengths_to_offsets, changes
from epimart.llm.columns import pack_columns, text_or_empty, unpack_columns
from epimart.llm.staging import stage_and_free_shuffle
from epimart.runtime.session import get_cluster_parallelism

_SAMPLES_PER_RANGE = 16
_MAX_RANGES = 1 << 16

# Capture groups: host (without a leading www), port, path and query.
_URL_PARTS = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(:\d+)?([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """Canonicalize a URL to the SURT-style sort key used by web archives: `org,example)/path?a=1&b=2`.

    Ignores the scheme, user info, www prefix, default ports, fragment, case and query parameter order.
    """
    normalized_url = F.regexp_replace(F.lower(url), r"[\x00-\x20]", "%20")
    host, port, path, query = (
        F.regexp_extract(normalized_url, _URL_PARTS, group) for group in range(1, 5)
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
    )


def merge_index(captures: DataFrame, range_rows: int = 200_000) -> DataFrame:
    """Add each capture's `url_key` and its zero-based `position` when sorted by that key and date.

    Expects a materialized table with url, date, archive and offset, such as the output of `read_archives`.
    Archive and offset break ties, and rows equal in all four get consecutive positions. A null url has
    a null key and sorts first, as does a null date within its key. Existing url_key and position columns
    are replaced; other columns pass through unchanged. Empty input produces empty output.

    Args:
        range_rows: target number of captures merged by one task.
    """
    key = url_key(F.col("url").cast("string"))
    offset = F.lpad(text_or_empty("offset"), 19, "0")
    sort_key = F.concat_ws(
        " ",
        F.coalesce(key, F.lit("")),
        text_or_empty("date"),
        text_or_empty("archive"),
        offset,
    )
    entries = pack_columns(
        captures, key.alias("url_key"), sort_key.cast("binary").alias("line")
    )
    entry_schema = entries.schema.toNullable()

    partition_fn = partial(
        _partition_run,
        splitters=_sample_range_bounds(entries, captures.count(), range_rows),
    )
    segment_schema = (
        StructType().add("range", LongType()).add("entries", ArrayType(entry_schema))
    )
    segments = stage_and_free_shuffle(
        entries.sortWithinPartitions("line").mapInArrow(partition_fn, segment_schema)
    )
    # One row per range, and the range count is capped, so the global window and broadcast stay small.
    sizes = segments.groupBy("range").agg(F.sum(F.size("entries")).alias("size"))
    starts = sizes.select(
        "range",
        (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias("start"),
    )
    ranges = segments.join(F.broadcast(starts), "range").groupBy("range")
    merged = ranges.applyInArrow(
        _merge_range, StructType(list(entry_schema)).add("position", LongType())
    )
    return unpack_columns(merged, "url_key", "position")


def summarize_captures(index: DataFrame) -> DataFrame:
    """Return the first position, capture count, date range and distinct payload count for each url_key."""
    return index.groupBy("url_key").agg(
        F.min("position").alias("first_position"),
        F.count("*").alias("captures"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("payload_digest").alias("versions"),
    )


def loser_tree_merge(runs: Sequence[Sequence[bytes]]) -> Iterator[tuple[int, int]]:
    """Yield (run index, index within run) for every key in ascending order. Each run must be sorted.

    Each internal node of the tournament tree stores the loser of its comparison. When the winning run
    advances, only the nodes on its path to the root are updated, with one comparison each.
    """
    num_runs, cursors = len(runs), [0] * len(runs)

    def peek(run: int) -> tuple[bool, bytes, int]:
        exhausted = cursors[run] == len(runs[run])
        return exhausted, b"" if exhausted else runs[run][cursors[run]], run

    winners = [None] * num_runs + [peek(run) for run in range(num_runs)]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if runs else None
    for _ in range(sum(map(len, runs))):
        run = winner[-1]
        yield run, cursors[run]
        cursors[run] += 1
        winner, node = peek(run), (num_runs + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _sample_range_bounds(
    entries: DataFrame, num_rows: int, range_rows: int
) -> np.ndarray:
    num_ranges = min(
        max(
            math.ceil(num_rows / range_rows),
            get_cluster_parallelism(entries.sparkSession),
        ),
        _MAX_RANGES,
    )
    sample = entries.select("line").sample(
        min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(num_rows, 1)), seed=0
    )
    sorted_keys = sample.toArrow().sort_by("line")["line"]
    return sorted_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE].to_numpy()


def _partition_run(
    batches: Iterable[pa.RecordBatch], splitters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        range_ids = np.searchsorted(
            splitters, batch["line"].to_numpy(zero_copy_only=False)
        )
        segment_starts = np.flatnonzero(changes(range_ids))
        entries = pa.ListArray.from_arrays(
            np.append(segment_starts, len(batch)), batch.to_struct_array()
        )
        yield pa.record_batch({"range": range_ids[segment_starts], "entries": entries})


def _merge_range(pieces: pa.Table) -> pa.Table:
    runs = pieces["entries"].combine_chunks()
    entries = pa.Table.from_struct_array(runs.flatten())
    sort_keys = entries["line"].to_pylist()
    run_offsets = lengths_to_offsets(runs.value_lengths().to_numpy()).tolist()
    run_keys = [
        sort_keys[start:end] for start, end in zip(run_offsets, run_offsets[1:])
    ]
    order = [run_offsets[run] + index for run, index in loser_tree_merge(run_keys)]
    positions = pieces["start"][0].as_py() + np.arange(len(order))
    return entries.take(order).append_column("position", pa.array(positions))
