"""Prediction by partial matching (Cleary and Witten, 1984) over a context trie stored as DataFrames.

An n-gram is a byte and its preceding bytes, packed into an integer with the most recent byte lowest.
Level k of the trie is the table of n-grams with k bytes of context. Shifting an n-gram right gives its
context, which is its parent node. Masking off its oldest byte gives its suffix link into level
k - 1. A node has at most 256 children and an n-gram at most 256 incoming links, so no step is skewed.

A byte is encoded in the longest context in which it was observed, after escaping from each longer one.
Escape probabilities use method C: a context with d distinct observed bytes has an escape count of d.
Bytes observed in a longer context are excluded from the shorter ones. With static counts, the next
longer context's exclusions include all the others, so each level depends only on the level below it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_ORDER = 6

_ALPHABET = 256


def compute_log_probabilities(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the log10 probability of each n-gram's last byte, returning `key`, `uses` and `score`.

    Args:
        ngrams: a materialised table with one row per `key` of `order` + 1 bytes. `count` is its
            frequency in the training texts, which may be 0, and `uses` its frequency in all texts.
    """
    is_observed = F.col("count") > 0
    context_window = Window.partitionBy(F.shiftright("key", 8))

    def build_level(depth: int) -> DataFrame:
        edges = ngrams.groupBy(_key_suffix(depth + 1).alias("key"))
        return edges.agg(
            F.sum("count").alias("count"), F.sum("uses").alias("uses")
        ).withColumns(
            {
                "total": F.sum("count").over(context_window),
                "kinds": F.count_if(is_observed).over(context_window),
            }
        )

    # `fallback` is the backoff score of a byte not observed in its context, after escaping that context.
    trie = build_level(0).withColumn("fallback", -F.log10(_ALPHABET - F.col("kinds")))
    for depth in range(1, order + 1):
        lower_level = trie.select(
            F.col("key").alias("link"), F.struct("*").alias("below")
        )
        suffix = F.col("below")
        excluded_count = F.sum(F.when(is_observed, suffix["count"]).otherwise(0)).over(
            context_window
        )
        fallback = _score(
            suffix["count"],
            suffix.total - excluded_count,
            suffix.kinds - F.col("kinds"),
            suffix.fallback,
        )
        joined = build_level(depth).join(
            lower_level, _key_suffix(depth) == F.col("link")
        )
        trie = joined.select(
            "key",
            "count",
            "uses",
            "total",
            "kinds",
            F.when(~is_observed, fallback).alias("fallback"),
        )
    score = _score(F.col("count"), F.col("total"), F.col("kinds"), F.col("fallback"))
    return trie.select("key", "uses", score.alias("score"))


def _key_suffix(num_bytes: int) -> Column:
    return F.col("key").bitwiseAND((1 << 8 * num_bytes) - 1)


def _score(
    count: Column, total: Column, distinct_count: Column, fallback: Column
) -> Column:
    """Return a byte's log10 probability in a context, backing off if unseen. Empty contexts have no escape cost."""
    return (
        F.when(count > 0, F.log10(count / (total + distinct_count)))
        .when(
            distinct_count > 0,
            F.log10(distinct_count / (total + distinct_count)) + fallback,
        )
        .otherwise(fallback)
    )
