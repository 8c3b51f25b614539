"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.operators.rows import create_literal_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    "key",
    "row",
    "count",
    "words",
    "size",
    "start",
    "score",
    "spans",
    "kept",
    "shard",
    "a.b",
)

# Covers null, empty and whitespace-only text, non-ASCII whitespace, and unusual characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Ünï\xa0cödé İ ß \x1c\x85 \U0001d400 a\0b",
    " lead  and\r\ntrail ",
]

_FUNCTION_WORDS = {
    "en": "the of and to a in is it that was",
    "xx": "ka lo mi zu pe ra no di su ve",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(seed: int, length: int, lang: str = "en") -> str:
    """Generate text that mimics natural language by mixing function words with random rare words."""
    rng = random.Random(seed)
    function_words = _FUNCTION_WORDS[lang].split()

    def generate_word() -> str:
        if rng.random() < 0.4:
            return rng.choices(function_words, [1 / rank for rank in range(1, 11)])[0]
        return "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(5, 9)))

    return " ".join(generate_word() for _ in range(length))


def generate_random_text(seed: int, length: int, vocabulary: str = "a b C") -> str:
    """Generate text from a vocabulary small enough that varied repeated n-grams occur by chance."""
    return " ".join(random.Random(seed).choices(vocabulary.split(), k=length))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CLASHING_NAMES})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang[, source]]) tuples, with clashing columns added."""
    padded = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return with_clashing_columns(
        create_literal_df(
            spark, padded, "doc_id bigint, text string, lang string, source string"
        )
    )


def build_rows_with_edge_cases(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Enumerate `texts` and `EDGE_CASE_TEXTS`, then append a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, prose(901, 60)), (None, prose(902, 60))]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, in the same order as `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
