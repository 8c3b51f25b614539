"""Synthetic, deliberately dirty test rows: nulls, duplicates, ties, very large counts and malformed text."""

import random
from datetime import datetime, timedelta

from epimart.tables import CASE_RELEASE, RAW_TABLES, RawTable
from epimart.vocabulary import DISEASE, FEMALE, MALE
from tests.making import CsvLine, RawReport

_CODES = [
    "070000901",
    "070000902",
    "70000902",
    "070000902 ",
    "07.0000903",
    "",
    "X",
    None,
]
_YEARS = [
    2018,
    2019,
    2019,
    2019,
    2020,
    2021,
    2022,
    2023,
    2024,
    2009,
    2025,
    2026,
    20190,
    0,
    None,
]
_COUNTS = [1, 10, 11, 160, 1206, 3000, 3000, 5001, 0, -9, None]
_SEXES = [MALE, FEMALE] * 4 + ["L", "p", " PEREMPUAN", "laki-laki", "", None]
_DISEASES = ["TUBERKULOSIS", " tuberkulosis ", "DEMAM", "demam", "", None]
_NAMES = [
    "KOTA SATU",
    " kota satu ",
    "KAB.  DUA",
    "kab.\N{NO-BREAK SPACE}TIGA",
    'KOTA "EMPAT", BARU',
    "KOTA LIMA\nUTARA",
    "KABUPATEN ÉNAM \N{MATHEMATICAL BOLD CAPITAL A}",
    "DESA \\ TUJUH",
    None,
]

# Maps each line to its expected rejection reason when parsed as raw_deaths (None if valid).
MALFORMED_LINES = {
    "1,01,P,0101,KOTA A,5,ORANG,2019": None,
    '+2,"01","P, Q",0101,"KOTA ""B""",-0009,"",2019': None,
    ",,,,,,,": None,
    '9223372036854775807,01, P ,0123456789,"""",2147483647,ORANG,"2019"': None,
    "": "SHAPE",
    "1;01;P;0101;KOTA A;5;ORANG;2019": "SHAPE",
    "1,01,P,0101,KOTA A,5,ORANG,2019,": "SHAPE",
    '1,01,P,0101,"KOTA A,5,ORANG,2019': "SHAPE",
    '1,01,P,0101,KOTA "A",5,ORANG,2019': "SHAPE",
    '1,01,P,0101,"KOTA" A,n/a,ORANG,2019': "SHAPE",
    "9223372036854775808,01,P,0101,KOTA A,5,ORANG,2019": "NUMBER",
    "1,01,P,0101,KOTA A,2147483648,ORANG,2019": "NUMBER",
    "1,01,P,0101,KOTA A,1.234,ORANG,2019": "NUMBER",
    "1,01,P,0101,KOTA A, 5,ORANG,2019": "NUMBER",
    "1,01,P,0101,KOTA A,\N{ARABIC-INDIC DIGIT FIVE},ORANG,2019": "NUMBER",
    '1,01,P,0101,KOTA A,"5\n",ORANG,2019': "NUMBER",
    "1,01,P,01234567890,KOTA A,5,ORANG,2021*": "NUMBER",
    "1,01,P,01234567890,KOTA A,5,ORANG,2019": "LENGTH",
    "1,01234567890,P,,KOTA A,5,ORANG,2019": "LENGTH",
}


def generate_edge_case_rows(seed: int = 7) -> dict[str, list]:
    """Generate edge-case rows for every input table, deterministically for a given seed."""
    rng = random.Random(seed)
    rows_by_table = {
        table.name: _generate_reports(rng, table)
        for table in (*RAW_TABLES, CASE_RELEASE)
    }
    rows_by_table["raw_cases"] += [
        # A heavily duplicated region, one whose sums overflow 32 bits, and one with a null name.
        *[RawReport("010000999", 3, name="")] * 100,
        *[RawReport("010000998", 2**31 - 1, 2022, province=None)] * 3,
        RawReport("010000997", 700, 2016, name=None),
    ]
    rows_by_table["raw_cases_next"].append(RawReport("010000997", 5, None))
    return rows_by_table | {"csv_lines": _build_csv_lines()}


def _generate_reports(rng: random.Random, table: RawTable) -> list[RawReport]:
    categories = _DISEASES if table.category == DISEASE else _SEXES
    choices = (
        _CODES,
        _COUNTS,
        _YEARS,
        categories,
        _NAMES,
        ["07", "01", None],
        [1, 2, 3, None],
    )
    reports = [RawReport(*map(rng.choice, choices)) for _ in range(250)]
    return reports + reports[:15] + [RawReport(*[None] * len(RawReport._fields))]


def _build_csv_lines() -> list[CsvLine]:
    deaths_table = next(table for table in RAW_TABLES if table.name == "raw_deaths")
    raw_lines = [
        "\N{ZERO WIDTH NO-BREAK SPACE}" + ",".join(deaths_table.columns),
        *MALFORMED_LINES,
    ]
    source_files = {
        9001: ("raw_deaths", raw_lines),
        9002: ("raw_deaths", raw_lines),
        9003: ("raw_deaths", raw_lines[::-1]),
        9004: ("RAW_DEATHS", raw_lines),
        9005: ("raw_cases", raw_lines),
        9006: ("rejected_lines", raw_lines[:2]),
        9007: ("raw_children", raw_lines[:1]),
    }
    midnight = datetime(2026, 2, 1)
    return [
        CsvLine(
            text,
            line_number,
            file_id,
            target,
            midnight + timedelta(microseconds=file_id - 9003),
        )
        for file_id, (target, lines) in source_files.items()
        for line_number, text in enumerate(lines, 1)
    ]
