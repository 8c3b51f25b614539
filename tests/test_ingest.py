"""Tests for ingesting lines from delivered files."""

from epimart.ingest.deliveries import REJECTED_LINES, import_lines, summarize_imports
from epimart.ingest.inbox import read_delivered_lines
from epimart.sources.warehouse import CommitMarker
from epimart.tables import CSV_LINES, RAW_DEATHS
from tests.comparing import collect_sorted_rows
from tests.making import CsvLine
from tests.odd_rows import MALFORMED_LINES


def test_repeated_import_stores_or_rejects_each_line_exactly_once(source, warehouse):
    texts = ["1,01,P,0101,a header that looks like data,5,ORANG,2019", *MALFORMED_LINES]
    lines_df = source(
        csv_lines=[CsvLine(text, line_no) for line_no, text in enumerate(texts, 1)]
    ).read(CSV_LINES)
    for _ in range(2):
        import_lines(warehouse, lines_df, CommitMarker("import", "monday"))

    expected_rejects = sorted(
        (text, reason) for text, reason in MALFORMED_LINES.items() if reason
    )
    assert (
        collect_sorted_rows(warehouse.read(REJECTED_LINES), "line_text", "reason")
        == expected_rejects
    )
    assert collect_sorted_rows(warehouse.read(RAW_DEATHS)) == [
        (1, "01", "P", "0101", "KOTA A", 5, "ORANG", 2019),
        (2, "01", "P, Q", "0101", 'KOTA "B"', -9, None, 2019),
        (2**63 - 1, "01", " P ", "0123456789", '"', 2**31 - 1, "ORANG", 2019),
        (None,) * 8,
    ]
    assert collect_sorted_rows(summarize_imports(warehouse)) == [
        ("raw_deaths", 4, len(expected_rejects), 2**31 - 5)
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    lines_by_table = {
        "raw_deaths": [f"line {n}" if n % 7 else "" for n in range(1500)],
        "notes": ["only"],
    }
    for target, texts in lines_by_table.items():
        (tmp_path / target).mkdir()
        (tmp_path / target / "sent.csv").write_bytes(
            "".join(f"{text}\r\n" for text in texts).encode()
        )
    lines_df = read_delivered_lines(spark, str(tmp_path))
    expected = [
        (target, *line)
        for target in sorted(lines_by_table)
        for line in enumerate(lines_by_table[target], 1)
    ]
    assert (
        collect_sorted_rows(lines_df, "target_table", "line_no", "line_text")
        == expected
    )
    assert len(set(collect_sorted_rows(lines_df, "file_id"))) == 2
