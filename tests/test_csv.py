"""Test CSV validation and loading against a character-level reference parser. All files, valid or not, are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from marketloom import StoredTable
from marketloom.plans.csv_load import (
    REJECTED_FILES_TABLE,
    load_csv_exports,
    load_csv_files,
    validate_csv_exports,
)
from marketloom.sources.staging import STAGING_CUSTOMERS, STAGING_TABLES
from tests.compare import collect_rows

TABLES = {table.name: table for table in STAGING_TABLES}
CUSTOMERS = STAGING_CUSTOMERS.name


def reference_parse(body):
    """Parse CSV text into records, or return None if its quoting is malformed."""
    text, pos, records, record = body.removeprefix("\N{BYTE ORDER MARK}"), 0, [], []

    def is_field_end():
        return pos == len(text) or text.startswith((",", "\n", "\r\n"), pos)

    while pos <= len(text):
        value = None
        if text.startswith('"', pos):
            value, pos = "", pos + 1
            while text.startswith('""', pos) or not text.startswith('"', pos):
                if pos >= len(text):
                    return None
                value, pos = value + text[pos], pos + (2 if text[pos] == '"' else 1)
            pos += 1
            if not is_field_end():
                return None
        while not is_field_end():
            if text[pos] == '"':
                return None
            value, pos = (value or "") + text[pos], pos + 1
        record.append(value)
        if not text.startswith(",", pos):
            records += [record] if record != [None] else []
            record = []
        pos += 2 if text.startswith("\r\n", pos) else 1
    return records


def reference_validate(target_table, body):
    if target_table not in TABLES:
        return "unknown_table", None
    widths = TABLES[target_table].widths
    records = reference_parse(body)
    if records is None:
        return "bad_quoting", None
    if any(len(record) != len(widths) for record in records[1:]):
        return "field_count", None
    if any(
        len(value or "") > width
        for record in records[1:]
        for value, width in zip(record, widths)
    ):
        return "too_long", None
    return "ok", records[1:]


def assert_matches_reference_parser(spark, data_dir, output_dir):
    expected_results, expected_rows = [], []
    for upload in pq.read_table(f"{data_dir}/csv_exports.parquet").to_pylist():
        file_key = upload["file_id"], upload["target_table"]
        status, records = reference_validate(upload["target_table"], upload["body"])
        expected_results.append(
            (*file_key, status, None if records is None else len(records))
        )
        expected_rows += [
            (*file_key, *record, *[None] * (10 - len(record)))
            for record in records or []
        ]
    assert Counter(collect_rows(validate_csv_exports(spark, data_dir))) == Counter(
        expected_results
    )
    assert Counter(
        collect_rows(load_csv_exports(spark, data_dir, output_dir))
    ) == Counter(expected_rows)
    rejected_df = StoredTable(spark, output_dir, REJECTED_FILES_TABLE).read()
    assert set(collect_rows(rejected_df)) == {
        result[:3] for result in expected_results if result[2] != "ok"
    }
    return Counter(result[2] for result in expected_results)


def make_uploads(bodies, target_table=CUSTOMERS):
    return [
        {"file_id": file_id, "target_table": target_table, "body": body}
        for file_id, body in enumerate(bodies)
    ]


def test_validates_edge_case_files(spark, staged):
    cases = {
        "": ("ok", 0),
        "\N{BYTE ORDER MARK}\r\n\n": ("ok", 0),
        '\N{BYTE ORDER MARK}"any\nheader"\n\n,,,,,,\r\n': ("ok", 1),
        "h\n,,," + "😀" * 10 + ",,,": ("ok", 1),
        'h\n,,,"' + '""' * 10 + '",,,': ("ok", 1),
        'h\n,,,"' + '""' * 11 + '",,,': ("too_long", None),
        "h\n,,," + "x" * 11 + ",,,\n,": ("field_count", None),
        'h\n""': ("field_count", None),
        "h\n \n": ("field_count", None),
        'h"\n,,,,,,': ("bad_quoting", None),
        'h\n,\n"a" ,,,,,,': ("bad_quoting", None),
        'h\n"open,,,,,,': ("bad_quoting", None),
    }
    validation_df = validate_csv_exports(
        spark, staged(uploads=make_uploads(cases))
    ).orderBy("file_id")
    assert dict(zip(cases, collect_rows(validation_df, "status", "records"))) == cases


def test_preserves_field_values_exactly(spark, staged):
    body = 'h\r\n a ,,"","x,""y""\r\nz",NULL,\\N,a\rb\r\n'
    [record] = collect_rows(
        load_csv_exports(spark, staged(uploads=make_uploads([body])))
    )
    assert record[2:] == (
        " a ",
        None,
        "",
        'x,"y"\r\nz',
        "NULL",
        "\\N",
        "a\rb",
        None,
        None,
        None,
    )


def test_random_files_match_reference_parser(spark, staged, output_dir):
    rng = random.Random(0)
    fields = ["", "a", " é ", "\\", "#", "0123456789", "\r", "\N{BYTE ORDER MARK}"]
    fields += ['""', '"a,b"', '"""q"""', '"x\r\ny"', '"\n\n"']
    corruptions = ['"', ",", "\n", "\r", "\r\n", "x" * 11, " ", "\N{BYTE ORDER MARK}"]

    def generate_body():
        line_endings = rng.choices(["\n", "\r\n", "\n\n"], k=rng.randrange(4))
        lines = [",".join(rng.choices(fields, k=7)) + ending for ending in line_endings]
        text = rng.choice(["", "", "\N{BYTE ORDER MARK}", "\n"]) + "".join(lines)
        pos = rng.randint(0, len(text))
        return rng.choice(
            [
                text,
                text[:-1],
                text[:pos],
                text[:pos] + rng.choice(corruptions) + text[pos:],
            ]
        )

    data_dir = staged(uploads=make_uploads(generate_body() for _ in range(5000)))
    statuses = assert_matches_reference_parser(spark, data_dir, output_dir)
    assert set(statuses) == {"ok", "bad_quoting", "field_count", "too_long"}


def test_large_files_do_not_overflow_the_stack(spark, staged, output_dir):
    bodies = [
        "h\n" + 'a,"b""c",,d,,,\n' * 20_000,
        'h\n"' + 'x""' * 100_000,
        '"' + 'x""' * 100_000 + '"\n,,,,,,',
    ]
    assert (
        assert_matches_reference_parser(
            spark, staged(uploads=make_uploads(bodies)), output_dir
        )["ok"]
        == 2
    )


@pytest.mark.parametrize("bad_record", ["C3,too,few", "C3,,,a state too long,,,"])
def test_csv_file_load_is_atomic(spark, tmp_path, output_dir, bad_record):
    for table in STAGING_TABLES:
        (tmp_path / f"{table.name}.csv").write_text(",".join(table.columns) + "\n")
    csv_path = tmp_path / f"{CUSTOMERS}.csv"
    csv_path.write_text(
        csv_path.read_text() + 'C1,2024-01-05,,""," a,""b""\nc",yes,3\n'
    )
    expected = [("C1", "2024-01-05", None, "", ' a,"b"\nc', "yes", "3")]

    counts = dict(
        collect_rows(
            load_csv_files(spark, str(tmp_path), output_dir, line_breaks_in_values=True)
        )
    )
    assert counts == {**dict.fromkeys(TABLES, 0), CUSTOMERS: 1}
    assert collect_rows(STAGING_CUSTOMERS.read(spark, output_dir)) == expected

    csv_path.write_text(csv_path.read_text() + bad_record)
    with pytest.raises(Exception, match="MALFORMED_RECORD|more than 10 characters"):
        load_csv_files(spark, str(tmp_path), output_dir, line_breaks_in_values=True)
    assert collect_rows(STAGING_CUSTOMERS.read(spark, output_dir)) == expected
