"""Tests for reading templates and send lists. All email addresses and corrupt files are synthetic."""

import random
from datetime import date

import pytest
from cellgauge.queries import files as queries
from tests.deliveries import ReferenceDelivery, workbook_bytes
from tests.helpers import assert_same_rows, template

EDGE_CASE_LISTS = {
    "A/bom.csv": b'\xef\xbb\xbf"User ID",Email\r\n 12.0 ,a@x\r\n\r\n12.00, \r\n-3\r\n9223372036854775808,b@x,surplus',
    "A/latin.csv": "notes,EMAIL ADDRESS\nZoé,zoé@x\n".encode("iso-8859-1"),
    "A/quotes.csv": b'notes,email,user_id\n"a,""b""\nc","d""e@x",1\nback\\,5" disk@x,2\n'
    b'"x"y,"p"q,3\n"",""\n"never closed,4',
    "A/both spellings.csv": b"internal_user_id,user_id,email_address,email\n1,,a@x,\n1,2,a@x,b@x\n3,unknown,, \n",
    "A/blank first.csv": b"\n\r\nexternal_id\n00000000000000000007\r1.2E+19\n  \n",
    "A/empty.csv": b"",
    "A/header only.csv": b"prospect_id",
    "A/tabs.csv": b"email\tname\na@x\tA\n",
    "A/a_report_metrics.csv": b"email\nreport@x\n",
    "A/notes.txt": b"email\nnote@x\n",
    "A/sparse.xlsx": workbook_bytes(
        [
            ["Notes", None, "User ID", "external_id"],
            [None, "x", 12.0, "007"],
            [],
            [" "],
            [1, 2, 2.5, " "],
        ]
    ),
    "A/no ids.xlsx": workbook_bytes([["name"], ["Ann"]]),
    "A/cut off.xlsx": workbook_bytes([["user_id"], [1]])[:200],
    "A/renamed.xls": workbook_bytes([["user_id"], [1]]),
    "A/old_template.xls": b"\xd0\xcf\x11\xe0",
}


def generate_random_lists(num_files, max_tokens, suffix='",\n",\na",\n'):
    """Generate random CSV files with many quotes and line breaks. The default suffix closes any open quote."""
    rng = random.Random(5)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        "7",
        " ",
        "\\",
        "é",
        "$1",
    ]
    bodies = (
        "".join(rng.choices(tokens, k=rng.randrange(max_tokens)))
        for _ in range(num_files)
    )
    return {
        f"A/{n}.csv": f"external_id,email\n{body}{suffix}".encode()
        for n, body in enumerate(bodies)
    }


def expected_recipients(delivery, extension=""):
    return [
        (path, *recipient)
        for path in delivery.lists
        if path.endswith(extension)
        for recipient in delivery.recipients(path)
    ]


def expected_audit(delivery):
    for path in delivery.lists:
        columns = delivery.identifier_columns(path)
        records = delivery.recipients(path)
        errors = {
            "unreadable": delivery.sheet(path) is None,
            "no_identifier_column": not columns,
            "empty": not records,
        }
        status = next((name for name, failed in errors.items() if failed), "ok")
        metadata = (
            path,
            path.rpartition(".")[2],
            len(delivery.files[path]),
            delivery.encoding(path),
        )
        yield *metadata, status, ",".join(columns) or None, len(records), records.count(
            (None,) * 4
        )


@pytest.fixture(scope="module")
def delivery(large_sample):
    return ReferenceDelivery.of_snapshot(large_sample)


def test_scan_templates(spark, large_sample, delivery, caplog):
    templates_df = queries.scan_templates(spark, large_sample)
    assert templates_df.columns == list(delivery.templates[0])
    assert_same_rows(templates_df, [row.values() for row in delivery.templates])
    assert [name for name in delivery.campaigns if repr(name) in caplog.text] == [
        "Loose Lists"
    ]


def test_matches_list_files_to_cells(spark, large_sample, delivery):
    assert_same_rows(
        queries.match_list_files(spark, large_sample),
        [(path, *delivery.cell_of(path)) for path in delivery.lists],
    )


def test_read_csv_send_lists(spark, large_sample, delivery):
    assert_same_rows(
        queries.read_csv_send_lists(spark, large_sample),
        expected_recipients(delivery, ".csv"),
    )


def test_read_xlsx_send_lists(spark, large_sample, delivery, caplog):
    assert_same_rows(
        queries.read_xlsx_send_lists(spark, large_sample),
        expected_recipients(delivery, ".xlsx"),
    )
    assert "cut off.xlsx" in caplog.text and "legacy.xls" in caplog.text


def test_audit_list_files(spark, large_sample, delivery):
    assert_same_rows(
        queries.audit_list_files(spark, large_sample), expected_audit(delivery)
    )
