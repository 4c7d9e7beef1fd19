"""Small test tables covering many edge cases. All values, including the malformed ones, are synthetic."""

import csv
import datetime
import io
import random
from pathlib import Path

from tests.support import HEADER, line, format_invoice_date, write_tables
from tillroll.schema import EXPORT_HEADERS, LINE_COLUMNS

EDGE_CASE_VALUES = {
    "invoice_no": [None, "", "NA", "c7", " C7", "007", "C", "#1"],
    "stock_code": [None, "null", "SHIP", "ship", "FEE", "A1 ", "001"],
    "description": [
        None,
        "#N/A",
        " ",
        'SAY "HI", 8"',
        "two\nlines",
        "a\r\nb",
        "S\\M\\",
        "mug  1 ",
        "\u00e9",
        "e\u0301",
        "\U0001f381",
        "\uff5a",
    ],
    "quantity": [
        None,
        "0",
        "-0",
        "-3",
        "0.5",
        " 4 ",
        "+2",
        "2.00E+00",
        "1e10",
        "6 pcs",
        "1d",
        "1e999",
        "\t2",
        "\u0663",
        "NaN",
    ],
    "invoice_date": [
        None,
        "31/04/2024 10:00",
        "29/02/2023 10:00",
        "2024-03-01 10:00",
        "01/03/2024 10:00:00",
        "01/03/2024",
        "01/03/2024 24:00",
        "01/03/24 10:00",
        "01/03/2024 10:00\n",
        "1/3/2024 9:07",
        "31/03/2024 01:30",
        "27/10/2024 01:30",
        "29/02/2024 23:59",
        "15/06/2022 12:00",
    ],
    "unit_price": [
        None,
        "0",
        "-9.99",
        "0.001",
        "0.125",
        ".5",
        "2.5",
        "5.",
        "2,95",
        "inf",
        "0x1p3",
        "250",
    ],
    "customer_id": [
        None,
        "",
        " ",
        "\t",
        "\u00a0",
        "\u3000",
        "NULL",
        "GUEST",
        "9 ",
        "9.0",
    ],
    "country": [None, "", "n/a", "Other", "france", "France ", "Île", " "],
}


def _generate_orders(
    rng: random.Random, first_invoice_no: int, count: int, days: range
) -> list[dict]:
    """Generate orders with low-cardinality keys so that ties, cancellations and duplicates are common."""
    lines = []
    for invoice_no in range(first_invoice_no, first_invoice_no + count):
        day = rng.choice(days) + rng.choice([0, 0.5])
        customer = min(rng.randint(1, 30), rng.randint(1, 30))
        header = {
            "customer_id": customer,
            "country": f"Land {customer % 14}",
            "invoice_date": format_invoice_date(day),
        }
        order_lines = [
            line(
                invoice_no=invoice_no,
                stock_code=f"A{code}",
                description=f"MUG {code + (rng.random() < 0.03)}",
                quantity=rng.choice([1, 2, 6]),
                unit_price=rng.choice(["2.50", "2.50", "3"]),
                **header,
            )
            for code in rng.choices(range(12), range(12, 0, -1), k=rng.randint(1, 6))
        ]
        lines += order_lines
        shifted_date = format_invoice_date(
            day + rng.choice([0, 0.5, 1, 1 + 1 / 1440, 30, -1])
        )
        if rng.random() < 0.15:
            lines += [
                row | {"invoice_no": f"{invoice_no}b", "invoice_date": shifted_date}
                for row in order_lines
            ]
        if rng.random() < 0.3:
            lines.append(
                order_lines[0]
                | {
                    "invoice_no": f"C{invoice_no}",
                    "quantity": "-2",
                    "invoice_date": shifted_date,
                }
            )
    edge_case_lines = [
        row | {name: value}
        for name, values in EDGE_CASE_VALUES.items()
        for value in values
        for row in rng.sample(lines, 2)
    ]
    return lines + edge_case_lines + rng.choices(lines + edge_case_lines, k=60)


def _to_csv_lines(
    rows: list[dict], columns: tuple[str, ...], quoting: int = csv.QUOTE_MINIMAL
) -> list[str]:
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=quoting, lineterminator="\n")
    writer.writerow(EXPORT_HEADERS.get(name, name) for name in columns)
    writer.writerows(
        [(row.get(name) or "").replace("\n", " ") for name in columns] for row in rows
    )
    return buffer.getvalue().split("\n")[:-1]


def build_edge_case_exports(rows: list[dict]) -> dict[str, list[str]]:
    """Build export files in every supported format, plus malformed records and files that must be rejected."""
    malformed_records = [
        "",
        "\r",
        " ",
        "1,A1",
        '1,"open',
        '1,"A1"x,MUG',
        "1,2,3,4,5,6,7,8,9",
        '1,A"1,"""",""',
        ",,,,,,,",
        HEADER,
    ]
    quoted_lines = _to_csv_lines(rows[200:300], LINE_COLUMNS, csv.QUOTE_ALL)
    return {
        "plain.csv": _to_csv_lines(rows[:120], LINE_COLUMNS) + malformed_records,
        "other order+é %.csv": [
            text + "\r"
            for text in _to_csv_lines(rows[100:200], ("Till", *LINE_COLUMNS[::-1]))
        ],
        "_depot/quoted*.csv": ["\ufeff" + quoted_lines[0], *quoted_lines[1:]],
        "rest.csv": _to_csv_lines(rows[300:], LINE_COLUMNS),
        "no_price.csv": _to_csv_lines(rows[:3], LINE_COLUMNS[:5]),
        "twice.csv": _to_csv_lines(rows[:3], (*LINE_COLUMNS, "country")),
        "broken_header.csv": ['"' + HEADER, "1,A1"],
        "empty_header.csv": ["", HEADER],
        "only_header.csv": [HEADER],
    }


def write_edge_case_tables(source_dir: Path, seed: int = 1) -> str:
    """Write edge-case source tables. The feed overlaps the history and has duplicate, late and early records."""
    rng = random.Random(seed)
    history = _generate_orders(rng, 1, 150, range(0, 420, 6))
    feed_lines = _generate_orders(rng, 140, 40, range(415, 430)) + rng.sample(
        history, 30
    )
    rng.shuffle(feed_lines)
    base_received_at = datetime.datetime(2025, 2, 25, 12, 0, 0, 500)
    feed = [
        row
        | {
            "delivery_id": 10 * (index // 40),
            "received_at": base_received_at + datetime.timedelta(days=index // 40),
        }
        for index, row in enumerate(feed_lines)
    ]
    feed.append(line(invoice_date="never") | {"delivery_id": 999})
    feed.append(
        line(invoice_date="02/07/2024 00:00")
        | {"delivery_id": 998, "received_at": base_received_at.replace(year=2024)}
    )
    return write_tables(
        source_dir,
        history,
        feed,
        build_edge_case_exports(_generate_orders(rng, 500, 60, range(0, 90, 3))),
    )
