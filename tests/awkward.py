"""Generate a small warehouse dataset full of edge cases and malformed input.

All names and malformed text are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from burbuja.schemas import GEOGRAPHY_FIELDS, SALE_FIELDS, TABLES

LONG_MAX, INT_MAX = 2**63 - 1, 2**31 - 1

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}
PLACE_NAMES = [
    "Ábrego",
    "A\u0301brego",
    "abrego",
    "Ñame",
    "Nube",
    "Oso, D.C.",
    "San Gil",
    "Sangil",
    "\t Zeta \xa0 Alta\x0b",
    'El "Alto" \\',
    "dos\r\nlíneas\r",
    "\U0001f964",
    "Ａ",
    "",
    None,
]
SIZES = [
    "330 ml",
    "1,5 L x6",
    "2.25l",
    "500ML  X12",
    "3 latas 2\xa0L",
    "1.2.5 l",
    "7 lt",
    "x6",
    "",
]
STATUSES = ["F"] * 8 + [
    "A",
    "A",
    "P",
    "D",
    "f",
    " p\xa0",
    "FA",
    "",
    None,
    'F, "nota"\n' + "x" * 3000,
]
BAD_NUMBERS = [
    "12.0",
    "1e3",
    "12 cajas",
    "１２",
    "9" * 20,
    "-",
    "+",
    "1 2",
    "\x0112",
    "",
    " ",
    None,
]
BAD_DATES = [
    "2024-02-30",
    "2024-3-5",
    "31/04/2024",
    "0000-01-01",
    "2024-03-05 1",
    "24/03/05",
    None,
]
DEPARTMENTS = [0, 1, 5, 8, 2**40]
PARENTS = {100 + i: DEPARTMENTS[i % len(DEPARTMENTS)] for i in range(14)}
N_PRODUCTS = 40


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet; tables missing from ``rows_by_table`` are empty."""
    for name in TABLES:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    sales = _make_sales(rng)
    raw_lines = _make_raw_lines(rng, sales)
    geography = _make_geography(rng)
    municipalities = [
        (code, rng.choice(PLACE_NAMES), parent) for code, parent in PARENTS.items()
    ]
    municipalities += [
        municipalities[0],
        (101, "Otro", 8),
        (102, None, None),
        (None, "Nada", 1),
    ]
    return {
        "operaciones": sales,
        "departamentos": [
            (code, rng.choice(PLACE_NAMES)) for code in [*DEPARTMENTS, 5, 77, None]
        ],
        "municipios": [
            *municipalities,
            (190, "Sin ventas", 1),
            (191, "Sin padre", None),
        ],
        "productos": _make_products(rng),
        "departamento_region": [
            (0, 2),
            (1, 3),
            (1, 1),
            (5, None),
            (5, 2),
            (5, 2),
            (None, 4),
        ],
        "geografia": geography,
        "geografia_archivos": _make_geography_files(rng, geography),
        "operaciones_crudas": raw_lines,
        "operaciones_csv": _make_export_lines(rng, raw_lines),
        "operaciones_cambios": _make_sale_changes(rng, raw_lines),
        "productos_cambios": _make_product_changes(rng),
    }


def _usual_or_edge_case(
    rng: random.Random, usual: object, *edge_cases: object, odds: float = 0.05
) -> object:
    return rng.choice(edge_cases) if rng.random() < odds else usual


def _random_date(rng: random.Random) -> date:
    return date(2022, 12, 1) + timedelta(days=rng.randrange(780))


def _make_sale(rng: random.Random, record_id: int) -> tuple:
    municipality = _usual_or_edge_case(rng, rng.choice(list(PARENTS)), 103, odds=0.3)
    product = _usual_or_edge_case(rng, rng.randrange(N_PRODUCTS), 1, odds=0.33)
    peak_friday = date(2024, 3, 1) + timedelta(weeks=rng.randrange(12))
    sale_date = _usual_or_edge_case(rng, _random_date(rng), peak_friday, odds=0.3)
    return (
        _usual_or_edge_case(
            rng, record_id, None, record_id - 1, record_id + 2**43, -record_id
        ),
        _usual_or_edge_case(rng, PARENTS[municipality], None, -1, 8),
        _usual_or_edge_case(rng, municipality, None, 0, 150),
        _usual_or_edge_case(rng, product, None, -1, 999),
        _usual_or_edge_case(
            rng,
            sale_date,
            None,
            date(1900, 1, 1),
            date(1969, 12, 31),
            date(2099, 12, 31),
        ),
        _usual_or_edge_case(
            rng,
            int(rng.lognormvariate(2, 0.7)) + 1,
            None,
            0,
            -3,
            5000,
            INT_MAX,
            -INT_MAX - 1,
        ),
        rng.choice(STATUSES),
    )


def _make_sales(rng: random.Random) -> list[tuple]:
    sales = [
        _make_sale(rng, record_id) for record_id in range(2**22 - 1500, 2**22 + 1500)
    ]
    duplicate_entries = [
        (s[0] + rng.randrange(1, 8), *s[1:]) for s in sales[::15] if s[0] is not None
    ]
    default_fields = (1, 101, 1, date(2024, 4, 5), 6, "F")
    boundary_rows = [
        (record_id, *default_fields)
        for record_id in (LONG_MAX, LONG_MAX - 2, -LONG_MAX - 1, -LONG_MAX, 0)
    ]
    sales += (
        duplicate_entries
        + boundary_rows
        + sales[::20]
        + [(7, *default_fields)] * 600
        + [(None,) * 7] * 2
    )
    rng.shuffle(sales)
    return sales


def _random_price(rng: random.Random) -> Decimal | None:
    price = Decimal(rng.choice(["1000.00", "1010.00", "1200.50", "2999.99"]))
    return _usual_or_edge_case(
        rng, price, None, Decimal("0.00"), Decimal("9999999999.99"), odds=0.12
    )


def _make_products(rng: random.Random) -> list[tuple]:
    def random_name() -> str | None:
        drink = f"{rng.choice(['Cola', 'COLA', 'Kola', 'Limón', 'Limon'])} {rng.choice(SIZES)}"
        return _usual_or_edge_case(rng, drink, *PLACE_NAMES, odds=0.25)

    products = [
        (code, random_name(), _random_price(rng))
        for code in [*range(N_PRODUCTS + 3), 1, 2, None]
    ]
    near_duplicates = [
        (50 + n, name, Decimal(5))
        for n, name in enumerate(["Uva", " ÚVA", "uvas", "ubas"])
    ]
    return products + products[3:5] + near_duplicates


def _format_raw_value(rng: random.Random, value: object) -> str | None:
    if isinstance(value, date):
        text = _usual_or_edge_case(
            rng, rng.choice([f"{value}", f"{value:%d/%m/%Y}"]), *BAD_DATES
        )
    elif isinstance(value, int):
        text = _usual_or_edge_case(
            rng, rng.choice([f"{value}", f"{value:05d}", f"{value:+d}"]), *BAD_NUMBERS
        )
    else:
        text = value
    return text and _usual_or_edge_case(
        rng, text, f"\t{text}\xa0", f"{text}\n", f"\x0b\x0c{text}\r", odds=0.1
    )


def _make_raw_lines(rng: random.Random, stored_sales: list[tuple]) -> list[tuple]:
    incoming_sales = stored_sales[:150] + [
        _make_sale(rng, 3 * 10**9 + rng.randrange(400)) for _ in range(600)
    ]
    # The upload timestamps span the start of daylight saving time in many time zones.
    uploaded_at, lines = datetime(2024, 2, 28), []
    for index, sale in enumerate(incoming_sales + incoming_sales[::10]):
        uploaded_at += timedelta(minutes=rng.choice([0, 15, 30, 30, 45]))
        uploaded_at += timedelta(microseconds=_usual_or_edge_case(rng, 0, 1))
        office = _usual_or_edge_case(rng, "norte", "Norte", "sur", "", odds=0.4)
        fields = [_format_raw_value(rng, value) for value in sale]
        fields[2] = _usual_or_edge_case(
            rng, fields[2], *PLACE_NAMES, "ABREG", "san  jil", "Nabe", odds=0.1
        )
        lines.append((index * 3, office, uploaded_at, *fields))
    rng.shuffle(lines)
    return lines


def _make_sale_changes(rng: random.Random, raw_lines: list[tuple]) -> list[tuple]:
    numeric_id_lines = [
        line
        for line in raw_lines
        if (line[3] or "").isascii() and (line[3] or "").isdigit()
    ]
    changes = []
    for change_id in range(900):
        line = rng.choice(numeric_id_lines)
        delay = timedelta(
            hours=rng.choice([-1, 0, 30, 72]), microseconds=rng.choice([0, 0, 999_999])
        )
        record_id = _usual_or_edge_case(
            rng, min(int(line[3]), LONG_MAX), 7, 7, 7, 7, 7, None, odds=0.4
        )
        changes.append(
            (
                change_id,
                rng.choice("IUUDDX"),
                line[2] + delay,
                record_id,
                *_make_sale(rng, 1)[1:],
            )
        )
    changes += changes[::12]
    rng.shuffle(changes)
    return changes


def _make_product_changes(rng: random.Random) -> list[tuple]:
    changes = [
        (
            _usual_or_edge_case(rng, rng.randrange(N_PRODUCTS + 8), 1, odds=0.33),
            _usual_or_edge_case(
                rng, _random_date(rng), date(2024, 6, 30), date(2024, 4, 5), odds=0.2
            ),
            _usual_or_edge_case(rng, None, "Nuevo 1 L", "", odds=0.2),
            _usual_or_edge_case(rng, _random_price(rng), None, odds=0.2),
            None,
        )
        for _ in range(300)
    ]
    long_chain = [(code, code + 1) for code in range(20, 90)]
    cyclic_edges = [
        (2, 2),
        (3, 4),
        (4, 5),
        (5, 3),
        (6, 3),
        (7, 8),
        (7, 20),
        (9, 20),
        (10, 5000),
    ]
    changes += [
        (old, _random_date(rng), None, None, new)
        for old, new in long_chain + cyclic_edges
    ]
    change_log = [(change_id, *change) for change_id, change in enumerate(changes)]
    return change_log + change_log[::9]


def _make_geography(rng: random.Random) -> list[tuple]:
    rows = []
    for code, parent in [*list(PARENTS.items())[1:], (150, 1), (151, 99)] * 3:
        department = _usual_or_edge_case(rng, parent, 1, odds=0.1)
        region = _usual_or_edge_case(rng, parent % 3, 10, 2, odds=0.4)
        values = (
            department,
            rng.choice(PLACE_NAMES),
            code,
            rng.choice(PLACE_NAMES),
            region,
        )
        rows.append(tuple(_format_raw_value(rng, value) for value in values))
    return [
        *rows,
        ("98", None, "152", None, None),
        tuple(GEOGRAPHY_FIELDS),
        (None,) * 5,
    ]


def _make_csv_line(rng: random.Random, values: tuple, separator: str) -> str:
    fields = [(value or "").replace("\n", " ") for value in values]
    if rng.random() < 0.5:
        fields = ['"' + field.replace('"', '""') + '"' for field in fields]
    line = separator.join(fields)
    malformed_lines = [
        "",
        " ",
        line + separator,
        line[:-1],
        '"' + line,
        " " + line,
        line + "\r",
        '"' * 4001,
    ]
    return _usual_or_edge_case(rng, line, *malformed_lines, odds=0.2)


def _make_export_lines(rng: random.Random, raw_lines: list[tuple]) -> list[tuple]:
    file_names = ["a.csv", "a.csv", "año 1+2=3%.csv", "_x/y[1]*.csv", "007", "c:", ""]
    csv_lines = [
        _usual_or_edge_case(
            rng, _make_csv_line(rng, line[3:], ","), ",".join(SALE_FIELDS)
        )
        for line in raw_lines
    ]
    return [
        (index, rng.choice(file_names), text)
        for index, text in enumerate(csv_lines + csv_lines[:30])
    ]


def _make_geography_files(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    def encode_csv(encoding: str, separator: str, line_ending: str) -> bytes:
        lines = [
            separator.join(GEOGRAPHY_FIELDS),
            *(_make_csv_line(rng, r, separator) for r in rows),
        ]
        return line_ending.join(lines).encode(encoding, errors="replace")

    invalid_utf8 = b"\n1,\xf1\xe2\x82,2,b,3\n"
    return [
        (
            "uno.csv",
            "UTF-8",
            ",",
            b"\xef\xbb\xbf" + encode_csv("utf-8", ",", "\n") + invalid_utf8,
        ),
        ("dos 2.csv", "UTF-8", ";", encode_csv("utf-8", ";", "\r\n")),
        ("tres.csv", "ISO-8859-1", ";", encode_csv("latin-1", ";", "\r\n") + b"\r\n"),
        (
            "blank first line.csv",
            "ISO-8859-1",
            ";",
            b"\n" + encode_csv("latin-1", ";", "\n"),
        ),
        ("empty.csv", "UTF-8", ",", b""),
        ("wide.csv", "UTF-16", ",", encode_csv("utf-16", ",", "\n")),
        ("bars.csv", "UTF-8", "|", encode_csv("utf-8", "|", "\n")),
    ]
