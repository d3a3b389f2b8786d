"""Input tables with edge-case rows. All values, including malformed ones, are synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal

from linewright.schema import CSV_HEADERS, RULES_SCHEMA
from linewright.sources.tables import CSV_FILES, FEED, LEDGER, RAW_LINES, RULES
from tests.support import NEW_YEAR, TABLES, append_rows, typed_line

HOT_KEY = 7

_NULL_LIKE_VALUES = [None, "", "  ", "N/A", " null ", "none"]
_CSV_EDGE_CASES = ['Saw, 14" Wide', "Two\nLines", "Two\r\nLines", "Back\\", '"']
_TEXT_EDGE_CASES = {
    "order_id": [" so-2023-1 ", "SO2023", "", "SO-2023-1\n", "SO-2023-2\t"],
    "customer_id": ["ab-1", " AB-2", "  ", "N/A", "AB1"],
    "ship_mode": [
        "  express air  ",
        "same-day",
        "SAME-DAY",
        "Expres Air",
        "Express Ari",
        None,
        "",
    ],
    "customer_name": [
        *_NULL_LIKE_VALUES,
        "AVEL  BRINT",
        "Avél Brint",
        "Avel Brin",
        "vAel Brint",
        "Al",
        "B",
    ],
    "segment": [" retail ", "o'neil x_y 2ND", "Househole", "Household\xa0", None],
    "country_region": [" Veldoria ", None, "#1", "\\N"],
    "city": [*_NULL_LIKE_VALUES, "marlow ford", "Marlow Fjord", "Дунево"],
    "state_province": [*_NULL_LIKE_VALUES, "Westmark", "Eastmarkk"],
    "postal_code": [
        *_NULL_LIKE_VALUES,
        "1234.0",
        "1.0.0",
        " 01234",
        "Q41 207",
        "9.0\n",
    ],
    "region": ["WEST", "île verrane", "East", "East", "North, Far", "Wet", None, ""],
    "product_id": [None, "X-1", " wop-ha-1 ", "A\nB-CD-1", ""],
    "category": ["café goods", "Café Goods", "123", None],
    "sub_category": ["hand tools", "Benches", "Benches", None, ""],
    "product_name": [*_CSV_EDGE_CASES, "Item 3 ", None, ""],
}
_AMOUNT_EDGE_CASES = (
    *(
        "-100.5",
        "$1,349.85",
        "-$5",
        "$-5",
        "$ 8",
        "1,200",
        "5.",
        "03",
        "1.23455",
        "-0.00004",
    ),
    *(
        " 7.5 ",
        " -7.5",
        ".5",
        "1e3",
        "+5",
        "(5)",
        "$",
        "--4",
        "-1-2",
        "１２",
        "4.5\n",
        "-0",
        "",
    ),
    *(
        "0.00005",
        "2.500000000000000000",
        "20000.000000000000001",
        "9999999999.9999",
        None,
    ),
)
_EDGE_CASES_BY_COLUMN = {
    **_TEXT_EDGE_CASES,
    "sales": _AMOUNT_EDGE_CASES,
    "profit": _AMOUNT_EDGE_CASES,
    "quantity": ["-3", " 4 ", "007", "3.0", "+1", "2147483647", "", None],
    "discount": [
        "-0.2",
        "0",
        "0.10",
        "0.10005",
        "0.2001",
        "1",
        " 0.3",
        "20%",
        "0,2",
        "$0",
        None,
    ],
    "order_date": [
        *("01/04/2021", " 2021-01-04 "),
        *("2021/01/04", "2021-1-4", "44686", "2030-01-01", None),
    ],
    "ship_date": [
        "2024/02/29",
        *("02/29/2024", "2024-02-29\t", "1990-01-01", "2024-02-29 00:00", None),
    ],
}
_BLOCKING_VALUES = {
    "order_id": [None],
    "customer_id": [None],
    "sales": ["12345678901", "9999999999.99995", "9" * 45],
    "quantity": ["0", "-0", "2147483648", "-2147483648"],
    "discount": ["1.5", "100"],
    "order_date": ["2023-02-30", "13/01/2021", "0000-01-01"],
    "ship_date": ["2023/02/29"],
}
_RULES = [
    ("order_id", "required", None, None, None, 0),
    ("customer_name", "required", None, None, None, None),
    ("region", "allowed", ["West", None, "East"], None, None, 900),
    ("segment", "allowed", None, None, None, 2147483647),
    ("product_id", "shape", ["AAA-AA-9", "AAA-AA-99"], None, None, 5),
    ("sales", "range", None, 0, 20000, 5),
    ("profit", "range", None, -5, None, 500),
    ("quantity", "range", None, None, None, 0),
    ("city", "length", None, 6, 6, 1),
    ("row_id", "required", None, None, None, 0),
    ("Region", "required", None, None, None, 0),
    ("region", "checksum", None, None, None, 0),
]


def write_all(folder, seed: int = 1) -> str:
    rng = random.Random(seed)
    extreme_keys = [-5, 0, 2**40, 2**63 - 1]
    ledger = [
        _make_typed_line(rng, key, odd=0.2) for key in [*range(1, 500), *extreme_keys]
    ]
    keys = [
        rng.choice([HOT_KEY, index, index + rng.randrange(3)]) for index in range(700)
    ]
    raw_lines = [
        _make_raw_line(rng, key)
        for key in [*keys, *extreme_keys, *extreme_keys, None, None, 2**40 + 64]
    ]
    rules = [
        dict(zip(RULES_SCHEMA.names, (rule_id, *rule)))
        for rule_id, rule in enumerate(_RULES)
    ]
    tables = {
        LEDGER: ledger,
        RAW_LINES: raw_lines + rng.choices(raw_lines[:50], k=100),
        FEED: _make_feed_rows(rng, ledger),
        CSV_FILES: _make_csv_file_rows(rng),
        RULES: rules,
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            append_rows(table, folder, rows[part::3])
    return str(folder)


def write_empty_tables(folder) -> str:
    for table in TABLES:
        append_rows(table, folder, [])
    return str(folder)


def to_csv_text(lines, end="\n", quote_all=False) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = value == "" or any(char in text for char in ',"\r\n')
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or quote_all and text
            else text
        )

    records = [CSV_HEADERS, *(line.values() for line in lines)]
    return "".join(",".join(map(format_field, record)) + end for record in records)


def _make_typed_line(rng, key, odd: float) -> dict:
    def sample_skewed_id(cardinality: int) -> int:
        return rng.choice([1, rng.randrange(cardinality), rng.randrange(cardinality)])

    day_offset = rng.choice([rng.randrange(90), rng.randrange(800)])
    order_date = date(2021, 11, 1) + timedelta(days=day_offset)
    product_number = sample_skewed_id(25)
    line = typed_line(
        key,
        order_id=f"SO-2023-{sample_skewed_id(60)}",
        order_date=order_date,
        ship_date=order_date + timedelta(days=rng.choice([0, 1, 2, 3, 40])),
        customer_id=f"AB-{sample_skewed_id(40)}",
        postal_code=f"0{sample_skewed_id(300)}",
        product_id=f"WOP-HA-{product_number}",
        product_name=f"Item {product_number}",
        sales=rng.choice(
            ["0", "0.005", "10", "10", Decimal(rng.randrange(10**6)).scaleb(-4)]
        ),
        quantity=rng.choice([1, 1, 2, 7]),
        discount=rng.choice(["0", "0", "0.1", "0.2", "0.55", "1"]),
        profit=Decimal(rng.randrange(-(10**5), 2 * 10**5)).scaleb(-4),
    )
    return line | {
        name: rng.choice(_TEXT_EDGE_CASES[name])
        for name in _TEXT_EDGE_CASES
        if rng.random() < odd
    }


def _stringify_values(line: dict) -> dict:
    return {
        name: value if value is None or name == "row_id" else str(value)
        for name, value in line.items()
    }


def _make_raw_line(rng, key, stoppers: float = 0) -> dict:
    line = _stringify_values(_make_typed_line(rng, key, odd=0))
    for values_by_column, probability in (
        (_EDGE_CASES_BY_COLUMN, 0.12),
        (_BLOCKING_VALUES, stoppers),
    ):
        line |= {
            name: rng.choice(values)
            for name, values in values_by_column.items()
            if rng.random() < probability
        }
    return line


def _make_feed_rows(rng, ledger) -> list[dict]:
    keys = [
        rng.choice([HOT_KEY, rng.randrange(-2, 700), rng.randrange(40)])
        for _ in range(450)
    ]
    lines = [_make_raw_line(rng, key, stoppers=0.02) for key in [*keys, None, None]]
    lines += [_stringify_values(line) for line in ledger[:60]] + rng.choices(
        lines, k=60
    )
    jitter = [timedelta(microseconds=offset) for offset in (0, 0, 1, -1)]
    versions = [
        {
            "changed_at": NEW_YEAR
            + timedelta(minutes=30 * rng.randrange(150))
            + rng.choice(jitter)
        }
        | line
        for line in lines
    ]
    delays = [timedelta(hours=hours) for hours in (-1, 0.0004, 24.5, 25, 300)]
    return [
        {
            "feed_id": feed_id,
            "batch_id": rng.choice([1, rng.randrange(150), rng.randrange(150)]),
            "received_at": version["changed_at"] + rng.choice(delays),
            **version,
        }
        for feed_id, version in enumerate(versions + rng.choices(versions, k=80))
    ]


def _make_csv_file_rows(rng) -> list[dict]:
    def make_csv(*keys, **csv_options) -> str:
        return to_csv_text(
            [_make_raw_line(rng, key) for key in keys or rng.sample(range(200), 12)],
            **csv_options,
        )

    valid_csv = make_csv()
    contents = [
        *(
            valid_csv,
            valid_csv,
            valid_csv,
            make_csv(end="\r\n"),
            "\ufeff" + make_csv(quote_all=True),
            make_csv()[:-1],
        ),
        *(
            None,
            "",
            "",
            "\n",
            to_csv_text([]),
            "any header\n" + make_csv().partition("\n")[2],
        ),
        make_csv(" +5 ", None, -(2**63)),
        *(make_csv(1, key) for key in ("x", "", "1.0", 2**63, "5\t")),
        *(
            valid_csv + "\n",
            valid_csv + valid_csv,
            valid_csv + "1,2\n",
            valid_csv[:-1] + ",extra\n",
        ),
        *(make_csv("x") + "1,2\n", valid_csv + '9,"cut\noff', '"open header\n'),
    ]
    return [
        {
            "file_id": 100 - index,
            "file_name": f"orders_{index % 5}.csv",
            "received_at": NEW_YEAR + timedelta(hours=rng.randrange(999)),
            "content": content,
        }
        for index, content in enumerate(contents)
    ]
