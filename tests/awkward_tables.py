"""Synthetic input tables covering the edge cases and dirty data that their schemas allow."""

import math
import random
from datetime import datetime, timedelta

from tests.support import add_row_ids, weeks

# 202153 is an invalid ISO week, and the valid week 202114 is missing from the sales data.
WEEKS = sorted({*weeks(130), 202153} - {202114})
FUTURE_WEEKS = weeks(150)[130:]
EDGE_CASE_CODES = ["", " ", "A", "a", "a.0", "00a", " A ", "Ä/ö+1"]
EDGE_CASE_CODES += ['say "x",y', "two\r\nlines", "\U0001f34e"]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5]


def make_edge_case_tables(seed=0):
    rng = random.Random(seed)
    sales = _make_sales(rng)
    return dict(
        weekly_sales=sales,
        weekly_promos=_make_promos(rng),
        season_calendar=_make_calendar(rng),
        sales_restatements=_make_restatements(rng, sales),
        sales_files=_files(rng, ["SKU", "ISO_week", "Sales"]),
        promo_files=_files(rng, ["EAN", "ISO_week", "Promo_flag"]),
        season_files=_files(rng, ["Comment", "ISO_week", "SEASON"]),
        lineitem=add_row_ids(
            (
                rng.choice([1, 2**40, -7, None]),
                rng.choice([None, *[_random_timestamp(rng, 2020)] * 9]),
                value,
            )
            for value in EDGE_CASE_NUMBERS * 20 + [2.0] * 100
        ),
        orders=add_row_ids(
            (rng.choice([None, *[_random_timestamp(rng, 2020)] * 9]),)
            for _ in range(220)
        ),
    )


def _assign_shuffled_ids(rng, rows):
    """Prepend unique ids in random order, including negative ids and ids wider than 32 bits."""
    ids = rng.sample(range(-50, 2 * len(rows)), len(rows))
    return [
        (row_id if row_id % 3 else row_id * 2**33 + 3, *row)
        for row_id, row in zip(ids, rows)
    ]


def _random_timestamp(rng, year=2024):
    return datetime(year, 7, 1) + timedelta(
        days=rng.randrange(260), hours=rng.choice([0, 0, 13])
    )


def _make_sales(rng):
    def make_noisy_series(level):
        return [
            round(rng.gammavariate(4, level / 4) * (2 if t > 70 else 1), 3)
            for t in range(130)
        ]

    series = {
        code: make_noisy_series(5 + 9 * k)[k * 7 :]
        for k, code in enumerate(EDGE_CASE_CODES)
    }
    for n in (1, 2, 3, 5, 8, 15):
        series[f"last {n}"] = [float(rng.randint(1, 9)) for _ in range(n)]
    series |= {
        "constant": [0.1] * 130,
        "linear": [0.3 * t for t in range(1, 121)],
        "never sold": [0.0] * 40,
        "only returns": [-1.0, 0.0, -2.0] * 10,
        "rare": [rng.choice([0.0] * 6 + [4.0, 30.0]) for _ in range(130)],
        "stopped": [7.0, 9.0, 8.0] + [None] * 110,
    }
    rows = [
        (sku, week, value)
        for sku, values in series.items()
        for week, value in zip(WEEKS[-len(values) :], values)
        if value or rng.random() < 0.3
    ]
    rows += [
        tuple(map(rng.choice, (EDGE_CASE_CODES, WEEKS, EDGE_CASE_NUMBERS)))
        for _ in range(150)
    ]
    rows += [
        ("hot", WEEKS[60], rng.choice([0.0, 0.0, 0.0, 1.0, 2.0])) for _ in range(700)
    ]
    rows += [
        (None, 209901, 1.0),
        ("A", None, 2.0),
        (None, None, None),
        ("no week", None, 1.0),
    ]
    prices = [*EDGE_CASE_NUMBERS, 1.5, 2.5, 2.75, 3.0]
    stores = [None, 3, 4, 50]
    return _assign_shuffled_ids(
        rng,
        [
            (*row, rng.choice(prices), rng.choice(stores), _random_timestamp(rng))
            for row in rows
        ],
    )


def _make_promos(rng):
    codes = [
        *EDGE_CASE_CODES,
        "hot",
        "rare",
        "never sold",
        "unknown",
        "no week",
        "last 5",
        None,
    ]
    iso_weeks = [*WEEKS, *FUTURE_WEEKS, 202114, None]
    flags = [1, 1, 1, 1, 0, 2, -1, None]
    discounts = [None, math.nan, 10.0, 25.0]
    rows = [
        (*map(rng.choice, (codes, iso_weeks, flags, discounts)), _random_timestamp(rng))
        for _ in range(900)
    ]
    return _assign_shuffled_ids(rng, rows)


def _make_calendar(rng):
    seasons = ["WINTER", "SPRING", "SUMMER", "AUTUMN"]
    iso_weeks = [week for week in WEEKS + FUTURE_WEEKS if rng.random() < 0.95]
    rows = [(week, seasons[week % 100 // 14]) for week in iso_weeks]
    dirty_seasons = ["Winter", "SPRING ", "", None, "ÉTÉ"]
    rows += [
        (rng.choice([*iso_weeks, None]), rng.choice(dirty_seasons)) for _ in range(30)
    ]
    return _assign_shuffled_ids(rng, rows)


def _make_restatements(rng, sales):
    keys = [row[1:3] for row in sales if row[1] in ("A", "rare", None)][::9]
    keys += [
        ("new", WEEKS[100]),
        ("hot", WEEKS[60]),
        ("last 1", WEEKS[-1]),
        ("A", None),
    ] * 3
    values = [*EDGE_CASE_NUMBERS, 5.0, 6.0, 7.0]
    flags = [True, False, False, None]
    timestamps = [_random_timestamp(rng) for _ in range(6)]
    reasons = [None, "", "recount", "x" * 5000]
    choices = (values, flags, timestamps, reasons)
    rows = _assign_shuffled_ids(
        rng, [(*rng.choice(keys), *map(rng.choice, choices)) for _ in range(120)]
    )
    return rows + rng.sample(rows, 20)


def _files(rng, header):
    """Generate rows holding synthetic, deliberately malformed CSV files."""
    codes = [
        "007",
        "007",
        "007",
        "7",
        "x,y",
        'q"q',
        " padded ",
        "Ä",
        "",
        "NA",
        "na",
        "\t",
    ]
    iso_weeks = [
        *map(str, WEEKS[:30]),
        "2021-W07",
        "20211",
        "2021011",
        "٢٠٢١٠١",
        "null",
        "000012",
    ]
    values = [
        "1",
        "1",
        "0",
        "12",
        "1.0",
        "+1",
        "-2.5",
        ".5",
        "5.",
        "1e3",
        "1E-2",
        " 4 ",
        "",
        "NaN",
    ]
    values += [
        "1,250",
        "12 pcs",
        "inf",
        "Y",
        "1e999",
        "0x1F",
        "1d",
        "1.00",
        "1234567890",
        "-",
        ".",
    ]

    def format_line(fields):
        quoted = ('"' + field.replace('"', '""') + '"' for field in fields)
        return ",".join(quoted if rng.random() < 0.5 else fields)

    def make_csv():
        column_order = rng.sample(range(4), 4)
        column_names = [
            rng.choice([str, str.lower, str.upper])(name) for name in [*header, "Note"]
        ]
        lines = [format_line([column_names[k] for k in column_order])]
        for _ in range(40):
            fields = [*map(rng.choice, (codes, iso_weeks, values)), "text"]
            text = format_line([fields[k] for k in column_order])
            malformed_lines = ["", " ", text + ",", '"' + text, text[:-3]]
            malformed_lines += [" " + text, lines[0], text + "\r"]
            lines.append(text if rng.random() < 0.85 else rng.choice(malformed_lines))
        line_ending = rng.choice(["\n", "\r\n"])
        return (
            rng.choice(["", "\ufeff"])
            + line_ending.join(lines)
            + rng.choice(["", line_ending])
        )

    header_line = ",".join(header)
    contents = [make_csv() for _ in range(12)]
    contents += [
        contents[0],
        contents[0],
        None,
        None,
        "",
        "\n",
        header_line,
        f"\n{header_line}\n7,202001,1",
    ]
    contents += [
        ";".join(header) + "\n7;202001;1",
        f'"{header_line}\n7,202001,1',
        "7,202001,1\n7,202002,1",
    ]
    contents += [
        f"{header_line},{header[2]}\n7,202001,1,2",
        f'{header_line},Note\n7,202003,1,"{"ab" * 50_000}"',
    ]
    return _assign_shuffled_ids(
        rng, [(text, f"sender/{rng.randrange(2)}.csv") for text in contents]
    )


def make_boundary_value_tables():
    """Build tables with numbers, weeks and ids at the limits of their types, plus one normal SKU."""
    rng, int_max = random.Random(0), 2**31 - 1
    iso_weeks = [
        -int_max - 1,
        -101,
        -1,
        0,
        *weeks(106),
        999_999,
        int_max - 100,
        int_max,
    ]
    series = {"plain": [float(rng.randint(5, 50)) for _ in iso_weeks]}
    for name, magnitude in [
        ("tiny", 5e-324),
        ("small", 1e-200),
        ("large", 1e150),
        ("huge", 1.7e308),
    ]:
        series[name] = [magnitude * rng.choice([1, 1, -1, 0, 0.5]) for _ in iso_weeks]
    series["spiked"] = [1e18, *series["plain"][1:]]
    sales = [
        (sku, *row) for sku, values in series.items() for row in zip(iso_weeks, values)
    ]
    flags = [int_max, -int_max - 1, -999, 1]
    timestamps = [datetime(1, 1, 1), datetime(9999, 12, 31)]
    promos = [
        (*row[:2], rng.choice(flags), 1e308, rng.choice(timestamps))
        for row in sales[::3]
    ]
    sales = [(*row, -1e308, rng.choice(flags), rng.choice(timestamps)) for row in sales]
    return dict(
        weekly_sales=[
            (-(2**63), *sales[0]),
            *add_row_ids(sales[1:], 2**63 - len(sales)),
        ],
        weekly_promos=add_row_ids(promos, -(2**63)),
        season_calendar=add_row_ids(
            (week, f"season {week % 40}") for week in iso_weeks
        ),
        sales_restatements=add_row_ids(
            (*row[:3], False, row[-1]) for row in sales[::50]
        ),
        sales_files=[
            (2**63 - 1, "SKU,ISO_week,Sales\na,999999,1e308\na,000000,-1e-320")
        ],
        promo_files=[(-(2**63), "EAN,ISO_week,Promo_flag\na,999999,-999999999.0")],
        lineitem=add_row_ids((-(2**63), timestamp, 1e308) for timestamp in timestamps),
        orders=add_row_ids([(timestamps[0],)] * 2),
    )
