"""Synthetic test data for a small retail chain, much dirtier than real data.

Nulls, ties, duplicates, boundary values and deliberately corrupted text are frequent, to exercise
the rare branches of every query. Row ids are negative, non-contiguous and stored out of order.
"""

import csv
import datetime as dt
import random
from decimal import Decimal

from tests.builders import to_csv
from tillbook.sources.schemas import EXPORT_COLUMNS

TILL_NAMES = [
    "Velmora",
    "Velmora 2",
    "Velmora 3",
    " Leading",
    "Kesh/Varo 1",
    "Zürn",
    "ZÜRN\tx y",
]
JOURNALS = [
    "Cash Box",
    "Cash Box",
    "Card Reader",
    "Store Credit Note",
    "Credit Card",
    "cash",
    "",
]
JOURNALS += ["Instant Card Link", "Insta via Talabat Credit Note", "Jebly"]
PERSON_NAMES = ["Ana", "ana", "Ana ", "Émile", "Ａda", "\U0001d400da", ""]
CUSTOMERS = ["Counter Guest"] * 12 + [f"Customer {n}" for n in range(20)] + PERSON_NAMES
PRODUCTS = [("Bag", "Packaging")] * 5 + [
    ("Kibble", "All / Food"),
    ("Kibble", "Food"),
    ('Leash 6", red', "Gear"),
    ("Ball\r\nwith note\\", "a / / Gear"),
    ("Trim", "Grooming Service"),
    ("Wash", "Grooming Service"),
    ("Bath", "All / Grooming Service"),
    ("Gift-Coupon 5", "Service-Bathclub"),
    ("Pass", "All / Service-Bathclub"),
    ("Loyalty Reward", "Discount"),
    ("Loyalty Card", "Food"),
    ("Promo", "Discount"),
    ("Unfiled", None),
    ("", ""),
]
PRICES = ["1", "2.500", "2.500", "4.0005", "'-1.5", "1'200.25", "0", "3e0 ", ".5", "7."]
QUANTITIES = ["1", "1", "1.0", "2", "3", "2.9996", "'-1.0", "-0.5", "0", "25e-1"]
INVALID_NUMBERS = [
    "",
    "'",
    "1,5",
    "1d",
    "1e9",
    "NaN",
    "Infinity",
    "٣",
    "1\n",
    "\t1",
    "0x1",
    "- 1",
]
INVALID_DATES = [
    "2021-02-29 10:00:00",
    "09/07/2021",
    "2021-7-9",
    " 2021-07-09",
    "0000-01-01",
    "",
]
TIMES = [
    " 02:30:00",
    " 10:00:00",
    " 10:30:00",
    " 23:59:59",
    " 00:00:00",
    "",
    " 24:00:00",
    "T10:00",
]
# Date ranges covering a leap day, both DST transitions and a year boundary.
DATE_RANGES = [
    (dt.date(2020, 2, 5), 26),
    (dt.date(2020, 7, 1), 3),
    (dt.date(2021, 3, 28), 1),
]
DATE_RANGES += [(dt.date(2021, 6, 1), 91)] * 6
DATE_RANGES += [(dt.date(2021, 10, 31), 1), (dt.date(2021, 12, 30), 4)]


def generate_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    export_rows = _generate_export(rng, orders=700, dirt=0.03)
    row_id = -(2**40)
    for row in export_rows:
        row_id += rng.choices([1, 9_000, 2**34], [94, 5, 1])[0]
        row["row_id"] = row_id
    payments = _generate_payments(rng, export_rows)
    rng.shuffle(export_rows)
    return {
        "pos_export": export_rows,
        "export_uploads": _generate_uploads(rng),
        "till_payments": payments,
        "monthly_targets": _generate_targets(rng),
        "shop_tills": [
            (
                n,
                rng.choice(TILL_NAMES[:5]),
                rng.choice(["A", "B", None]),
                rng.choice(["D", None]),
            )
            for n in range(9)
        ],
        "product_categories": [
            (1, None, "All"),
            (2, 1, "Food"),
            (3, 2, "Food"),
            (4, 6, "Gear"),
            (5, 4, "Packaging"),
            (6, 5, "Discount"),
            (7, 7, "Grooming Service"),
            (8, 99, ""),
            (9, 4, "Unused"),
        ],
        "product_prices": [
            (
                n,
                rng.choice(PRODUCTS)[0],
                _random_date(rng).replace(day=1),
                _random_amount(rng),
            )
            for n in range(70)
        ],
    }


def _random_date(rng: random.Random) -> dt.date:
    start_date, n_days = rng.choice(DATE_RANGES)
    return start_date + dt.timedelta(rng.randrange(n_days))


def _random_amount(rng: random.Random) -> Decimal | None:
    return rng.choice(
        [None, *map(Decimal, ["1", "2.5", "2.505", "2.506", "-3", "0", "40"])]
    )


def _generate_export(
    rng: random.Random, orders: int, dirt: float, ids: int = 2000
) -> list[dict]:
    def random_number(valid_values: list) -> str | None:
        return rng.choice(INVALID_NUMBERS if rng.random() < dirt / 2 else valid_values)

    def make_line() -> dict:
        name, category = rng.choice(PRODUCTS)
        price = random_number(PRICES)
        return {
            "journal": rng.choice(JOURNALS) if rng.random() < 0.05 else None,
            "salesperson": rng.choice(PERSON_NAMES) if rng.random() < dirt else None,
            "product_name": name,
            "product_category": category,
            "unit_price": price,
            "quantity": random_number(QUANTITIES),
            "discount_pct": random_number([None, None, "0", "10", "33.3335"]),
            "discount_fixed": random_number([None, None, None, "0.005", "0.006"]),
            "subtotal": random_number([price, price, *PRICES]),
        }

    def make_header() -> dict:
        order_date = f"{_random_date(rng)}{rng.choice(TIMES)}"
        return {
            "external_id": (
                "hot" if rng.random() < dirt * 3 else f"o{rng.randrange(ids)}"
            ),
            "pos_name": rng.choice(TILL_NAMES),
            "order_date": (
                rng.choice(INVALID_DATES) if rng.random() < dirt else order_date
            ),
            "status": rng.choice(["Posted", "Posted", "Cancelled", "cancelled"]),
            "order_total": rng.choice([*PRICES, "free"]),
            "customer": rng.choice(CUSTOMERS),
            "salesperson": rng.choice(PERSON_NAMES),
            "journal": rng.choice(JOURNALS),
        }

    rows = [make_line(), make_line()] if dirt else []
    for _ in range(orders):
        rows += [
            make_line() | make_header(),
            *(make_line() for _ in range(rng.choice([0, 0, 1, 2, 5]))),
        ]
    rows.append(
        make_line()
        | make_header()
        | {"pos_name": "Velmora", "order_date": "2021-07-09"}
    )
    return [{k: v for k, v in row.items() if rng.random() >= dirt * 2} for row in rows]


def _generate_uploads(rng: random.Random) -> list[tuple]:
    csv_texts: list[str | None] = [
        None,
        None,
        "",
        "",
        "\n\n",
        "not a table",
        to_csv([]),
    ]
    for _ in range(45):
        rows = _generate_export(
            rng, rng.choice([1, 2, 6]), dirt=rng.choice([0, 0, 0.03]), ids=260
        )
        rng.choice(rows)["customer"] = rng.choice(["NA", "#N/A N/A", "null", " NA"])
        columns = [
            *rng.sample([*EXPORT_COLUMNS, "Note"], 16),
            *rng.choice([[], ["Total"]]),
        ]
        line_end = rng.choice(["\n", "\r\n"])
        text = to_csv(
            rows, columns, line_end, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        malformed = [
            text + '"cut off',
            text + 'a"b',
            text + "," * 17,
            text.replace("Status", "x"),
        ]
        padded = line_end + text + line_end + "short,record"
        parseable = ["\N{BYTE ORDER MARK}" + text, padded, text.rstrip()]
        csv_texts.append(rng.choice([text] * 6 + parseable * 3 + malformed))
    csv_texts += rng.choices(csv_texts, k=12)
    return [
        (
            upload_id,
            dt.datetime(
                2021, rng.choice([3, 8]), 28, rng.choice([2, 3]), rng.choice([0, 30])
            ),
            "export.csv",
            rng.choice(["JUL"] * 8 + ["FEB", "Jul", None]),
            rng.choice(["2021"] * 8 + ["2020", "21", None]),
            text,
        )
        for upload_id, text in zip(
            rng.sample(range(-50, 500), len(csv_texts)), csv_texts
        )
    ]


def _generate_payments(rng: random.Random, export_rows: list[dict]) -> list[dict]:
    second = dt.timedelta(seconds=1)
    microsecond = dt.timedelta(microseconds=1)
    delays = [
        0 * microsecond,
        -microsecond,
        microsecond,
        1800 * second,
        1800 * second + microsecond,
        3000 * second,
    ]
    delays += [86400 * second, 86400 * second + microsecond]
    payments = []
    for row in export_rows:
        if "external_id" not in row:
            continue
        try:
            ordered_at = dt.datetime.fromisoformat(row.get("order_date", ""))
        except ValueError:
            ordered_at = dt.datetime(2021, 7, 31, 23, 45)
        for _ in range(rng.choice([0, 1, 1, 3])):
            paid_at = ordered_at + rng.choice(delays)
            nullable_fields = {
                "external_id": rng.choice([row["external_id"]] * 20 + ["stray"]),
                "pos_name": rng.choice(TILL_NAMES),
                "journal": rng.choice(JOURNALS),
                "amount": _random_amount(rng),
                "paid_at": paid_at,
            }
            fields = {
                name: value
                for name, value in nullable_fields.items()
                if rng.random() > 0.04
            }
            payments.append({"received_at": paid_at + rng.choice(delays), **fields})
    rng.shuffle(payments)
    payments = [{"payment_id": n, **payment} for n, payment in enumerate(payments)]
    return payments + rng.choices(payments, k=100)


def _generate_targets(rng: random.Random) -> list[tuple]:
    raw_values = [
        "10",
        "1'0",
        " 25 ",
        "2.4e+01",
        "0",
        "-5",
        "3000",
        "tbd",
        "240d",
        "1e999",
        "",
        None,
    ]
    return [
        (
            target_id,
            rng.choice(["Velmora", "Velmora", "", "Zürn", "velmora", None]),
            rng.choice(["JUN", "JUL", "JUL", "AUG", "FEB", "jul", None]),
            rng.choice(["2021", "2021", "2021", "2020", "0021", None]),
            rng.choice(["product", "grooming", "app", "App", None]),
            rng.choice(raw_values),
            dt.datetime(2021, 1, rng.choice([1, 2])),
        )
        for target_id in rng.sample(range(1000), 300)
    ]
