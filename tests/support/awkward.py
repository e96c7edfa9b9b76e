"""Generate a small dataset covering every table, in which nearly every row is an edge case.

All data, including the corrupted text, is synthetic. Values are drawn from short lists, so ties,
equal timestamps and boundary values are common. Keys are skewed: one customer, one merchant and
one transaction id each account for about a third of the rows.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from cardsieve.schemas import EXPORT_SCHEMA
from tests.support.tables import Record

CUSTOMERS = ["POOL"] * 7 + [
    None,
    None,
    "",
    "c1",
    "C1",
    "C1 ",
    "C2",
    "C3",
    "C4",
    "C5",
    "Ç6",
    "SHARED",
    'a,"b"\nc',
]
MERCHANTS = ["MEGA"] * 6 + [
    None,
    "",
    "M1",
    "m1",
    "M2",
    "M3",
    "M4",
    "M5",
    "M6",
    "M7",
    "SHARED",
]
CENTS = [
    None,
    None,
    0,
    -1,
    -2550,
    1,
    100,
    999,
    1000,
    1000,
    1000,
    1001,
    1500,
    3000,
    5000,
    5001,
    30_050,
    999_999_999_999,
]
TENURES = [None, None, 0, -3, 12, 13, 96]

SPELLING_VARIANTS = {
    "category": [
        None,
        "nan",
        "Unknown",
        " UNKNOWN",
        "fuel",
        "FUEL\t",
        "online  retail",
        "ONLINE RETAIL",
        "épicerie",
    ],
    "level": [
        None,
        "",
        "NaN ",
        "low",
        "LOW",
        "\xa0Medium",
        "high　",
        "very-high",
        "x " * 2000 + "end",
    ],
    "country": [
        None,
        None,
        " ",
        "uk",
        "Uk ",
        "USA",
        "usa",
        "france",
        "ÖSTERREICH",
        "côte d'ivoire",
        "pos",
    ],
    "channel": [None, "nAn", "online", " ONLINE ", "pos", "Atm", "uk", "mobile APP"],
    "account": [None, "current", "SAVINGS", "Premium\n", "o'neil plus"],
}
UNPARSEABLE_TIMESTAMPS = [
    None,
    "",
    " ",
    "soon",
    "2024-03-30",
    "2024-03-30T10:00:00",
    "2024-03-30 10:00",
    "2024-03-30  10:00:00",
    "2024-02-30 10:00:00",
    "2024-03-30 24:00:00",
    "30/03/24 10:00",
    "30/03/2024 10:00:00",
]

# Covers a DST gap: the test session's time zone skips from 01:00 to 02:00 on 31 March 2024.
DAYS = [
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2024, 3, 30),
    date(2024, 3, 31),
    date(2024, 4, 1),
]
SECONDS = [
    0,
    1,
    3599,
    3600,
    3601,
    5400,
    10_800,
    10_801,
    17_999,
    18_000,
    43_200,
    82_800,
    86_399,
]


def _random_timestamp(rng: Random) -> datetime:
    return datetime.combine(rng.choice(DAYS), datetime.min.time()) + timedelta(
        seconds=rng.choice(SECONDS)
    )


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.1 else value


def _random_amount(rng: Random) -> Decimal | None:
    cents = rng.choice(CENTS)
    return None if cents is None else Decimal(cents).scaleb(-2)


def _random_export_timestamp(rng: Random) -> str | None:
    timestamp = _random_timestamp(rng)
    unpadded = f"{timestamp.day}/{timestamp.month}/{timestamp.year} {timestamp.hour}:{timestamp.minute}"
    parseable = [
        f"{timestamp}",
        f" {timestamp}\xa0",
        f"{timestamp:%d/%m/%Y %H:%M}",
        unpadded,
    ]
    return rng.choice([*parseable, rng.choice(UNPARSEABLE_TIMESTAMPS)])


def _random_export_record(rng: Random) -> Record:
    amount = _random_amount(rng)
    return {
        "transaction_id": "T7" if rng.random() < 0.3 else f"T{rng.randrange(200, 600)}",
        "customer_id": rng.choice(CUSTOMERS),
        "merchant_id": rng.choice(MERCHANTS),
        "merchant_category": rng.choice(SPELLING_VARIANTS["category"]),
        "merchant_risk_tier": rng.choice(SPELLING_VARIANTS["level"]),
        "transaction_country": rng.choice(SPELLING_VARIANTS["country"]),
        "channel": rng.choice(SPELLING_VARIANTS["channel"]),
        "transaction_datetime": _random_export_timestamp(rng),
        "amount": None if amount is None else float(amount),
        "account_type": rng.choice(SPELLING_VARIANTS["account"]),
        "customer_home_country": rng.choice(SPELLING_VARIANTS["country"]),
        "customer_tenure_months": rng.choice(TENURES),
        "customer_risk_segment": rng.choice(SPELLING_VARIANTS["level"]),
    }


def _generate_raw_records(rng: Random) -> list[Record]:
    days = sorted(
        date(2024, 3, 30) + timedelta(rng.choice([0, 0, 0, 0, 1, 3, 4, 4]))
        for _ in range(400)
    )
    rows = [
        {"row_id": 3 * index - 50, "dt": day} | _random_export_record(rng)
        for index, day in enumerate(days)
    ]
    ids_only_record = {
        "transaction_id": "BARE",
        "customer_id": "BARE",
        "merchant_id": "BARE",
    }
    rows.append({"row_id": 5000, "dt": date(2024, 4, 3)} | ids_only_record)
    return rng.sample(rows, len(rows))


def _random_export_line(rng: Random) -> str:
    def format_csv_field(value: object) -> str:
        text = "" if value is None else str(value).replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.1
            else text
        )

    fields = [format_csv_field(value) for value in _random_export_record(rng).values()]
    invalid_amount_fields = [
        *fields[:8],
        rng.choice(["NaN", "$5", '"1,000.50"', "five"]),
        *fields[9:],
    ]
    return ",".join(
        rng.choice(
            [fields] * 6
            + [
                fields[:7],
                [*fields, ""],
                invalid_amount_fields,
                EXPORT_SCHEMA.names,
                [],
                [" "],
            ]
        )
    )


def _generate_export_lines(rng: Random) -> list[Record]:
    line_counts = {
        f"transactions/dt=2024-04-{day:02d}/transactions_export_{index:05d}.csv": line_count
        for index, (day, line_count) in enumerate([(5, 70), (5, 20), (6, 0), (8, 30)])
    }
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, line_count in line_counts.items()
        for line_no, text in enumerate(
            [
                ",".join(EXPORT_SCHEMA.names),
                *(_random_export_line(rng) for _ in range(line_count)),
            ],
            start=1,
        )
    ]


def _generate_flat_records(rng: Random) -> list[Record]:
    countries = [None, "", "UK", "USA", "Uk", "Austria", "Österreich", "Korea, South"]
    return [
        {
            "transaction_id": f"F{index}",
            "customer_id": rng.choice(CUSTOMERS),
            "merchant_id": rng.choice(MERCHANTS),
            "merchant_category": rng.choice(
                ["Unknown", "Unknown", "Unknown", "Fuel", "Travel"]
            ),
            "merchant_risk_tier": rng.choice([None, "Low", "High"]),
            "transaction_country": rng.choice(countries),
            "channel": rng.choice([None, "Online", "POS", "App"]),
            "transaction_ts": _maybe_null(rng, _random_timestamp(rng)),
            "amount": _random_amount(rng),
            "account_type": rng.choice([None, "Current", "Savings"]),
            "customer_home_country": rng.choice(countries),
            "customer_tenure_months": rng.choice(TENURES),
            "customer_risk_segment": rng.choice([None, None, "Low", "High"]),
        }
        for index in range(90)
    ]


def _random_fact_record(rng: Random, transaction_id: str) -> Record:
    timestamp = _random_timestamp(rng)
    return {
        "transaction_id": transaction_id,
        "customer_id": rng.choice(CUSTOMERS),
        "merchant_id": rng.choice(MERCHANTS),
        "location_id": rng.choice(
            [None, "LOC001", "LOC001", "LOC002", "LOC005", "LOC999", "LOC404"]
        ),
        "channel_id": rng.choice(
            [None, "CH01", "CH02", "CH03", "CH07", "CH99", "CH44"]
        ),
        "date_id": _maybe_null(rng, f"{timestamp:%Y%m%d}"),
        "transaction_time": _maybe_null(rng, f"{timestamp:%H:%M:%S}"),
        "amount": _random_amount(rng),
    }


def _generate_staged_records(rng: Random) -> list[Record]:
    def make_valid_batch(size: int) -> list[Record]:
        amounts = [Decimal("1.005"), Decimal("50.0049"), Decimal("30.0001"), None]
        return [
            _random_fact_record(rng, f"T{number}")
            | {"customer_id": "C2", "amount": rng.choice(amounts)}
            for number in rng.sample(range(280, 340), size)
        ]

    def make_invalid_batch(size: int) -> list[Record]:
        amounts = [
            Decimal("-1.005"),
            Decimal("-0.0001"),
            Decimal("999999999.9999"),
            None,
        ]
        return [
            _random_fact_record(rng, f"T{rng.choice([7, rng.randrange(280, 340)])}")
            | {"amount": rng.choice(amounts)}
            for _ in range(size)
        ]

    null_amount_batch = [row | {"amount": None} for row in make_valid_batch(20)]
    batches = [
        make_valid_batch(20),
        make_invalid_batch(30),
        make_valid_batch(3),
        null_amount_batch,
        make_valid_batch(40),
    ]
    rows = [
        row | {"load_date": date(2024, 4, day)}
        for day, batch in enumerate(batches, start=2)
        for row in batch
    ]
    return [
        row | {"stage_id": index}
        for index, row in enumerate(rng.sample(rows, len(rows)))
    ]


def _generate_dimensions(rng: Random) -> dict[str, list[Record]]:
    risk_levels = [None, "Low", "High", "Unknown", "All"]
    return {
        "wh_customer": [
            {
                "customer_id": customer_id,
                "account_type": rng.choice(
                    [None, "", " padded ", 'say "hi",\r\nthen\\go']
                ),
                "home_country": rng.choice([None, "UK", "USA"]),
                "tenure_months": rng.choice(TENURES),
                "risk_segment": rng.choice(risk_levels),
            }
            for customer_id in ["POOL", "C1", "C2", "C3", "Ç6", "#dormant"]
        ],
        "wh_merchant": [
            {
                "merchant_id": merchant_id,
                "category": rng.choice([None, "Unknown", "Fuel", "Travel"]),
                "risk_tier": rng.choice(risk_levels),
                "country": rng.choice([None, "UK"]),
            }
            for merchant_id in ["MEGA", "M1", "M2", "M3", "M4", "CLOSED"]
        ],
        "wh_location": [
            {"location_id": key, "country": country}
            for key, country in {
                "LOC001": "UK",
                "LOC002": "USA",
                "LOC005": "uk",
                "LOC999": None,
            }.items()
        ],
        "wh_channel": [
            {"channel_id": key, "channel_type": name}
            for key, name in dict(
                CH01="Online", CH02="POS", CH03="ONLINE", CH07="Unknown", CH99=None
            ).items()
        ],
        "wh_date": [
            {
                "date_id": "20240330",
                "full_date": date(2024, 3, 30),
                "month": 3,
                "quarter": 1,
                "is_weekend": True,
            },
            {"date_id": "20240331"},
        ],
    }


def _generate_labels(rng: Random) -> list[Record]:
    return [
        {
            "transaction_id": f"T{5 * rng.randrange(130)}",
            "is_fraud": rng.choice([True, False, False, None]),
            "fraud_type": rng.choice(
                [None, "Unknown", "velocity", "Velocity", "odd_hour"]
            ),
        }
        for _ in range(220)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate edge-case records for every table, keyed by table name."""
    rng = Random(seed)
    return _generate_dimensions(rng) | {
        "raw_transactions": _generate_raw_records(rng),
        "export_lines": _generate_export_lines(rng),
        "flat_transactions": _generate_flat_records(rng),
        "wh_fact": [
            _random_fact_record(rng, f"T{number}")
            for number in rng.sample(range(300), 300)
        ],
        "staged_fact": _generate_staged_records(rng),
        "fraud_labels": _generate_labels(rng),
    }
