"""Brute-force Python implementations of fraud signals and grouping, used to verify the distributed versions."""

from collections import Counter
from datetime import datetime, timedelta
from statistics import median
from typing import Any

from tests.support.tables import Record


def most_common_value(values: list[Any]) -> Any:
    counts = Counter(value for value in values if value is not None)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def _enrich_transaction(row: Record, countries: dict[str, str]) -> Record:
    day = row["date_id"] and datetime.strptime(row["date_id"], "%Y%m%d")
    time_of_day = (
        row["transaction_time"]
        and datetime.strptime(row["transaction_time"], "%H:%M:%S").time()
    )
    timestamp = datetime.combine(day, time_of_day) if day and time_of_day else None
    return row | {
        "day": day,
        "time": timestamp,
        "country": countries.get(row["location_id"]),
    }


def _add_history_features(row: Record, customer_rows: list[Record]) -> Record:
    preceding_rows = customer_rows[: customer_rows.index(row)] if customer_rows else []
    earlier_day_rows = [
        other
        for other in customer_rows
        if row["day"] and other["day"] and other["day"] < row["day"]
    ]
    amounts = [
        other["amount"] for other in customer_rows if other["amount"] is not None
    ]
    prior_amounts = [
        other["amount"] for other in earlier_day_rows if other["amount"] is not None
    ]
    time_deltas = [
        row["time"] - other["time"]
        for other in customer_rows
        if row["time"] and other["time"]
    ]
    return row | {
        "previous": (
            preceding_rows[-1] if preceding_rows else {"time": None, "country": None}
        ),
        "median": median(amounts) if amounts else None,
        "prior_median": median(prior_amounts) if prior_amounts else None,
        "window_count": sum(
            timedelta(0) <= delta <= timedelta(hours=1) for delta in time_deltas
        )
        or None,
        "is_first": bool(customer_rows)
        and row["merchant_id"]
        not in [None, *(other["merchant_id"] for other in preceding_rows)],
        "usual_country": most_common_value(
            [
                other["country"]
                for other in earlier_day_rows
                if row["day"] - other["day"] <= timedelta(30)
            ]
        ),
    }


def compute_history_features(
    fact_records: list[Record], locations: list[Record]
) -> dict[str, Record]:
    """Return each transaction with its customer history features, keyed by transaction id."""
    countries = {location["location_id"]: location["country"] for location in locations}
    rows = [_enrich_transaction(row, countries) for row in fact_records]
    rows.sort(key=lambda row: (row["time"] or datetime.max, row["transaction_id"]))

    def get_customer_rows(customer_id: str | None) -> list[Record]:
        return [
            row
            for row in rows
            if customer_id is not None and row["customer_id"] == customer_id
        ]

    return {
        row["transaction_id"]: _add_history_features(
            row, get_customer_rows(row["customer_id"])
        )
        for row in rows
    }


def compute_signals(row: Record, channels: list[Record]) -> tuple[int, ...]:
    """Compute the six fraud signals for a record from ``compute_history_features``."""
    previous, timestamp = row["previous"], row["time"]
    online_channel_ids = [
        channel["channel_id"]
        for channel in channels
        if (channel["channel_type"] or "").lower() == "online"
    ]
    country_changed = (
        None not in (row["country"], previous["country"])
        and row["country"] != previous["country"]
    )

    def exceeds_median_multiple(factor: int) -> bool:
        return (
            None not in (row["amount"], row["median"])
            and row["amount"] > factor * row["median"]
        )

    signals = (
        country_changed
        and timestamp
        and previous["time"]
        and timestamp - previous["time"] <= timedelta(hours=3),
        exceeds_median_multiple(5),
        timestamp and timestamp.hour < 5,
        (row["window_count"] or 0) >= 4,
        row["is_first"] and exceeds_median_multiple(3),
        row["channel_id"] in online_channel_ids,
    )
    return tuple(int(bool(signal)) for signal in signals)


def find_connected_components(fraud_records: list[Record]) -> list[set[str]]:
    """Group fraud transaction ids into connected components, linked by shared customer or merchant."""
    components = []
    for record in fraud_records:
        nodes = {
            (key, record[key])
            for key in ("transaction_id", "customer_id", "merchant_id")
            if record[key] is not None
        }
        components = [
            nodes.union(*(component for component in components if component & nodes)),
            *filter(nodes.isdisjoint, components),
        ]
    return [
        {value for key, value in component if key == "transaction_id"}
        for component in components
    ]
