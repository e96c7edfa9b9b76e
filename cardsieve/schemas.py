"""Table schemas and the documented values of the categorical columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)
# The median of an even number of amounts can fall on half a cent.
MONEY_MEDIAN = DecimalType(13, 3)

UNKNOWN = "Unknown"

# The documented values of each categorical column.
COUNTRIES = ("UK", "Germany", "Ireland", "USA", "France", "Spain")
RISK_LEVELS = ("Low", "Medium", "High")
CATEGORIES = (
    "Groceries",
    "Electronics",
    "Travel",
    "Dining",
    "Fashion",
    "Fuel",
    "Entertainment",
    "Online Retail",
)
DOMAINS = {
    "merchant_category": CATEGORIES,
    "merchant_risk_tier": RISK_LEVELS,
    "transaction_country": COUNTRIES,
    "channel": ("Online", "POS", "ATM"),
    "account_type": ("Current", "Savings", "Premium"),
    "customer_home_country": COUNTRIES,
    "customer_risk_segment": RISK_LEVELS,
}
CATEGORICALS = tuple(DOMAINS)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, not position, and cast them to the declared types."""
    actual_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        *(
            (
                field.name
                if actual_types.get(field.name) == field.dataType
                else F.col(field.name).cast(field.dataType)
            )
            for field in schema
        )
    )


EXPORT_SCHEMA = build_schema(
    transaction_id=TEXT,
    customer_id=TEXT,
    merchant_id=TEXT,
    merchant_category=TEXT,
    merchant_risk_tier=TEXT,
    transaction_country=TEXT,
    channel=TEXT,
    transaction_datetime=TEXT,
    amount=DoubleType(),
    account_type=TEXT,
    customer_home_country=TEXT,
    customer_tenure_months=DoubleType(),
    customer_risk_segment=TEXT,
)

RAW_SCHEMA = build_schema(
    row_id=LongType(),
    dt=DateType(),
    **(
        {field.name: field.dataType for field in EXPORT_SCHEMA}
        | {"customer_tenure_months": IntegerType()}
    ),
)

FLAT_SCHEMA = build_schema(
    transaction_id=TEXT,
    customer_id=TEXT,
    merchant_id=TEXT,
    merchant_category=TEXT,
    merchant_risk_tier=TEXT,
    transaction_country=TEXT,
    channel=TEXT,
    transaction_ts=TimestampNTZType(),
    amount=MONEY,
    account_type=TEXT,
    customer_home_country=TEXT,
    customer_tenure_months=IntegerType(),
    customer_risk_segment=TEXT,
)

FACT_SCHEMA = build_schema(
    transaction_id=TEXT,
    customer_id=TEXT,
    merchant_id=TEXT,
    location_id=TEXT,
    channel_id=TEXT,
    date_id=TEXT,
    transaction_time=TEXT,
    amount=MONEY,
)

STAGED_FACT_SCHEMA = build_schema(
    stage_id=LongType(),
    load_date=DateType(),
    **(
        {field.name: field.dataType for field in FACT_SCHEMA}
        | {"amount": DecimalType(13, 4)}
    ),
)

# Fact columns plus lineage columns that identify the source staging row.
LOADED_FACT_SCHEMA = StructType(
    [*FACT_SCHEMA, STAGED_FACT_SCHEMA["load_date"], STAGED_FACT_SCHEMA["stage_id"]]
)

CUSTOMER_SCHEMA = build_schema(
    customer_id=TEXT,
    account_type=TEXT,
    home_country=TEXT,
    tenure_months=IntegerType(),
    risk_segment=TEXT,
)
MERCHANT_SCHEMA = build_schema(
    merchant_id=TEXT, category=TEXT, risk_tier=TEXT, country=TEXT
)
LOCATION = build_schema(location_id=TEXT, country=TEXT)
CHANNEL_SCHEMA = build_schema(channel_id=TEXT, channel_type=TEXT)
DATE_SCHEMA = build_schema(
    date_id=TEXT,
    full_date=DateType(),
    month=IntegerType(),
    quarter=IntegerType(),
    day_of_week=TEXT,
    is_weekend=BooleanType(),
)

EXPORT_LINES_SCHEMA = build_schema(file_path=TEXT, line_no=LongType(), line_text=TEXT)
LABELS_SCHEMA = build_schema(
    transaction_id=TEXT, is_fraud=BooleanType(), fraud_type=TEXT
)

# The first column of every star schema table is its primary key.
FACT_TABLE = "wh_fact"
DIMENSION_SCHEMAS = {
    "wh_customer": CUSTOMER_SCHEMA,
    "wh_merchant": MERCHANT_SCHEMA,
    "wh_location": LOCATION,
    "wh_channel": CHANNEL_SCHEMA,
    "wh_date": DATE_SCHEMA,
}
STAR_TABLE_SCHEMAS = DIMENSION_SCHEMAS | {FACT_TABLE: FACT_SCHEMA}

TABLE_SCHEMAS = STAR_TABLE_SCHEMAS | {
    "export_lines": EXPORT_LINES_SCHEMA,
    "raw_transactions": RAW_SCHEMA,
    "flat_transactions": FLAT_SCHEMA,
    "staged_fact": STAGED_FACT_SCHEMA,
    "fraud_labels": LABELS_SCHEMA,
}


def primary_key(table_name: str) -> str:
    """Return the primary key column of a star schema table."""
    return STAR_TABLE_SCHEMAS[table_name].names[0]
