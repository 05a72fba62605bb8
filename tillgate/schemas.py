"""Declared layouts of the input tables and of the retail warehouse."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """A schema of nullable columns, in the order given."""
    return StructType([StructField(name, kind) for name, kind in types.items()])


TRANSACTION_SCHEMA = columns(
    invoice_no=STRING,
    invoice_date=DATE,
    user_id=LONG,
    gender_id=LONG,
    category_id=LONG,
    quantity=LONG,
    price=STRING,
    payment_method_id=LONG,
    shopping_mall_id=LONG,
    received_at=TIMESTAMP_NTZ,
)

FACT_SCHEMA = columns(
    invoice_no=STRING,
    invoice_date=DATE,
    user_id=LONG,
    full_name=STRING,
    gender_id=LONG,
    gender=STRING,
    category_id=LONG,
    category=STRING,
    quantity=LONG,
    price=DOUBLE,
    payment_method_id=LONG,
    payment_method=STRING,
    shopping_mall_id=LONG,
    shopping_mall=STRING,
)

INPUT_SCHEMAS = {
    "customer_transaction": TRANSACTION_SCHEMA,
    "stored_fact": FACT_SCHEMA,
    "master_user": columns(id=LONG, first_name=STRING, last_name=STRING),
    "master_gender": columns(id=LONG, gender_name=STRING),
    "master_category": columns(id=LONG, category=STRING, change_date=DATE),
    "master_payment_method": columns(id=LONG, payment_method=STRING, change_date=DATE),
    "master_shopping_mall": columns(id=LONG, shopping_mall=STRING, change_date=DATE),
    "master_files": columns(path=STRING, content=BINARY),
    "user_responses": columns(response_id=LONG, url=STRING, body=STRING),
    "toll_archives": columns(
        archive_id=LONG, received_at=TIMESTAMP_NTZ, content=BINARY
    ),
    "toll_lines": columns(
        delivery_id=LONG,
        file_name=STRING,
        line_no=LONG,
        line=STRING,
        received_at=TIMESTAMP_NTZ,
    ),
}

# What the till sent. Rows equal in these columns are copies, whenever they were received.
SALE_COLUMNS = tuple(
    name for name in TRANSACTION_SCHEMA.fieldNames() if name != "received_at"
)

# The staging table is laid out like the fact, but for the name of the gender label.
STAGING_COLUMNS = tuple(
    "gender_name" if name == "gender" else name for name in FACT_SCHEMA.fieldNames()
)

# The lookups that are kept as workbook sheets and receive daily changes.
SHEET_DIMENSIONS = ("category", "payment_method", "shopping_mall")

# The lookups whose label the fact stores in a column of the same name.
LABEL_DIMENSIONS = ("gender", *SHEET_DIMENSIONS)

# All lookups. A transaction points to each through the column "<dimension>_id".
DIMENSIONS = ("user", *LABEL_DIMENSIONS)
