"""Declared schemas and constraints of the seven raw tables.

The source system declares every column NOT NULL and the first column of
each table its primary key. Extracts do not honour that, so the schemas
here are nullable and the rules live in :mod:`churnscope.operators.integrity`.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
DATE = T.DateType()
INT = T.IntegerType()
MONEY = T.DecimalType(10, 2)
TIMESTAMP = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", STRING),
        ("registration_date", DATE),
        ("date_of_birth", DATE),
        ("name", STRING),
        ("email", STRING),
        ("address", STRING),
    ),
    "plans": _schema(
        ("plan_id", STRING),
        ("plan_name", STRING),
        ("plan_description", STRING),
        ("plan_duration", INT),
        ("price", MONEY),
    ),
    "phone_number": _schema(
        ("phone_id", STRING),
        ("customer_id", STRING),
        ("phone_number", STRING),
        ("activation_date", DATE),
    ),
    "subscriptions": _schema(
        ("subscription_id", STRING),
        ("customer_id", STRING),
        ("phone_id", STRING),
        ("plan_id", STRING),
        ("start_date", DATE),
        ("end_date", DATE),
    ),
    "payments": _schema(
        ("payment_id", STRING),
        ("subscription_id", STRING),
        ("customer_id", STRING),
        ("payment_date", DATE),
        ("payment_method", STRING),
        ("amount", MONEY),
    ),
    "customer_service_rep": _schema(
        ("csr_id", STRING),
        ("csr_name", STRING),
        ("employment_type", STRING),
    ),
    "support_requests": _schema(
        ("request_id", STRING),
        ("customer_id", STRING),
        ("open_time", TIMESTAMP),
        ("closed_time", TIMESTAMP),
        ("request_type", STRING),
        ("csr_id", STRING),
    ),
}

# Tables in parent-before-child order, as they would be loaded.
TABLE_NAMES: tuple[str, ...] = (
    "customers",
    "plans",
    "phone_number",
    "subscriptions",
    "payments",
    "customer_service_rep",
    "support_requests",
)

# Primary key (first column) of every table.
PRIMARY_KEYS: dict[str, str] = {name: SCHEMAS[name].fieldNames()[0] for name in TABLE_NAMES}

# Declared VARCHAR(n) limits, in characters. address and plan_description are unlimited TEXT.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "customers": {"customer_id": 8, "name": 100, "email": 255},
    "plans": {"plan_id": 8, "plan_name": 100},
    "phone_number": {"phone_id": 8, "customer_id": 8, "phone_number": 15},
    "subscriptions": {"subscription_id": 10, "customer_id": 8, "phone_id": 8, "plan_id": 8},
    "payments": {"payment_id": 12, "subscription_id": 10, "customer_id": 8, "payment_method": 20},
    "customer_service_rep": {"csr_id": 12, "csr_name": 100, "employment_type": 20},
    "support_requests": {"request_id": 20, "customer_id": 8, "request_type": 50, "csr_id": 12},
}

# Allowed values of the CHECK constraints, exactly as declared.
PAYMENT_METHODS: tuple[str, ...] = ("Credit Card", "Debit Card", "Bank Transfer", "Cash", "PayPal")
EMPLOYMENT_TYPES: tuple[str, ...] = ("Full-time", "Part-time")
REQUEST_TYPES: tuple[str, ...] = (
    "Billing & Payments",
    "Technical Support",
    "Service & Account Management",
    "Security & Fraud",
    "General Inquiry",
)
PLAN_DURATIONS: tuple[int, ...] = (28, 365)

# Columns declared UNIQUE besides the primary keys.
UNIQUE_COLUMNS: dict[str, tuple[str, ...]] = {
    "phone_number": ("phone_number",),
    "payments": ("subscription_id",),
}

# The eight declared foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("phone_number", "customer_id", "customers", "customer_id"),
    ("subscriptions", "customer_id", "customers", "customer_id"),
    ("subscriptions", "phone_id", "phone_number", "phone_id"),
    ("subscriptions", "plan_id", "plans", "plan_id"),
    ("payments", "subscription_id", "subscriptions", "subscription_id"),
    ("payments", "customer_id", "customers", "customer_id"),
    ("support_requests", "customer_id", "customers", "customer_id"),
    ("support_requests", "csr_id", "customer_service_rep", "csr_id"),
)


def type_name(dtype: T.DataType) -> str:
    """Short declared type name used in reports: string, date, int, decimal(10,2), timestamp_ntz."""
    if isinstance(dtype, T.IntegerType):
        return "int"
    return dtype.simpleString()
