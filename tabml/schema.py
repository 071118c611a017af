"""Declared schemas and vocabularies of the churn tables."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "customerID"
LABEL_RAW = "churnString"
LABEL = "churn"

# The four numeric customer fields.
NUMERIC_COLUMNS = ["seniorCitizen", "tenure", "monthlyCharges", "totalCharges"]

# Allowed values of each category column, in their canonical spelling.
CATEGORY_VALUES: dict[str, list[str]] = {
    "gender": ["Female", "Male"],
    "partner": ["No", "Yes"],
    "dependents": ["No", "Yes"],
    "phoneService": ["No", "Yes"],
    "multipleLines": ["No", "No phone service", "Yes"],
    "internetService": ["DSL", "Fiber optic", "No"],
    "onlineSecurity": ["No", "No internet service", "Yes"],
    "onlineBackup": ["No", "No internet service", "Yes"],
    "deviceProtection": ["No", "No internet service", "Yes"],
    "techSupport": ["No", "No internet service", "Yes"],
    "streamingTV": ["No", "No internet service", "Yes"],
    "streamingMovies": ["No", "No internet service", "Yes"],
    "contract": ["Month-to-month", "One year", "Two year"],
    "paperlessBilling": ["No", "Yes"],
    "paymentMethod": [
        "Bank transfer (automatic)",
        "Credit card (automatic)",
        "Electronic check",
        "Mailed check",
    ],
}
CATEGORY_COLUMNS = list(CATEGORY_VALUES)

# Allowed label values.
LABEL_VALUES = ["Yes", "No"]

# The text columns of typed rows that hold one of a few values or null.
LISTED_VALUES = CATEGORY_VALUES | {LABEL_RAW: LABEL_VALUES}

# The 21 customer columns in file order; the CSV binds to them by position.
CUSTOMER_COLUMNS = [
    "customerID", "gender", "seniorCitizen", "partner", "dependents", "tenure",
    "phoneService", "multipleLines", "internetService", "onlineSecurity",
    "onlineBackup", "deviceProtection", "techSupport", "streamingTV",
    "streamingMovies", "contract", "paperlessBilling", "paymentMethod",
    "monthlyCharges", "totalCharges", "churnString",
]

# Load columns that travel with every extract row.
LOAD_COLUMNS = ["src_file", "src_row", "extracted_at", "landed_at"]

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c in NUMERIC_COLUMNS else T.StringType(), True)
        for c in CUSTOMER_COLUMNS
    ]
)

LOAD_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType(), True),
        T.StructField("src_row", T.LongType(), True),
        T.StructField("extracted_at", T.TimestampNTZType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
)

BRONZE_SCHEMA = T.StructType(CUSTOMER_SCHEMA.fields + LOAD_SCHEMA.fields)

# Raw extract rows: every customer field as text, then the load columns.
RAW_EXTRACT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in CUSTOMER_COLUMNS] + LOAD_SCHEMA.fields
)


def clean_value_name(value: str) -> str:
    """Feature-name form of a category value: spaces deleted, '(' to '-', ')' deleted."""
    return value.replace(" ", "").replace("(", "-").replace(")", "")


def indicator_name(column: str, value: str, sql_safe: bool = True) -> str:
    """Indicator column name for one category value; '-' becomes '_' when sql_safe."""
    name = f"{column}_{clean_value_name(value)}"
    return name.replace("-", "_") if sql_safe else name


# The 41 indicator columns of the churn feature table, in table order.
INDICATOR_COLUMNS = [
    indicator_name(c, v) for c, values in CATEGORY_VALUES.items() for v in values
]

# Feature table column order: key, numbers, label, indicators.
FEATURE_COLUMNS = [KEY] + NUMERIC_COLUMNS + [LABEL] + INDICATOR_COLUMNS

# The 45 model inputs, in code-point order of their names as the model reads them
# (hyphenated form), which fixes the layout of assembled vectors.
MODEL_INPUTS_HYPHENATED = sorted(
    NUMERIC_COLUMNS
    + [indicator_name(c, v, sql_safe=False) for c, vs in CATEGORY_VALUES.items() for v in vs]
)
MODEL_INPUTS = [n.replace("-", "_") for n in MODEL_INPUTS_HYPHENATED]

SLICE_COLUMNS = ["seniorCitizen", "gender_Female"]
