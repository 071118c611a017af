"""Typing and validation of raw extract rows, including a headed CSV bound by position."""

from pyspark.sql import functions as F

from tabml import schema as S
from tabml.sources import extract as X


def raw_row(**over):
    base = {
        "customerID": "000000001-ABCD", "gender": "Female", "seniorCitizen": "0", "partner": "Yes",
        "dependents": "No", "tenure": "12", "phoneService": "Yes", "multipleLines": "No",
        "internetService": "DSL", "onlineSecurity": "No", "onlineBackup": "Yes", "deviceProtection": "No",
        "techSupport": "No", "streamingTV": "No", "streamingMovies": "No", "contract": "One year",
        "paperlessBilling": "Yes", "paymentMethod": "Mailed check", "monthlyCharges": "20.25",
        "totalCharges": "243.00", "churnString": "No",
    }
    base.update(over)
    return [base[c] for c in S.CUSTOMER_COLUMNS] + ["f.csv", 1, None, None]


def frame(spark, rows):
    return spark.createDataFrame(rows, S.RAW_EXTRACT_SCHEMA)


def test_numbers_blank_space_text_become_null(spark):
    rows = [raw_row(totalCharges=v) for v in ["", " ", "N/A", "$12.50", "1e3", " 7.5 ", "-2", "3."]]
    got = [r.totalCharges for r in X.type_extract(frame(spark, rows)).collect()]
    assert got == [None, None, None, None, 1000.0, 7.5, -2.0, None]


def test_categories_match_ignoring_case_and_spaces(spark):
    rows = [raw_row(contract=v) for v in [" one YEAR ", "Three year", None, "two year"]]
    got = [r.contract for r in X.type_extract(frame(spark, rows)).collect()]
    assert got == ["One year", None, None, "Two year"]


def test_key_trimmed_and_upper_cased(spark):
    rows = [raw_row(customerID=v) for v in [" 000000001-abcd ", "", None]]
    got = [r.customerID for r in X.type_extract(frame(spark, rows)).collect()]
    assert got == ["000000001-ABCD", None, None]


def test_problems_sorted_and_complete(spark):
    rows = [
        raw_row(customerID="  ", churnString="maybe", tenure="N/A", gender="Other"),
        raw_row(churnString=None),
        raw_row(partner=None, tenure=""),
        raw_row(),
    ]
    got = [r.problems for r in X.quarantine_rows(frame(spark, rows)).collect()]
    assert got == [["churnString", "customerID", "gender", "tenure"], ["churnString"]]


def test_row_count_unchanged(spark):
    rows = [raw_row(), raw_row(), raw_row(customerID=None)]
    assert X.type_extract(frame(spark, rows)).count() == 3


def test_csv_binds_by_position(spark, tmp_path):
    # Made-up CSV with header names that differ from the schema.
    header = ",".join(f"col{i}" for i in range(21))
    line = "000000009-ZZZZ,Male,1,No,No,3,Yes,Yes,Fiber optic,No,No,No,No,Yes,Yes,Month-to-month,Yes,Electronic check,70.5, ,Yes"
    (tmp_path / "extract.csv").write_text(header + "\n" + line + "\n")
    raw = X.read_extract_csv(spark, str(tmp_path / "extract.csv"))
    typed = X.type_extract(raw.withColumn("src_row", F.lit(1).cast("long")).withColumn("extracted_at", F.col("landed_at")))
    r = typed.first()
    assert r.customerID == "000000009-ZZZZ" and r.contract == "Month-to-month"
    assert r.monthlyCharges == 70.5 and r.totalCharges is None and r.src_file == "extract.csv"
