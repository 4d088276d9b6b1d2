"""Customer exports: comparison of two of them, and the whole run from CSV files."""

import pytest
from attrition.plans import exports
from attrition.plans.common import load

NAN = float("nan")


def test_customer_statuses(spark):
    schema = "customerID string, bill double, plan string"
    before = spark.createDataFrame([
        ("same", NAN, None), ("same", NAN, None), ("null to nan", None, "x"), ("both", 1.0, "x"), ("twice", 1.0, "x"),
        ("twice", 1.0, "X"), ("gone", 1.0, "x"), (None, 1.0, "x"), ("spaced", 1.0, "x"),
    ], schema)
    after = spark.createDataFrame([
        ("same", NAN, None), ("null to nan", NAN, "x"), ("both", 2.0, "y"), ("twice", 1.0, "x"), ("new", 1.0, None),
        (None, 2.0, "y"), ("spaced", 1.0, "x "), ("new twice", 1.0, "x"), ("new twice", 2.0, "x"),
    ], schema)
    rows = {r[0]: (r[1], r[2]) for r in exports.customer_changes(before, after, ["bill", "plan"]).collect()}
    assert rows == {
        "same": ("unchanged", []), "null to nan": ("changed", ["bill"]), "both": ("changed", ["bill", "plan"]),
        "twice": ("ambiguous", []), "gone": ("missing", []), "new": ("added", []), "spaced": ("changed", ["plan"]),
        "new twice": ("ambiguous", []),
    }


def test_file_without_a_needed_column_stops_the_run(spark, tmp_path):
    (tmp_path / "a.csv").write_text("customerID,tenure,MonthlyCharges,TotalCharges,Churn\na,1,2,3,Yes\n")
    (tmp_path / "b.csv").write_text("customerID,tenure,MonthlyCharges,TotalCharges\nb,1,2,3\n")
    with pytest.raises(ValueError, match="b.csv lacks required"):
        exports.train_and_score_files(spark, str(tmp_path), str(tmp_path))
