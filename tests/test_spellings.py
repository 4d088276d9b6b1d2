"""Spellings of one category are found and united."""

from attrition.operators.spellings import plain_spelling, spellings, unite
from attrition.plans import exports
from tests.support import compare, tables


def test_plain_spelling():
    assert plain_spelling(" Cre\u0301dit \t\xa0Card\u2003") == plain_spelling("CR\xc9DIT card") == "cr\xe9dit card"
    assert plain_spelling("credit card") != plain_spelling("cr\xe9dit card")
    assert plain_spelling("a\u200bb") == "a\u200bb" and plain_spelling("\x1fa") == "\x1fa"  # neither is white space
    assert plain_spelling(" \u3000\u2009") == ""


def test_most_frequent_spelling_wins(spark):
    schema = "id int, plan string, `the area` string"
    one = spark.createDataFrame([(1, "Yes", "yes"), (1, "Yes", None), (2, "yes", "N"), (3, None, "n ")], schema)
    two = spark.createDataFrame([(4, "yes", "n"), (5, " YES", "n "), (6, "yes", "")], schema)
    columns = ["plan", "the area"]
    found = spellings([one, two], columns)
    assert {tuple(r) for r in found.collect()} == {
        ("plan", "Yes", "yes", 2), ("plan", "yes", "yes", 3), ("plan", " YES", "yes", 1), ("the area", "yes", "yes", 1),
        ("the area", "N", "n ", 1), ("the area", "n ", "n ", 2), ("the area", "n", "n ", 1), ("the area", "", "", 1),
    }
    united = unite(one, found, columns)
    assert united.columns == one.columns
    assert sorted(map(str, united.collect())) == sorted(map(str, spark.createDataFrame(
        [(1, "yes", "yes"), (1, "yes", None), (2, "yes", "n "), (3, None, "n ")], schema).collect()))
    assert spellings([one.limit(0)], columns).count() == 0


def test_rows_are_not_shuffled_by_their_categories(spark):
    rows = spark.createDataFrame([("yes",), ("Yes",), ("yes",), (None,)], "plan string")
    # Made-up free text that no spelling replaces makes the list of spellings large.
    junk = spark.range(200).selectExpr("'plan' column_name", "repeat(id, 500) value", "repeat(id, 500) category", "1L n_rows")
    found = spellings([rows], ["plan"]).unionByName(junk).localCheckpoint()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        united = unite(rows, found, ["plan"])
        plan = united._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(str(r.plan) for r in united.collect()) == ["None", "yes", "yes", "yes"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_second_run_changes_nothing(spark, tmp_path):
    first = exports.harmonise_tables(spark, tables("odd"), str(tmp_path / "1"))
    again = exports.harmonise_tables(spark, str(tmp_path / "1"), str(tmp_path / "2"))
    assert first.count() >= again.count() > 0 and again.where("value != category").isEmpty()
    for name in ("accounts", "accounts_drifted", "request_log"):
        once, twice = (spark.read.parquet(str(tmp_path / k / f"{name}.parquet")) for k in "12")
        assert not compare(once.toPandas(), twice.toPandas())
        assert once.count() == spark.read.parquet(f"{tables('odd')}/{name}.parquet").count()
