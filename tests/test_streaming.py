"""Streaming jobs: equal to batch on closed windows, and exactly once across restarts.

The request log is copied into a table folder in two parts split by the time
of logging, so the second part holds late rows of windows that the first run
has closed. The second run resumes from the same checkpoint.
"""

import pytest
from pyspark.sql import functions as F

from attrition.operators import drift as drift_ops
from attrition.operators.traffic import first_logged_copies
from attrition.plans.common import load
from attrition.streaming import audience, dedupe, histograms, monitor, scheduled, volume
from attrition.streaming.common import StreamFolders, table_stream
from attrition.streaming.histograms import read_histograms, upsert_histograms
from tests.support import compare

SPLIT_DAY = "2026-03-16 12:00:00"


@pytest.fixture(scope="module")
def log_parts(spark, tmp_path_factory):
    from tests.support import tables

    source = tables("sf0.01")
    root = str(tmp_path_factory.mktemp("log"))
    log = load(spark, source, "request_log")
    first = log.filter(F.col("logged_at") < F.lit(SPLIT_DAY).cast("timestamp"))
    second = log.filter(F.col("logged_at") >= F.lit(SPLIT_DAY).cast("timestamp"))
    return source, root, first, second, log


def _add(part, root):
    part.coalesce(1).write.mode("append").parquet(f"{root}/request_log.parquet")


def _closed(df, log):
    last = log.agg(F.max("ts")).first()[0]
    return df.filter(F.col("window_end") <= F.lit(last) - F.expr("INTERVAL 1 HOUR"))


def _same(a, b):
    """Equal as bags of rows, doubles within rounding (sums may run in any order)."""
    cols = a.columns
    return not compare(a.toPandas(), b.select(*cols).toPandas())


def test_restarts(spark, log_parts, tmp_path):
    source, root, first, second, log = log_parts
    settings = load(spark, source, "drift_settings")
    features = drift_ops.monitored_features(settings, log.columns)
    runs = {
        "volume": StreamFolders(str(tmp_path / "volume")),
        "hist": StreamFolders(str(tmp_path / "hist")),
        "dedupe": StreamFolders(str(tmp_path / "dedupe")),
        "monitor": StreamFolders(str(tmp_path / "monitor")),
    }

    def run_all():
        return {
            "volume": volume.run_request_volume(table_stream(spark, root, "request_log"), runs["volume"]),
            "hist": histograms.run_histograms(table_stream(spark, root, "request_log"), features, runs["hist"]),
            "dedupe": dedupe.run_dedupe(table_stream(spark, root, "request_log"), runs["dedupe"]),
            "monitor": monitor.run_monitor(table_stream(spark, root, "request_log"), settings, runs["monitor"]),
        }

    _add(first, root)
    run_all()
    _add(second, root)
    out = run_all()

    expected_volume = _closed(volume.request_volume(log).drop("last_ts"), log)
    assert _same(out["volume"], expected_volume)

    values = drift_ops.request_feature_values(log, features)
    expected_hist = _closed(drift_ops.window_histograms(values), log)
    assert _same(out["hist"], expected_hist)

    expected_dedupe = first_logged_copies(log).select(*log.columns)
    assert out["dedupe"].count() == expected_dedupe.select("request_id").distinct().count()
    assert _same(out["dedupe"].select(*log.columns), expected_dedupe)

    alerts = drift_ops.drift_alerts(drift_ops.drift_over_windows(expected_hist), settings)
    assert _same(out["monitor"], alerts)

    # Nothing new: a third run changes no table.
    again = run_all()
    for name in ("volume", "hist", "dedupe", "monitor"):
        assert _same(again[name], out[name]), name


def test_upsert_is_replay_safe(spark, log_parts, tmp_path):
    source, _, _, _, log = log_parts
    features = drift_ops.monitored_features(load(spark, source, "drift_settings"), log.columns)
    table = str(tmp_path / "histograms")

    def hist(part):
        return drift_ops.window_histograms(drift_ops.request_feature_values(part, features))

    early, late = (log.filter((F.col("ts") < F.lit("2026-03-16").cast("timestamp")) == side) for side in (True, False))
    zone = spark.conf.get("spark.sql.session.timeZone")
    for part in (late, early, late):
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # days stay UTC days
        try:
            upsert_histograms(hist(part), table)
        finally:
            spark.conf.set("spark.sql.session.timeZone", zone)
    assert _same(read_histograms(spark, table), hist(log))


def test_monitor_batch_replay_changes_nothing(spark, log_parts, tmp_path):
    source, _, first, _, _ = log_parts
    settings = load(spark, source, "drift_settings")
    folders = StreamFolders(str(tmp_path / "replay"))
    # A stopped attempt left half a batch behind.
    (tmp_path / "replay/requests/batch_id=0/attempt=a0").mkdir(parents=True)
    (tmp_path / "replay/requests/batch_id=0/attempt=a0/part-0.parquet").write_text("half")
    monitor.monitor_batch(first, 0, settings, folders, 0)
    before_hist = histograms.stored_histograms(spark, folders).toPandas()
    before_alerts = monitor.latest_alerts(spark, folders).toPandas()
    assert len(before_hist) and len(before_alerts)
    # The same micro-batch delivered again after a failure.
    monitor.monitor_batch(first, 0, settings, folders, 0)
    assert not compare(histograms.stored_histograms(spark, folders).toPandas(), before_hist)
    assert not compare(monitor.latest_alerts(spark, folders).toPandas(), before_alerts)


STREAMS = [
    scheduled.scheduled_drift_monitor, audience.distinct_customers_over_days, histograms.stream_window_histograms,
    monitor.drift_monitor_stream, dedupe.dedupe_request_stream, volume.stream_request_volume,
]


@pytest.mark.parametrize("job", STREAMS, ids=lambda j: j.__name__)
def test_empty_log_then_rows_in_parts(spark, log_parts, tmp_path, job):
    """An empty first batch gives an empty result; what comes later counts as if it had come at once."""
    source, _, first, second, log = log_parts
    tables_dir, state = str(tmp_path), str(tmp_path / "state")
    load(spark, source, "drift_settings").write.parquet(f"{tables_dir}/drift_settings.parquet")
    _add(log.limit(0), tables_dir)
    assert job(spark, tables_dir, state).count() == 0
    _add(first, tables_dir)
    job(spark, tables_dir, state)
    _add(second, tables_dir)
    # Estimated counts depend on the order in which sketches are merged.
    assert _same(job(spark, tables_dir, state).drop("n_customers"), job(spark, source).drop("n_customers"))


def test_distinct_customers_within_five_percent(spark, log_parts):
    source, _, _, _, log = log_parts
    exact = log.selectExpr("CAST(ts AS DATE) AS d", "customerID")
    for row in audience.distinct_customers_over_days(spark, source).collect():
        period = exact.where(F.col("d").between(F.date_sub(F.lit(row["day"]), row["n_days"] - 1), F.lit(row["day"])))
        if row["day"].day % 9 == 0:
            n_rows, n_customers = period.agg(F.count("*"), F.countDistinct("customerID")).first()
            assert row["n_rows"] == n_rows and abs(row["n_customers"] - n_customers) <= 0.05 * n_customers


def test_runs_cover_whole_intervals(spark):
    at = spark.sql("SELECT timestamp'2026-03-01 05:00:00' AS a, timestamp'2026-03-01 04:59:59.999999' AS b")
    runs = at.select(scheduled.covering_run(F.col("a")), scheduled.covering_run(F.col("b")),
                     scheduled.covering_run(F.col("b"), 24, 2)).first()
    assert [r.isoformat(" ") for r in runs] == ["2026-03-01 06:00:00", "2026-03-01 05:00:00", "2026-03-02 02:00:00"]
