"""Text quality: held-out accuracy, odd texts, and the sparse features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from attrition.llm.quality import SLOTS, add_score, features, score_documents, train
from tests.support import tables


def test_held_out_documents_are_judged_right(spark):
    found = score_documents(spark, tables("sf0.1"))
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{tables('sf0.1')}/labels.parquet")
    held = found.where("held_out").join(labels, "doc_id").groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    right = dict(held.collect())
    assert right[0] > 0.93 and right[1] > 0.99


def test_features_do_not_depend_on_neighbours():
    texts = pa.array(["One two two", None, "", "¡OLÉ!! 12 12", "One two two"])
    slots, values, limits = features(texts)
    assert np.diff(limits)[[1, 2]].tolist() == [1, 1]  # the bias alone
    for i, text in enumerate(texts):
        alone = features(pa.array([text.as_py()], pa.string()))
        assert slots[limits[i] : limits[i + 1]].tolist() == alone[0].tolist()
        assert np.allclose(values[limits[i] : limits[i + 1]], alone[1])


def test_odd_labels_and_texts(spark):
    rows = [(i, ("all fine here " if i % 2 else "BAD!! BAD!! ") * (1 + i % 3)) for i in range(80)] + [(80, None), (81, ""), (81, "")]
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(80, None), (999, 1)], "doc_id long, quality int")
    found = add_score(documents, train(documents, labels)).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    assert all((r["score"] > 0.5) == bool(r["doc_id"] % 2) for r in found if r["doc_id"] < 80)
    assert len({r["score"] for r in found if r["doc_id"] >= 80}) == 1
    assert not train(documents, labels.limit(0)).any()
    assert {r["score"] for r in add_score(documents, np.zeros(SLOTS)).collect()} == {0.5}
    assert add_score(documents.limit(0), np.zeros(SLOTS)).count() == 0
