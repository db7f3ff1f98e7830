"""Meter suggestions reach held-out accuracy well above the majority guess."""

from pyspark.sql import functions as F

from chargewise.plans.predict import operation_features, predict, predict_unmapped_meters, train


def test_held_out_accuracy(spark):
    # Made-up operations: the meter follows the words and item kind, as in real names.
    families = {
        "analyticsusagecu": (["report", "view", "query", "model", "refresh"], "Report"),
        "sparkusagecu": (["notebook", "spark", "job", "run"], "Notebook"),
        "lakestored": (["lake", "storage", "soft", "delete"], "Lakehouse"),
    }
    rows, labels = [], []
    for meter, (words, kind) in families.items():
        for i in range(12):
            name = f"{words[i % len(words)].title()} {words[(i + 1) % len(words)].title()} Step{i}"
            key = name.lower().replace(" ", "").translate(str.maketrans("", "", "0123456789")) + meter[:3]
            rows.append((key, name, kind if i % 4 else None))
            labels.append((key, meter))
    usage = spark.createDataFrame(rows, "OperationName_cleaned string, OperationName string, ItemKind string")
    lab = spark.createDataFrame(labels, "OperationName_cleaned string, billing_meter_cleaned string")
    held = lab.filter(F.abs(F.xxhash64("OperationName_cleaned")) % 4 == 0)
    train_labels = lab.join(held, "OperationName_cleaned", "left_anti")
    feats = operation_features(usage)
    counts, meters = train(feats, train_labels)
    guesses = predict(feats.join(held.select("OperationName_cleaned"), "OperationName_cleaned", "left_semi"),
                      counts, meters)
    scored = guesses.join(held, "OperationName_cleaned").collect()
    assert len(scored) == held.count() > 0
    accuracy = sum(r.suggested_meter_cleaned == r.billing_meter_cleaned for r in scored) / len(scored)
    assert accuracy >= 0.8
    assert all(0 < r.confidence <= 1 for r in scored)


def test_suggestions_read_usage_once(spark, sf_dir):
    # Usage is reduced to totals first; what follows reads only these.
    assert not [f for f in predict_unmapped_meters(spark, sf_dir).inputFiles() if "usage_extract" in f]
