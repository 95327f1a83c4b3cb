"""Connected components against union-find; k-means assignments against the nearest
centre; the type classifier against a majority-class baseline on held-out rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.operators.graph import connected_components, shared_links
from ledgerflow.pipeline import BankingJob
from ledgerflow.plans import models


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_value = {}
    for n, v in pairs:
        if v is not None:
            by_value.setdefault(v, []).append(n)
    for members in by_value.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark, data_root):
    hist = BankingJob(spark, os.path.join(data_root, "sf0.01")).customer_history
    pairs = [(r.customer_id, r.email) for r in hist.select("customer_id", "email").collect()]
    for links in (hist, shared_links(hist, "customer_id", "email")):
        groups = connected_components(hist.select("customer_id"), links, "customer_id", "email")
        got = {r.customer_id: (r.group_id, r.group_size) for r in groups.collect()}
        assert got == _union_find(pairs, {p[0] for p in pairs})


def test_shared_links(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, "b"), (4, None), (5, None)]  # made up for the test
    got = shared_links(spark.createDataFrame(rows, "node long, value string"), "node", "value")
    assert sorted(map(tuple, got.collect())) == [(2, "b"), (3, "b")]


def test_long_chain_collapses(spark):
    n = 40  # a chain 1 - 2 - ... - n linked by made-up shared values
    links = spark.createDataFrame([(i, f"v{i}") for i in range(1, n)] + [(i + 1, f"v{i}") for i in range(1, n)],
                                  "node long, value string")
    nodes = spark.range(1, n + 2).withColumnRenamed("id", "node")
    got = {r.node: (r.group_id, r.group_size) for r in connected_components(nodes, links, "node", "value").collect()}
    assert all(got[i] == (1, n) for i in range(1, n + 1)) and got[n + 1] == (n + 1, 1)


def test_segments_are_nearest_centres(spark, data_root):
    job = BankingJob(spark, os.path.join(data_root, "sf0.01"))
    assigned, model = models.customer_segments(job.customer_behavior, k=4, as_of=job.as_of)
    rows = assigned.collect()
    assert len(rows) == job.active_customers.count() == len({r.customer_id for r in rows})
    centres = np.array(model.stages[-1].clusterCenters())
    for r in rows:
        d = ((centres - np.array(r.scaled)) ** 2).sum(axis=1)
        assert abs(d[r.segment] - d.min()) < 1e-9


def test_classifier_beats_majority_on_held_out_rows(spark, data_root):
    clean = BankingJob(spark, os.path.join(data_root, "sf0.01")).transaction_clean
    train, test, unknown = models.split_labelled(clean)
    assert train.join(test, "transaction_id", "left_semi").isEmpty()
    model, labels = models.train_type_classifier(train)
    acc = models.accuracy(model, labels, test)
    majority = test.groupBy("transaction_type").count().agg(F.max("count")).first()[0] / test.count()
    assert acc > majority + 0.1
    pred = models.predict_types(model, labels, unknown)
    assert pred.count() == unknown.count()
    assert {r.predicted_type for r in pred.select("predicted_type").distinct().collect()} <= set(models.ALLOWED_TYPES)
