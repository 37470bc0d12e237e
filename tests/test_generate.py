"""Generators and numbering: reproducible, uniform, partition independent."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from clicktally.operators import generate


def _catalogs(spark):
    products = spark.createDataFrame([(i, f"B{i % 7}", f"I{i}") for i in range(30)], "idx bigint, product string, properties string")
    referrers = spark.createDataFrame([(i, f"R{i}") for i in range(5)], "idx bigint, referrer string")
    return products, referrers


def test_synthesize_is_reproducible_and_rising(spark):
    products, referrers = _catalogs(spark)
    a = generate.synthesize_activity(products, referrers, records=5000, start_ms=10, seed=7)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    b = generate.synthesize_activity(products.repartition(5), referrers, records=5000, start_ms=10, seed=7)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    ra = sorted(tuple(r) for r in a.collect())
    assert ra == sorted(tuple(r) for r in b.collect())
    times = [r[1] for r in ra]
    assert times[0] == 10 and all(t2 >= t1 for t1, t2 in zip(times, times[1:]))
    assert all((t2 - t1) % 480 == 0 and (t2 - t1) // 480 < 200 for t1, t2 in zip(times, times[1:]))


def test_synthesize_draws_are_uniform(spark):
    products, referrers = _catalogs(spark)
    n = 30000
    rows = generate.synthesize_activity(products, referrers, records=n, seed=3)
    for column, k in (("action", 3), ("referrer", 5), ("page", 15)):
        for r in rows.groupBy(column).count().collect():
            p = 1 / k
            assert abs(r["count"] - n * p) <= 4 * math.sqrt(n * p * (1 - p)), (column, r)


def test_resample_draws_population_rows(spark):
    pop = spark.createDataFrame([(i, "R", "page_view", " ", "V", "P", f"A{i % 3}", None) for i in range(60)],
                                "timestamp bigint, referrer string, action string, previewspage string, visitor string, page string, product string, properties string")
    drawn = generate.resample(pop, n=3000, seed=1)
    assert drawn.count() == 3000
    assert drawn.select("seq").distinct().count() == 3000
    assert drawn.drop("seq").subtract(pop).count() == 0
    again = generate.resample(pop.repartition(7), n=3000, seed=1)
    assert sorted(map(tuple, drawn.collect())) == sorted(map(tuple, again.collect()))
