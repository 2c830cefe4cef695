"""The as-of join against a search through all versions."""

import random

from pyspark.sql import functions as F

from shoplens.functions.clock import MS_PER_DAY
from shoplens.operators.as_of import with_version_as_of


def joined(spark, facts, versions):
    f = spark.createDataFrame(facts, "n int, who string, at long, day string")
    v = spark.createDataFrame(versions, "who string, at long, seq int, found string")
    out = with_version_as_of(f, "who", F.col("at"), v, "who", F.col("at"), ["seq"])
    assert out.columns == ["n", "who", "at", "day", "version"]
    return sorted((r.n, r.version and r.version.seq) for r in out.collect())


def test_takes_the_last_version_that_is_not_later(spark):
    rng = random.Random(3)
    keys = ["busy"] * 6 + ["a", "b", "", None]

    def moment():
        return rng.choice([None, *[rng.randrange(-3, 9) * MS_PER_DAY // 2 + rng.randrange(3) for _ in range(9)]])

    facts = [(n, rng.choice(keys), moment(), None) for n in range(300)]
    versions = [(rng.choice(keys), moment(), seq, None) for seq in range(60)]
    want = []
    for n, who, at, _ in facts:
        fit = [(t, seq) for w, t, seq, _ in versions if None not in (who, at, t) and w == who and t <= at]
        want.append((n, max(fit)[1] if fit else None))
    assert joined(spark, facts, versions) == want


def test_empty_sides(spark):
    assert joined(spark, [], [("a", 1, 1, "x")]) == []
    assert joined(spark, [(1, "a", 5, "x"), (1, "a", 5, "x")], []) == [(1, None), (1, None)]
