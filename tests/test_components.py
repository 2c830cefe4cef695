"""Connected components of small link tables."""

from shoplens.operators.components import components


def test_components_of_chains_and_repeats(spark):
    links = [(i + 1, i) for i in range(20)] + [(30, 31), (31, 30), (31, 31), (40, 40), (None, 1)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**{i: 0 for i in range(21)}, 30: 30, 31: 30}
