"""Connected components on chains, stars and odd links."""

from staylens.operators.components import connected_components, link_components


def test_a_chain_of_several_hundred_nodes_is_one_component(spark):
    chain = [(i, i + 1) for i in range(1, 400)]
    links = spark.createDataFrame([*chain, (900, 901), (950, 950), (None, 7)], "a long, b long")
    found = dict(map(tuple, link_components(links, "a", "b").collect()))
    assert found == {**{i: 1 for i in range(1, 401)}, 900: 900, 901: 900, 950: 950}


def test_nodes_that_share_a_group_are_linked(spark):
    rows = spark.createDataFrame([(3, "x"), (2, "x"), (2, "y"), (9, "y"), (5, "z"), (6, None)], "host long, tuple string")
    found = dict(map(tuple, connected_components(rows, "host", "tuple").collect()))
    assert found == {2: 2, 3: 2, 9: 2, 5: 5}
