"""Graph loops leave nothing cached behind."""

from scriptorium.operators import graph as G


def test_graph_loops_release_what_they_cache(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "node string")
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "c")], "src string, dst string")
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    held = spark._jsparkSession.sharedState().cacheManager().isEmpty()
    ranks = {r.node: r["rank"] for r in G.pagerank(nodes, edges).collect()}
    labels = {r.node: r.label for r in G.connected_components(nodes, edges).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9 and ranks["c"] > ranks["b"] > ranks["a"] == ranks["d"]
    assert labels == {"a": "a", "b": "a", "c": "a", "d": "d"}
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty() == held
