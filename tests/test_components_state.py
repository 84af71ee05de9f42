"""Connected components iterate over numbers, whatever the nodes are."""

from scriptorium.operators import graph as G


def test_text_nodes_are_not_iterated(spark, monkeypatch):
    kept, keep = [], G._keep

    def noted(df, *args, **kwargs):
        kept.extend(kind for _, kind in df.dtypes)
        return keep(df, *args, **kwargs)

    monkeypatch.setattr(G, "_keep", noted)
    nodes = spark.createDataFrame([(x,) for x in ("d", "b", "c", "a", "e", "é", "b", None)], "node string")
    # "x" is no node; one edge is given twice and one leads back to its node
    edges = [("d", "c"), ("c", "b"), ("c", "b"), ("e", "e"), ("é", "a"), ("a", "x"), ("x", "b"), (None, "a")]
    labels = G.connected_components(nodes, spark.createDataFrame(edges, "src string, dst string"))
    assert {tuple(r) for r in labels.collect()} == {
        ("b", "b"), ("c", "b"), ("d", "b"), ("a", "a"), ("é", "a"), ("e", "e"), (None, None)
    }
    assert labels.count() == 7
    assert set(kept) == {"bigint"}
