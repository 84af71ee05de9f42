"""How rows are dealt to the cores before costly work on each."""

from pyspark.sql import functions as F

from scriptorium.sources.tables import spread


def test_a_few_uneven_splits_are_evened_out(spark):
    # one split holds nearly all rows, the others one each
    split = F.when(F.col("id") < 7, F.col("id").cast("int")).otherwise(7)
    uneven = spark.range(8000).repartitionById(8, split)
    sizes = [len(p) for p in uneven.rdd.glom().collect()]
    assert len(sizes) == 8 and max(sizes) > 7900
    evened = [len(p) for p in spread(uneven, "id").rdd.glom().collect()]
    assert sum(evened) == 8000 and max(evened) < 1000


def test_many_splits_stay_as_they_are(spark):
    many = spark.range(0, 640, 1, 64)
    assert spread(many, "id") is many
