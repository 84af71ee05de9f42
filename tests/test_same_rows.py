from pyspark.sql import functions as F

from scriptorium.operators.differences import same_rows


def test_same_rows_counts_repeats_and_tells_null_from_empty(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "a string, b string")

    rows = [("x", None), ("x", None), ("", " é")]
    assert same_rows(table(*rows), table(*reversed(rows))) == (3, True)
    assert same_rows(table(*rows), table(*rows[1:])) == (3, False)
    assert same_rows(table(*rows), table(rows[0], rows[2], rows[2])) == (3, False)
    assert same_rows(table(*rows), table(("x", ""), *rows[1:])) == (3, False)
    assert same_rows(table(), table()) == (0, True)
    assert same_rows(table(), table(*rows)) == (0, False)


def test_same_rows_reads_each_table_once(spark, tmp_path):
    log = tmp_path / "read"

    @F.udf("string")
    def logged(value):
        with open(log, "a") as f:
            f.write("x")
        return value

    table = spark.range(5).select(logged(F.col("id").cast("string")).alias("a"))
    assert same_rows(table, table) == (5, True)
    assert log.read_text() == "x" * 10
