"""Jobs over a folder of input tables: each takes ``(spark, root)``.

``root`` is the folder (or URI) holding one Parquet dataset per input table.
Every job returns a DataFrame; jobs that store results write them under a new
folder in the session's checkpoint folder, or under a path given to them.
"""
