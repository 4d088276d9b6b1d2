"""Jobs over a folder of tables (``<folder>/<table>.parquet``).

Each job takes a session and the folder, reads what it needs, does its
work on Spark, writes the tables it is responsible for below the shared
folder (``spark.checkpoint.dir``) and returns its result as a DataFrame.
"""
