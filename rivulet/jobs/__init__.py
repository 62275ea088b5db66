"""Ready-made jobs over the people, alias, residence, Kafka-record, listener-log
and spec tables.

Most take ``(spark, folder)``, where the folder holds one Parquet file per
table, and return a DataFrame; streaming jobs run their query to completion
first and return what its sink holds.  The jobs in ``ingest`` take the
folder where CSV or Parquet files land, plus a run folder for checkpoints
and outputs.
"""
