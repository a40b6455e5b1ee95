"""Ready-to-run jobs over a folder of booking tables.

Each job takes a ``SparkSession`` and the folder holding the source tables
(``flights.parquet``, ``drop_records.parquet``, ...) and returns its result as
a DataFrame. Jobs that build warehouse tables write them under a fresh folder
inside the session's checkpoint root.
"""
