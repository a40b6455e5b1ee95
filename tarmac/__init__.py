"""tarmac: an airline booking warehouse built on Spark DataFrames.

The library turns six operational booking tables into a star schema:

    source tables --window extract--> dated CSV drop --> all-text stage
      --split, drop blank rows, dedupe--> five landing tables
      --type, check keys, insert-if-absent / upsert--> normalised layer
      --surrogate keys, delays, prices--> dimensions and a flight-segment fact

Every step is a function from DataFrames to DataFrames, so Catalyst plans
each job as a whole. Sub-packages:

``functions``  column expressions (blank test, text typing, time parsing, delays)
``sources``    table readers, CSV drops, record parsing, JDBC extract
``operators``  generic table operators (merges, surrogate keys, quality checks)
``plans``      the warehouse jobs and the analytical reports built on them
``streaming``  incremental ingestion and streaming reports over drop files
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
