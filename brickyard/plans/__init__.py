"""The jobs.  Each public job takes ``(spark, data_dir)``, reads raw tables
from ``<data_dir>/<table>.parquet`` and returns a DataFrame; most expose their
pure DataFrame core as well."""
