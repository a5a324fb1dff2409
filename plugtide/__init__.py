"""Smart-plug and sensor telemetry on PySpark: publish, ingest, store and analyze."""

__version__ = "0.2.0"
