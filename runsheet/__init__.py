"""A dimensional warehouse of ambulance runs on PySpark: CSV to Bronze, Silver and a star schema."""

__version__ = "0.1.0"
