"""Load collections of nested JSON documents into relational tables with PySpark."""
