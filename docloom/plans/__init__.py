"""Declarative definitions of documents, tables and loads, and the jobs that execute them."""
