"""Filmloom: load, explore and model a film catalogue with PySpark."""

__version__ = "0.1.0"
