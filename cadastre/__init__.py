"""Inventory and migration analysis for a fleet of SQL Server instances, built on Apache Spark."""

__version__ = "0.1.0"
