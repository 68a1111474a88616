"""Ingestion, maintenance and analysis of published funding records on Apache Spark."""
