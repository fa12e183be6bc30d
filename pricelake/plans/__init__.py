"""Batch jobs that read and write tables: bronze ingestion and the star schema load."""
