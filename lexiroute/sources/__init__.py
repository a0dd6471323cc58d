"""Readers: the project's Parquet tables, raw text corpora, and delivered CSV feeds."""
