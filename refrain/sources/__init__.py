"""Readers and writers: Parquet tables, CSV corpora, feature tables, saved models and a workspace."""
