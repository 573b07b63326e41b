"""Batch jobs: plain functions that read sources and write tables, callable from any scheduler."""
