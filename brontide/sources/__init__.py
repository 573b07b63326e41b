"""Readers for the archive, the landing folder and the stored input tables."""
