"""Operators for large text corpora: language identification, licence scans,
page extraction, deduplication, decontamination, scoring and encoding."""
