"""Operators for preparing language-model training data: search, deduplication,
secret and licence scans, language identification, scoring, tokenising, packing
and web archives. Nothing else in the library imports this subpackage."""
