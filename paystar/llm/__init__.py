"""Preparing web text for language-model training.

Each module holds one operator: toxicity scoring, adaptive quality rules, URL
filters, main-text extraction, SimHash grouping, personal data, boilerplate
lines, chat formatting, benchmark leaks and sequence packing.  ``queries``
applies them to a folder of Parquet tables."""
