"""paystar: a Spark-native pipeline for public disclosures of payments from
orthopedic device makers to physicians.

The package reads yearly payment exports, filters them to orthopedic makers and
specialties, audits and cleans them into a staging table, loads a star schema
(one payment fact and four dimensions) and answers sales questions on it:
surgeon leaderboards, monthly and year-on-year trends, territory scorecards,
payment mix, market share and quota attainment.

Every step is a function from DataFrames to DataFrames built on Spark's own
expressions, so Catalyst can push filters into scans, prune columns and plan the
joins.  ``paystar.jobs`` wraps each step as a job over a folder of Parquet tables.
"""

from paystar.config import PipelineConfig, DEFAULT_CONFIG

__all__ = ["PipelineConfig", "DEFAULT_CONFIG"]
