-- include: _clean_general
SELECT * FROM ingest_staging
