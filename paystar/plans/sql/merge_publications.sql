-- include: _clean_general
-- include: _clean_legacy
-- include: _publications
SELECT * FROM merged
