SELECT DISTINCT *
FROM body_compositions
