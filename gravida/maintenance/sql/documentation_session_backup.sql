SELECT *
FROM documentation_track
