"""End-to-end study pipelines composed from the jobs and analyses."""
