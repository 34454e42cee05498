"""Maintenance jobs that clean, update, copy and persist tables.

Jobs never modify source files. Each publishes a new table version to ``output_dir`` and returns
rows read back from that version. Without an ``output_dir`` the job is a dry run, and its output
lasts only for the lifetime of the application.

The demographics table, and any table modified by user statements, keeps a history. Every job that
writes such a table continues from its persisted rows. For all other tables, a job starts from its
input. To preserve the changes made by earlier jobs, pass the output folder as the first input:
``job(spark, ["TABLES", "DATA"], output_dir="TABLES")``.
"""
