"""Operators that turn raw text into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a string ``text``, and follows these rules:

- Null text is treated as empty, and text is never truncated.
- Null ids are allowed and sort last. Rows with the same id but different text are distinct
  documents, ordered by a hash of the text.
- Each input row produces one output row, unless the operator's purpose is to drop rows.
- Other columns pass through. An input column with the same name as a result column is overwritten.
- Empty input produces an empty result with the usual schema.

The archive operators take pages instead, and hard-negative mining takes vectors. Both count
duplicate rows once.

Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only reruns
the tasks of the current step.
"""
