"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

* Documents are rows with an integer `doc_id` and a `text` column. Null text is treated as an empty string, and
  text is always processed in full.
* Words are delimited by ASCII whitespace.
* Operators that add columns preserve all other columns, but overwrite any input column with the same name.
* Empty input produces an empty result with the usual schema.
* Intermediate results are written to `spark.checkpoint.dir`, so losing an executor only reruns its active tasks.
"""
