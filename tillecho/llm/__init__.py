"""Text preprocessing for language model training: filter, deduplicate, redact, mix, score and tokenize a corpus.

Operators take DataFrames with `doc_id` and `text` columns. Null text is treated as empty, and invalid UTF-8
bytes as U+FFFD. Output columns overwrite input columns of the same name. `queries` applies each operator to
stored tables, and `kernels` contains the numeric code that runs on executors.
"""
