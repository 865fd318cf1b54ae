"""Reports implemented as DataFrame transformations.

Reports are source-agnostic: inputs can be read from a streaming sink or derived from the history on demand.
Order lines are expected to have the `fact_sales` schema and tweet facts the `fact_tweets` schema, unless a
report documents otherwise. Monetary columns keep their input data type.
"""
