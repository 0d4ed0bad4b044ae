"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

All operators follow these conventions and document any additional behavior:

- Only the documented columns are read. Extra columns are ignored regardless of their names.
- Null text is treated as empty. Rows with a null id are dropped because results could not reference them.
- Empty input produces an empty result with the usual output schema.
"""
