"""Training data preparation for language models: extraction, filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this subpackage. Its operators take and return DataFrames, and share these rules:

- An operator reads only its declared input columns, so other columns may have any name. Columns listed in a `keep`
  argument are passed through; on a name collision, the output column takes precedence.
- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Texts are always processed in full.
- An empty input produces an empty result with the same output schema.
"""
