"""Text preprocessing for LLM training: extraction, filtering, deduplication and packing.

Nothing else in the library depends on this package. Its operators share these conventions:

- Null text is treated as an empty string, and text is always processed in full.
- A *report* returns the id and its own output columns. It ignores all other input columns,
  regardless of their names. A *filter* returns the retained rows with exactly the input columns.
- An empty input produces an empty result with the usual schema.
"""
