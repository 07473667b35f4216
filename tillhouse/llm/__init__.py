"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sequence packing.

The operators take a DataFrame with an integer `doc_id` and a string `text`, and handle edge cases
consistently:

* Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
* Null doc_ids are treated as a single id that sorts last, and remain null in the output.
* Duplicate rows and duplicate ids are allowed. Each row gets its own result.
* Text is never truncated, and empty input produces empty output.
* Other columns are never read, regardless of their names. Filters pass them through unchanged.
"""
