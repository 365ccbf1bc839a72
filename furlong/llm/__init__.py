"""Text corpus preprocessing for language model training: filtering, deduplication, redaction and tokenization.

Most operators take a DataFrame of documents with a string column ``text``. The following conventions apply to all
of them, and to the operators that take chat turns or embeddings:

* Each row is one document. Duplicate rows are treated as separate copies, and each gets its own result.
* Null text is treated as an empty string. Nulls in other columns pass through, and empty input gives empty output.
* Other columns are preserved. An input column with the same name as an output column is overwritten.
* Texts are processed whole. Task memory scales with the longest single text, not with the partition size.
"""
