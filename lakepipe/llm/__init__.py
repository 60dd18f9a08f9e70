"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``.
Unless documented otherwise, all operators follow these rules:

* Null text is treated as empty. Text is never truncated, regardless of length.
* IDs need not be unique. Documents are keyed by ID and text together, so duplicate rows get the same
  result, and rows with the same ID but different text are distinct documents. Null IDs sort last.
* Empty input produces an empty result with the usual schema.
* Other columns pass through unchanged, except that an output column replaces an input column of the same name.
* Intermediate results are written under ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""
