"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and output.

The operators take DataFrames of documents (`doc_id`, `text`) or web pages (`page_id`, `url`, `html`). Nothing else in
the library depends on this subpackage.
"""
