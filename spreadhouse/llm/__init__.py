"""Text corpus preprocessing for LLM training. Nothing else in the library depends on this package.

Most operators take ``docs``, a DataFrame with an integer ``doc_id`` and a ``text`` column. IDs may
be null or duplicated, and null text is treated as an empty string.

======================  ==========================================================================
``warc``, ``captures``  Web archive parsing into records, and into one nested row per capture
``url_filter``          URL filtering with rule lists and association rules mined from labelled URLs
``language_id``         Language identification with naive Bayes over hashed character n-grams
``exact_dedup``         Exact deduplication with radix partitioning
``jaccard_join``        Near-duplicate detection with a token-group matrix
``decontamination``     Benchmark contamination detection with spaced seeds
``secret_scan``         Credential scanning, with a random forest to filter out false positives
``lm_scoring``          Log probabilities from a small causal self-attention model
``bpe``                 Streaming byte-pair encoding and decoding
``token_files``         Token ID files with a frequency-ranked variable-length encoding
``queries``             Queries that run each operator on the tables in a data directory
======================  ==========================================================================
"""
