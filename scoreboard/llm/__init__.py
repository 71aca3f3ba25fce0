"""Preparing text corpora for language-model training.

Each module holds one operator on Spark DataFrames:

``exact_dedup``        copies of whole texts, found by sorting their content
``token_counts``       token counts of a byte-level BPE vocabulary
``repeated_bytes``     long byte strings that occur more than once
``quality``            quality rules, cheapest rejection first
``repeated_passages``  word passages that an earlier text already holds
``mixing``             mixing sources to target weights
``bpe``                BPE encoding and decoding
``near_duplicates``    near-copies by SimHash fingerprints
``token_files``        token ids in Parquet files for selective reads
``archives``           web archives packed as ZIP files
``hard_negatives``     rows of other labels that score almost like a positive
``toxicity``           toxic texts, by how well two dictionaries compress them
``target_sampling``    a draw of documents that resemble a target text

``words``, ``ordering`` and ``cover_tree`` hold what they build on; ``queries`` applies
each operator to a folder of tables.
"""
