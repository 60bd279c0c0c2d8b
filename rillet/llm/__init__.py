"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrame to DataFrame, and
the ready-made job over a folder of the standard tables.  Modules:

* ``chat``            – conversations to token-budgeted training windows
* ``conversation_repair`` – cheapest edits that give conversations an orderly structure
* ``quality_rules``   – robust outliers among per-document text statistics
* ``near_duplicates`` – near-copies by weighted MinHash and weighted Jaccard
* ``toxicity``        – toxic text by positive-unlabelled learning
* ``url_filter``      – URL rules and a weighted URL vocabulary
* ``mixing``          – mix sources to target weights
* ``quality_model``   – text quality by a byte-level convolutional network
* ``warc``            – seekable Zstandard bundles of WARC records
* ``sharding``        – shards of near-equal bytes
* ``decontamination`` – passages of a benchmark, also with changed numbers and names
* ``whitening``       – embeddings in exact, whitened principal components
* ``personal_data``   – personal data and the words that give it away
"""
