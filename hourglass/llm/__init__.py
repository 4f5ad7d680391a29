"""Operators that prepare text corpora for language-model training.

* ``embedding_links``: near-duplicate vectors by cross-polytope hashing.
* ``warc``: Zstandard web archives, written and read record by record.
* ``language``: language mixtures of documents by expectation-maximisation.
* ``chat``: conversations rendered to training text with a loss mask.
* ``decontaminate``: benchmark passages in documents, by spaced seeds.
* ``secrets``: secret scans over a ledger of already scanned contents.
* ``shards``: balanced shards that keep linked documents together.
* ``lm_score``: document likelihoods under a gated recurrent model.
* ``packing``: token sequences of power-of-two lengths.
* ``similarity``: near-duplicate documents by n-gram Jaccard similarity.
* ``filter_audit``: what text filters remove, alone and in every order.
* ``pieces``: SentencePiece token ids of texts, and back.
* ``prefix_trie``: the openings that conversations share.
* ``arrays``, ``joins``, ``numbering``: helpers shared by these.
"""
