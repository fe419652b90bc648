"""Preparation of text corpora for language-model training.

One module per operator: ``host_trust`` (URL filter), ``toxicity``,
``secret_scan``, ``top_k``, ``warc``, ``near_duplicates``, ``bpe``,
``line_chunks``, ``contamination``, ``language``, ``nearest``,
``conversation_trie`` and ``source_divergence``.  ``queries`` applies each
of them to its whole table.
"""
