"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames and the job that applies it to the
stored tables (``documents``, ``pages``, ``embeddings``, ``labels``):

* ``quality``            quality scores from learned word and character n-gram vectors
* ``secrets``            credentials found by patterns and by character statistics
* ``urls``               allow and block rules for page addresses
* ``vector_search``      exact nearest vectors by inner product
* ``exact_copies``       identical texts
* ``mixing``             sampling towards target shares of sources, languages and forms
* ``near_duplicates``    texts that share most of their five-word sequences
* ``repeated_lines``     lines that many documents repeat
* ``licenses``           texts and notices of known licences
* ``pieces``             SentencePiece ids and back
* ``whitening``          vectors with uncorrelated components
* ``filter_audit``       what each filter removes, alone and after the others
* ``language_model``     log-probabilities of texts by the words and pairs of the corpus

Nothing else in the library depends on this package.
"""
