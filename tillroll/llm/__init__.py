"""Preparing text corpora for training language models.

* ``language`` - a recurrent network over bytes that names a text's language
* ``repeats`` - long repeated passages, through a family of suffix arrays
* ``licenses`` - license mentions, through ordered signature rules
* ``lines`` - boilerplate lines, through reversible filters over line counts
* ``url_trust`` - url rules, and trust that spreads over links between hosts
* ``contamination`` - passages of benchmark items inside documents
* ``quality`` - base rules and robust multivariate outliers
* ``mixing`` - repeating and thinning sources to reach target shares
* ``near_duplicates`` - a join of documents with similar word sequences
* ``archives`` - web archives, written per page and read with salvage
* ``fingerprints`` - near-duplicates by fingerprint, through vantage-point trees
* ``divergence`` - how differently sources use words, through sorted word pointers
* ``whitening`` - principal components of embeddings, through bidiagonalisation
* ``jobs`` - each of these over a folder of tables
"""
