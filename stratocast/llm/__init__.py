"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; ``jobs`` applies them to the
tables under a root folder. Nothing else in the package imports this subpackage.

* ``tokens``        token ids and token counts of whole texts
* ``packing``       fixed-length training sequences with little padding
* ``mixing``        temperature-weighted mixture of corpus sources
* ``urlrules``      allow and block rules for page addresses, given and learned
* ``caps``          near-duplicate embeddings by spherical-cap filters
* ``warc``          web archive writer and salvage reader
* ``quality``       quality classifier trained from weak heuristic labels
* ``fingerprints``  I-Match document fingerprints
* ``chat``          tool calls linked to their results, as canonical JSON messages
* ``jaccard``       near-duplicate documents by shingle overlap
* ``audit``         what each filter of a chain removes, in every order of the chain
* ``outliers``      quality rules from robust estimates per language and source
* ``codes``         vectors compressed to short codes by ball k-means
* ``words``         words of a text as Spark expressions
* ``components``    connected components of a link table
"""
