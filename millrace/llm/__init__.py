"""Operators that prepare text corpora for training language models.

``archives``         converts legacy ARC crawls to WARC, deduplicating payloads
``quality``          filters out documents with atypical characters or common words for a language
``toxicity``         trains and applies a convolutional classifier, with per-language thresholds
``near_duplicates``  groups documents by the weighted Jaccard similarity of TF-IDF shingles
``substrings``       removes duplicate substrings that occur earlier in the corpus
``mixing``           downsamples and upsamples sources to match target weights
``tokenizing``       encodes and decodes with a SentencePiece BPE model
``sharding``         partitions documents into shards under a byte limit
``chat``             formats conversations as windows with loss masks
``top_k``            finds the exact top-k inner products between two sets of vectors

The rest of the library does not depend on this package.
"""
