"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and, where it applies, the thin job that runs it
over a folder of tables:

* ``records`` - token ids as framed binary records with an offset index.
* ``pieces`` - merge-type subword encoding and decoding.
* ``personal_data`` - e-mail addresses, IPs, card and phone numbers, IBANs: found, validated, masked.
* ``licences`` - licence notices found through a positional index of rare words.
* ``decontaminate`` - benchmark passages found through winnowed fingerprints.
* ``near_duplicates`` - near copies found through compressed MinHash registers.
* ``repeats`` - long byte strings that occur earlier, found through levels of sorted suffixes.
* ``fingerprints`` - one-permutation MinHash fingerprints.
* ``quality`` - a co-trained quality classifier.
* ``scoring`` - text probabilities by mixing context predictions.
* ``prefix_trie`` - the tree of shared conversation beginnings.
* ``top_products`` - exact search for the largest inner products.
* ``alignment`` - matching tokens of two vocabularies.
"""
