"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames: near-duplicate detection,
tokenisation, main-text extraction, nearest-neighbour search, repeated-passage
removal, benchmark decontamination, sharding, language identification, secret
scanning, personal-data detection, spelling variants, Merkle manifests and document
fingerprints.  ``queries`` applies each of them to the
tables of a data folder.
"""
