"""Operators for preparing text corpora: cleaning, near duplicates, repeated text,
fingerprints, classifiers, tokenization and packing.

Each module holds one operator with a general interface over a DataFrame, and a
function of (spark, data_dir) that applies it to the whole ``documents`` table.
"""
