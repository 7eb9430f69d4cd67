"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own interface and one query that
applies it to a folder of tables.  Nothing else in the library imports this
package.

  packing         pack tokenised documents into fixed-length sequences
  token_store     binary token files with Elias-Fano document boundaries
  embedding_dedup near-duplicate vectors by the signs of random projections
  line_dedup      reversible removal of lines repeated across documents
  language_id     hyperdimensional language profiles
  url_rules       allow and block rules on URL host suffixes and path prefixes
  near_dedup      near-duplicate documents by BagMinHash
  sampling        sampled segmentations without replacement, and decoding
  pii             personal data found by regexes and weak supervision
  exact_dedup     exact duplicates behind a two-pass Bloom filter
  toxicity        toxic texts, learnt from confirmed examples and unlabelled text
  lexical_search  the best documents for each item, by an index of the items
  vector_codes    product quantisation with nearest entries found in a GNAT
  words           words of whole Arrow batches: boundaries, hashes, token ids
  graph           connected components of links
  storage         tables written between the steps of one job
"""
