"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (an id and a text) or of
vectors; `queries` applies them to the tables of a folder.  The rest of the
library does not use this subpackage.

  personal_data     personal data and the terms that give it away, found and masked
  packing           documents cut and packed into fixed-length token sequences
  near_copies       groups of documents whose word shingles overlap
  vector_graph      nearest vectors through navigable graphs, one per shard
  resharding        moving the fewest bytes to even out shards
  quality_rules     rules learned from labelled statistics, as column expressions
  quality_model     boosted trees over text statistics
  line_dedup        lines that many documents share, kept once
  token_files       token ids stored as Parquet list columns
  host_trust        pages judged by URL rules and by the links of their hosts
  whitening         uncorrelated components of vectors, through a block matrix
  source_divergence how far the words of the sources differ
  word_pieces       encoding and decoding by a table of distinct words
"""
