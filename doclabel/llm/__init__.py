"""Corpus preparation for language model training: filter, deduplicate, mix, encode and store.

| Module | What it does |
| --- | --- |
| `quality` | Computes rule-based counts and a likelihood ratio between trusted and raw text |
| `exact_dedup` | Finds exact duplicates by their sequences of content-defined chunks |
| `jaccard_join` | Finds near-duplicates by MinHash bands, verified on full n-gram sets |
| `line_dedup` | Deduplicates similar lines using SimHash and n-gram bands |
| `substring_dedup` | Removes substrings that also occur in an earlier document |
| `mixing` | Samples documents using temperature-scaled source weights |
| `sharding` | Splits the corpus into contiguous shards of equal byte size |
| `sentence_pieces` | Encodes and decodes with a SentencePiece BPE model |
| `token_files` | Writes and reads token ids as Parquet lists |
| `chat` | Links tool calls to their results and serialises conversations as canonical JSON |

`queries` applies these modules to the tables in a data directory. `documents` describes how they
handle nulls, duplicate rows and extra columns. Intermediate tables are written to
``spark.checkpoint.dir``, so losing an executor only loses its work on the current step.
"""
