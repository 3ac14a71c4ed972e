"""Operators that turn a crawled corpus into training data for language models.

| Module            | Purpose                                                               |
| ----------------- | --------------------------------------------------------------------- |
| `quality`         | Scores text quality with boosted trees over text statistics           |
| `jaccard`         | Joins texts by the Jaccard similarity of their word n-grams           |
| `embedding_dedup` | Clusters near-duplicate embeddings using small-world graphs           |
| `neighbours`      | Finds nearest-neighbour embeddings using a random-projection forest   |
| `secret_scan`     | Detects and masks secrets; a random forest filters false positives    |
| `licenses`        | Detects licence names and texts with a suffix automaton               |
| `mixing`          | Downsamples and upsamples sources to match target weights             |
| `bpe`             | Encodes texts as token IDs and decodes them                           |
| `chat`            | Groups chat logs into conversations and renders them with a loss mask |
| `repair`          | Repairs the role order of conversations with minimum-cost edits       |
| `divergence`      | Measures how each source's word distribution diverges from the rest   |
| `sharding`        | Shuffles rows uniformly into shards of exact sizes                    |
| `warc`            | Reads and writes web archives (WARC)                                  |

`queries` applies them to the tables in a corpus directory. The crawl jobs do not use this package.
"""
