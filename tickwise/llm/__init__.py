"""Preparation of text corpora for language-model training.

Each module holds one operator with its own interface:

* ``near_duplicates`` - MinHash LSH forest, confirmed links, components.
* ``tool_calls`` - links tool calls with results and writes canonical JSON.
* ``fingerprints`` - I-Match fingerprints over randomised lexicons.
* ``sharding`` - range partitioning by sampled, size-weighted splitters.
* ``decontamination`` - benchmark passages found within an edit budget.
* ``wrappers`` - main text of web pages through wrappers learned per host.
* ``language_model`` - stupid-backoff scores from corpus n-gram counts.
* ``quality`` - additive quality classifier with pairwise interactions.
* ``packing`` - documents packed into token sequences of several lengths.
* ``line_runs`` - repeated runs of lines found by prefix doubling.

``jobs`` applies them to the tables of a folder. Nothing outside this
package imports it.
"""
