"""Operators that prepare text corpora for training language models.

Input documents have an integer ``doc_id`` column and a ``text`` column. Null text is always treated as an empty string.

* Annotators (language, toxicity, secrets, licences, token counts) add columns to every row without a shuffle. Duplicate
  rows and rows with null ids are annotated normally, and output columns overwrite input columns of the same name.
* Corpus operators (exact and near deduplication, mixing, BPE, nearest neighbours) select only the columns they need,
  so extra input columns cannot cause name collisions.
"""

from timepoint.workers import register_pickle_by_value

register_pickle_by_value(__name__)
