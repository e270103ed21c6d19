"""Prepare text corpora for language-model training.

The operators take a DataFrame with ``doc_id`` and ``text``. Spark handles partitioning, shuffles
and joins, and tasks process bounded chunks of text with NumPy and Arrow. ``queries`` applies each
operator to a directory of tables, and ``stages`` defines the steps of the end-to-end pipeline.
"""
