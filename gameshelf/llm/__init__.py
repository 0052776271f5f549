"""Turn a table of documents into training data for a language model.

Most operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and handle edge
cases consistently:

- Null text is treated as empty unless documented otherwise. Text is never truncated; a task needs
  memory for a few MB of text, or tens of times the size of a single document if that is larger.
- Empty input yields an empty result.
- Extra columns never affect an operator. Operators that pass input columns through overwrite any
  that share a name with a column they add. Operators that rewrite ``text`` recompute ``n_chars``.
"""
