"""Operators that turn a corpus of documents into training data for language models.

All operators follow the same conventions:

* Texts are never truncated, and null text is treated as an empty string.
* Extra input columns do not affect an operator. An output column overwrites any existing column of the same name.
* An empty input produces an empty result with the same output schema.
* Intermediate results and files are written to shared storage, so they survive executor loss.

Each operator's docstring describes how it handles null IDs, ties and duplicate rows.
"""
