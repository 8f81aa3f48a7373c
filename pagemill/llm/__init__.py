"""Operations that turn a corpus of documents into language-model training data.

Each module holds one operation: a general operator that takes DataFrames and a
thin query over the stored ``documents``, ``pages`` or ``embeddings`` tables.
Nothing outside this subpackage imports it.
"""
