"""Operators that prepare documents for language-model training.

Each module holds one operator over a table of documents or vectors; its
docstring states the method, the result and how odd input is treated.
``queries`` applies them to a folder of tables. Nothing else in the library
imports this package.
"""
