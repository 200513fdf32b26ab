"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. In addition to PySpark and NumPy, it requires
``pandas``, ``pyarrow``, ``tokenizers``, ``xxhash`` and ``zstandard`` on every node.
"""
