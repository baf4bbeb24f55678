"""Operators and jobs for preparing language-model training text.

Each module holds one operator with its general interface and a thin job function
``(spark, base_dir) -> DataFrame`` that applies it to the ``documents`` table.
"""
