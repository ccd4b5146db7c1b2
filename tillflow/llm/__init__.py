"""Operators for preparing language-model training text.

Each module holds one operator as ``DataFrame -> DataFrame`` functions (or
column functions); ``jobs`` applies them to a folder of tables. Nothing else
in the package imports this subpackage.
"""
