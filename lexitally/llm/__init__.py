"""Operations for preparing language-model training text.

Each module holds one operation on tables of documents, pages or vectors, as
functions of DataFrames, and next to it a query that applies the operation to
tables stored as ``<folder>/<table>.parquet``. The rest of the library does not
import this package.
"""
