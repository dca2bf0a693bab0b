"""Word-frequency analytics on Apache Spark: tokenizing, counting, histograms,
running totals, rankings, sketches and streams, as DataFrame transformations.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame to
DataFrame building blocks), ``sources`` (tables, text files, snapshot tables),
``plans`` (queries and jobs bound to tables) and ``streaming``.
"""

__version__ = "0.1.0"
