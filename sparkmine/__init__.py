"""Distributed data-mining operators on Spark DataFrames.

The package covers grouped statistics over raw event logs, frequent-itemset
mining (A-Priori, PCY, SON), matrix factorization (UV sweeps and ridge ALS),
CURE clustering on top of single-link clustering, link analysis (PageRank,
HITS) and spectral community detection on friendship graphs.

Layout:

* ``functions``  -- column expressions (key cleaning, vector algebra, subsets)
* ``sources``    -- readers and writers for tables and text formats
* ``operators``  -- the mining operators, DataFrame in and DataFrame out
* ``plans``      -- whole jobs over the raw tables, one function per report
* ``streaming``  -- incremental versions of the event-log report
"""

__version__ = "0.1.0"
