"""topiary: prepare large text corpora and find their topics with Spark.

The library reads MediaWiki XML dumps, parsed page tables, revision histories or any table of
documents; strips markup and redirects; normalises, tokenises and stems the text; removes stop
words; builds a reproducible vocabulary and count vectors; trains an LDA topic model; and returns
topics and corpus statistics as DataFrames.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's Python code (the stemmer and sketch helpers run inside tasks) by value, so
# executors need not have it installed or on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
