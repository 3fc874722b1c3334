"""notaflow: retail, invoicing and stock analytics for Brazilian fiscal data on Spark.

Subpackages:

- ``functions``: column expressions (text, numbers, dates, fiscal codes, formats).
- ``sources``: readers and writers (sales export, CSV, workbooks, JSON stores, bundles).
- ``operators``: DataFrame-to-DataFrame jobs (sales, invoices, taxes, stock, catalog, quality, ML).
- ``plans``: jobs wired to a folder of tables, one function per report.
- ``streaming``: Structured Streaming versions of the ingest and merge jobs.
"""

import sys

from pyspark import cloudpickle

# The per-partition folds handed to ``mapInPandas`` are plain functions of this
# package. Pickling the package by value ships them with each task, so
# executors run them without the package being installed on their hosts.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
