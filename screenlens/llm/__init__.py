"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames and, where it reads stored
tables, a ``*_job(spark, folder)`` function that runs it with production
parameters.  Nothing outside this package imports it.

Functions that run inside tasks are sent along with the job, so executors need
the libraries these functions use but no installed copy of this package.  The
exception is ``language``, whose model is broadcast: there the package must be
importable on the executors (``PYTHONPATH`` or ``--py-files``).
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
