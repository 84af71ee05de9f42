"""Spark jobs that build and query a catalog of physics preprints.

Landed OAI-PMH responses (arXiv metadata and INSPIRE MARCXML) become five
catalog tables; storage listings, tar chunks of PDFs and a ledger of finished
chunks drive the PDF corpus jobs.  Every job is a DataFrame plan: parsing runs
in ``from_xml``, loads are anti joins plus a first-arrival aggregate, and
binary work (tar, bzip2, file writes) runs inside Arrow-batched tasks.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (Arrow tasks, pandas UDFs) are shipped
# by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schemas", "session"]
