"""Loading, posting, reporting and monitoring jobs for a retail-banking ledger on Spark."""

import sys

from pyspark import cloudpickle

from ledgerlake.session import build_session
from ledgerlake.sources.ledger import Ledger
from ledgerlake.sources.store import TableStore

__all__ = ["Ledger", "TableStore", "build_session"]

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
