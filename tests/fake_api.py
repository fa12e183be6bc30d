"""A fake paginated API that requires no network access."""

import json
import sys
import time

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
