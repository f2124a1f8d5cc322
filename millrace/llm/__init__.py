"""Training-data operators: sharding, packing, deduplication, quality and
toxicity scoring, vector search, URL filtering, mixing and token files.

Each module holds one operator; ``jobs`` applies them to whole tables. Their
functions travel to the executors with each task, so executors need the
third-party packages but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
