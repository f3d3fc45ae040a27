"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column and return
it with result columns added. Unless documented otherwise:

* null text is treated as empty, and an empty input produces an empty result;
* other columns pass through, unless a result column of the same name overwrites them;
* duplicate rows (same id and text) are preserved and get the same result.

Multi-pass operators execute eagerly and store intermediate results in the directory
configured by ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
