"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, even if its id is null or duplicated;
- other columns are passed through, except that an output column replaces an input column of the same name;
- empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
