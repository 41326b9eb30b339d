"""Operators that prepare text for training language models.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator states otherwise, null text
is treated as empty, null ids are passed through, duplicate rows are treated as separate documents,
and additional columns are neither read nor overwritten.
"""

from pyspark import cloudpickle

import milepost

# Serialize the package's code with each task, so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(milepost)
