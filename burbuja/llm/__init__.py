"""Text corpus preparation for language models: filtering, deduplication, tokenization, sharding.

Operators take *documents*: rows with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, an operator returns exactly its input rows with result columns appended. Empty input
therefore produces empty output, and duplicate rows get identical results. Other columns pass
through unread, including nulls, but a column with the same name as a result column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
