"""Turn a raw text corpus into training data for language models.

Every operator takes a DataFrame and handles edge cases the same way:

* Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
* Texts are always processed whole, so task memory is proportional to the longest text.
* Ids may be null or duplicated. Rows with the same id but different texts are distinct documents.
* Columns that an operator does not read pass through, regardless of name. An input column with the
  same name as an output column is overwritten, as in ``withColumn``.
* An empty input produces an empty result with the usual schema.

Intermediate tables are written under ``spark.checkpoint.dir``, so jobs tolerate executor loss. If
the session does not limit the Arrow batch size in bytes, operators that run Python code set a small
limit (:func:`prepkit.llm.frames.limit_arrow_batch_size`).
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
