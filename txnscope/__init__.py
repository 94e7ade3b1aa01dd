"""txnscope: payment-fraud analytics on Spark DataFrames.

The library turns landed payment files into validated, deduplicated
transactions, derives per-customer trailing-window features, profiles fraud,
splits by time, trains class-weighted MLlib models, evaluates them with exact
rare-class metrics and scores new payments in batches or as files arrive.

Sub-packages:

* ``functions`` -- column expressions (text normalization, strict parsers).
* ``sources``   -- table readers and writers.
* ``operators`` -- composable DataFrame -> DataFrame operators.
* ``plans``     -- end-to-end jobs, each a function of (spark, data_dir).
* ``streaming`` -- Structured Streaming jobs over arriving files.
"""

__version__ = "0.3.0"
