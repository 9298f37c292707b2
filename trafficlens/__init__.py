"""Web-traffic and abuse analytics on PySpark.

* ``functions``: column expressions for text, IP addresses, timestamps, file names and rates.
* ``operators``: DataFrame transformations, from log parsing to scanner campaign detection.
* ``models``: traffic classification, clustering, anomaly detection, forecasting and template mining.
* ``sources`` and ``sinks``: readers and writers for files and stored tables.
* ``plans``: end-to-end batch jobs, from input paths to published results.
* ``streaming``: jobs that update the same results incrementally as log lines or files arrive.
* ``queries``: predefined queries over a directory of Parquet tables.
* ``cli``: command-line interface for all jobs and queries.
* ``llm`` (optional): operators that prepare text corpora for training.
"""

__version__ = "0.1.0"
