"""ranklex: TF-IDF indexing and ranked keyword retrieval as Spark DataFrame jobs.

Layout:

* ``functions``  column expressions (tokenizer, number validation)
* ``sources``    readers and writers: text folders, file-version tables, stored outputs
* ``operators``  DataFrame-in, DataFrame-out building blocks (weights, retrieval, ranking, ...)
* ``plans``      whole jobs over a folder of tables, one function per job
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
