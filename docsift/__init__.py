"""docsift: document preparation, vector retrieval and model-backed enrichment as Spark jobs.

Every input is a table (of URLs, files, documents, chunks, questions or reviews) and every
step is a DataFrame, Spark SQL or Structured Streaming job. Models, PDF decoding and HTTP are
pluggable backends (see :mod:`docsift.models`); the offline defaults are deterministic
stand-ins so that whole pipelines can be tested without network access or model weights.
"""

__version__ = "0.1.0"
