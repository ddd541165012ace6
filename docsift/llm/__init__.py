"""Operators for preparing language-model training data: ranking, filtering, de-duplication,
scanning, encoding, packing and sharding of document tables, and vector search.

Every operator takes and returns DataFrames. The modules end with the job that runs the
operator over a whole table folder: ``job(spark, folder) -> DataFrame``.
"""
