"""DataFrame -> DataFrame building blocks. Each works on batch and, where Spark
allows it, streaming DataFrames."""
