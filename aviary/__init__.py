"""aviary: Spark-native jobs for building and classifying a two-class photo corpus.

The library turns a raw photo-metadata dump, stored web-service responses,
crawled pages, fetched image files and colour-histogram text shards into a
searchable catalogue, labelled feature tables and logistic-regression models.
Every job is a DataFrame plan; pixel kernels run inside Arrow-batched UDFs on
executors.
"""

__all__ = ["session"]
