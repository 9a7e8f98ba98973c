"""marquee: movie-rating data preparation, enrichment and modelling on Spark.

The package turns raw title files, credit files, an encyclopedia genre list and
cached responses of two web services into cleaned tables, model features,
trained classifiers and True/False submission files.  Everything runs as
DataFrame plans so the same code serves a laptop and a large cluster.

Layout:
    sources     readers and writers (Parquet tables, CSV, JSON, line files, models)
    functions   Column expressions (casts, text folding, genre rules, hashing)
    operators   DataFrame operators and ML stages (imputers, joins, profiling,
                splits, enrichment runner, models, metrics)
    plans       the end-to-end jobs over a folder of input tables
    streaming   Structured Streaming jobs over the service answer logs
"""

__version__ = "0.1.0"
