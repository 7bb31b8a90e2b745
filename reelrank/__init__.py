"""reelrank: ratings analytics and collaborative filtering on Spark.

The package loads a movie catalogue and its ratings, validates and ingests
new ratings from uploads, web forms and JSON payloads, ranks movies by
popularity, trains an explicit-feedback matrix-factorisation model with
alternating least squares, predicts ratings and produces top-N lists for whole tables of
users, and retrains as new ratings arrive, in batch or as streams.

Everything is written against the DataFrame API so that Catalyst plans the
work; Python code inside tasks is limited to Arrow-batched numpy helpers.
"""

__version__ = "0.1.0"
