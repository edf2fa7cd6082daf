"""genrecast: lyrics genre classification as Spark jobs.

Subpackages: ``functions`` (column functions and the stemmer), ``operators``
(DataFrame operators, the model, training and pipeline stages), ``sources``
(CSV export, requests, model store, JSON responses), ``plans`` (the jobs,
each taking a Spark session and a folder of tables) and ``streaming``
(request scoring and incremental catalogue scoring).
"""
