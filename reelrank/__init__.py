"""reelrank: a movie-recommendation engine built from PySpark jobs.

Subpackages: ``sources`` (tables and streams), ``functions`` (column expressions and NumPy
block kernels), ``operators`` (DataFrame -> DataFrame steps), ``plans`` (batch jobs over a
folder of tables) and ``streaming`` (Structured Streaming jobs).
"""
