"""beatcast: earnings-beat analytics on Spark.

The library turns landed daily stock prices and quarterly earnings releases into
quarterly technical features, labels each fiscal quarter with whether the company beat
the Wall Street estimate, and trains, evaluates and applies classifiers that predict
the beat. Every step is a DataFrame transformation, so the same code runs on a laptop
and on a cluster.

Layout:

* ``sources``   -- readers and writers of the landed tables and CSV exchange files.
* ``functions`` -- reusable column expressions and series primitives.
* ``operators`` -- the DataFrame-to-DataFrame steps of the workload.
* ``plans``     -- runnable jobs that read a data folder and compose the operators.
* ``streaming`` -- Structured Streaming versions of the ingest and feature jobs.
"""

__version__ = "0.1.0"
