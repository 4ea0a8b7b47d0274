"""surveylab: survey analytics and classification as Spark jobs.

The package turns raw employee well-being survey exports into clean tables,
profiles them, derives composite scores such as a burnout index, ranks
features, makes reproducible splits, trains and compares classifiers, and
keeps running counts and current state over arriving answers. Every pass over the data
is a Spark DataFrame plan or a ``pyspark.ml`` stage; the Spark driver only
holds statistics and model parameters.

Layout:

* ``sources``   -- declared-schema readers for tables and streams
* ``functions`` -- column expressions (cleaning, codes, bins, hashes)
* ``operators`` -- DataFrame -> DataFrame operators (profiling, cleaning,
  features, ranking, splits, metrics)
* ``models``    -- Spark ML settings, scalers, extra trees and an RBF-kernel SVM
* ``plans``     -- the runnable jobs, each ``job(spark, data_dir)``
* ``streaming`` -- Structured Streaming jobs over arriving rows
"""

__version__ = "0.1.0"
