"""tabflow: tabular profiling, preparation, classification and scoring on Spark.

The library takes a raw film table all the way to scored predictions:

* ``sources``   - table and file readers/writers with explicit schemas.
* ``functions`` - column expressions (return ratio and its class, main genre,
  release year, request parsing and validation rules).
* ``operators`` - DataFrame operators: profiling, exact and approximate
  quantiles, imputation, outlier fences, encoding, scaling, stratified
  sampling, evaluation metrics, model training and scoring.
* ``plans``     - end-to-end jobs built from the operators (small-table path,
  catalog path, training, request scoring, evaluation reports).
* ``streaming`` - Structured Streaming versions of request scoring and
  hourly request outcomes.

Every job is a lazy DataFrame plan; only bounded statistics (medians,
quartiles, means, class counts, vocabularies) reach the Spark driver.
"""

__version__ = "0.1.0"
