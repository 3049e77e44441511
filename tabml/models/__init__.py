"""Train, tune, save and inspect classifiers with `pyspark.ml`."""
