"""Model table, scaling, classifiers and evaluation on Spark MLlib."""
