"""Jobs: each function reads the tables of a data folder and builds one load
or report as a single lazy Spark plan.  Functions take ``(spark, sf_dir)``
plus keyword parameters and return a DataFrame."""
