"""Jobs: silver tables, the star schema, reports, audits and the refresh pipeline.

Each public job comes in two forms: a function of DataFrames, for composing inside one
Spark application, and a function of `(spark, folder)` that reads the raw tables of a
folder and returns the job's result as a DataFrame.
"""
