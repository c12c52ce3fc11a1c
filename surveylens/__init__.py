"""surveylens: find out what drives an outcome in a large labelled table, on Spark.

The library cleans and encodes survey-style tables, profiles columns by
measurement scale, measures association and class separability, mines
association rules, trains and evaluates classifiers, and keeps a live
response feed current.  Every operator takes and returns Spark DataFrames;
input rows never travel to the driver.

Layout:

- ``sources``: reading the split files, the field catalog and the live feed.
- ``functions``: column expressions shared by the operators.
- ``operators``: the analyses, one DataFrame in, one DataFrame out.
- ``streaming``: Structured Streaming jobs over the response feed.
- ``plans``: ready-made jobs over a folder of survey tables.
"""

__version__ = "0.1.0"
