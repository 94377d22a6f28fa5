"""scrubline: Spark-native cleaning and analysis of short social-media texts.

The package turns records of a message topic (or any table with a text
column) into cleaned text, word counts, lexicon-based tags and lemmas, and
writes the results to folders, keyed tables or streams.  Every operator is a
plain DataFrame or Column transformation, so batch jobs and Structured
Streaming queries share the same code.

Sub-packages:

* ``functions``  Column -> Column text and message expressions.
* ``sources``    readers for the topic, word lists, lexicons and commit logs.
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, counts,
                 lexical joins, ranking, reports, sketches, store merges).
* ``streaming``  long-running jobs and sinks with stable checkpoints.
* ``plans``      complete jobs over a folder of tables, one per report.
"""

__version__ = "0.1.0"
