"""commentflow: comment-sentiment analytics on Spark.

Ingest labelled comments from an export table or a message topic, cut them
into count or time batches, build training sets, balance their classes, fit
TF-IDF + logistic-regression models with MLlib, and score whole tables or
streams for labels, class probabilities and keywords.

Sub-packages:

* ``sources``   readers and writers (export, topic, batch files, models, labels)
* ``functions`` column expressions (missing values, messages, labels, draws)
* ``operators`` DataFrame operators (cleaning, ordinals, batching, balancing,
  features, training, scoring, request validation, prediction logs)
* ``plans``     end-to-end jobs over a folder of tables, one per query
* ``streaming`` Structured Streaming forms of the ingest and scoring jobs
"""

__all__ = ["config"]
