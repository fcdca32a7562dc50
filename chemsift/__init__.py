"""chemsift: Spark jobs for high-throughput molecular screening data.

The package turns SMILES lists, prepared structures and atoms into calculation
requests, reconciles the queue of submitted jobs with the service's poll
responses, loads semi-structured JSON results into a two-table calculation
store (``calculations`` and ``calc_properties``) and answers the screening
questions asked of that store.  Every job is a DataFrame plan; the modules are

- ``chemsift.sources``   readers and writers (tables, archives,
                         queue and store snapshots, JSON Lines export)
- ``chemsift.functions`` column expressions shared by the jobs (JSON document
                         parsing, status classes, text trimming, Hill order)
- ``chemsift.operators`` DataFrame -> DataFrame operators
- ``chemsift.plans``     runnable jobs taking ``(spark, data_dir)``
- ``chemsift.streaming`` Structured Streaming jobs
- ``chemsift.llm``       operators for text corpora
"""

__version__ = "0.1.0"
