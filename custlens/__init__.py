"""custlens: customer analytics on Spark.

Three workflows over sales and membership data, expressed as Spark DataFrame
jobs that run unchanged from a laptop to a cluster:

* sales     -- sharded order headers and lines joined to masters, monthly
               revenue and quantity, reconciliation and quality audits;
* cleansing -- a hand-typed purchase log and customer ledger repaired
               (names, prices, mixed date encodings), joined and cross-tabbed;
* members   -- gym visit logs turned into usage, habit and tenure features,
               behavioural segments, a visit forecast and a churn model.

Sub-packages: ``sources`` (tables, CSV, workbooks, upsert tables),
``functions`` (Column-level text and date rules), ``operators`` (reusable
DataFrame operators), ``plans`` (the batch jobs) and ``streaming``
(Structured Streaming versions of the incremental jobs).
"""

__version__ = "0.1.0"
