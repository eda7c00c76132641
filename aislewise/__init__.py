"""aislewise: a PySpark retail analytics engine.

Two retail feeds are taken through three table layers:

* bronze: delivered files, typed by fixed schemas and stamped with a load time;
* silver: cleaned, de-duplicated and joined fact tables;
* gold: the KPIs (revenue by category, order volume by department and aisle,
  reorder rate by product), plus reports, audits, mining and models on top.

Every transformation is a ``DataFrame -> DataFrame`` function built from
Spark's own operators so that Catalyst plans it; only jobs in ``plans.refresh``
and ``streaming`` touch storage.
"""

__version__ = "0.1.0"
