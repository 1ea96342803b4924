"""paddock: Spark jobs for livestock saleyard price reports.

Three pipelines share one fact table of report lines:

* acquisition (``plans.acquisition``): which listed reports still need fetching, which
  downloaded file to keep for each fetch attempt, and the fetch ledger;
* ingestion (``plans.ingest`` and ``streaming``): parse raw report files into typed,
  duplicate-free report lines, in batch or incrementally;
* analytics (``plans.dashboard`` and ``plans.audit``): head-weighted prices by weight range,
  weekly series, filter options, reports used, exports and data-quality views.

Every job is a DataFrame transformation built from Spark's own functions.
"""

__version__ = "0.1.0"
