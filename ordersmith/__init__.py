"""ordersmith: Spark-native cleaning and reporting for customer, order and product data.

The package turns raw landing rows (as delivered by sending systems) into
cleaned tables and business reports, entirely with Spark DataFrame
operators so the same code runs on a laptop and on a large cluster.

Layout:
    functions/  Column -> Column expressions (text, email, dates, status, money)
    sources/    typed scans of landing tables, input guards, CSV/JSON round trips
    operators/  DataFrame -> DataFrame cleaning, joins, reports and audits
    plans/      whole jobs: cleaning, analysis, restartable runs, upserts
    streaming/  Structured Streaming versions of the order cleaning path
"""

__version__ = "0.1.0"
