"""DataFrame -> DataFrame operators: cleaning, joins, reports and audits."""
