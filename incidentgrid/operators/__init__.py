"""DataFrame operators: staging, filters, joins and the monthly marts."""
