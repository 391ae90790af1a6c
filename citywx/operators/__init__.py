"""DataFrame-to-DataFrame operators: ingest, enrichment, views, reports and analytics."""
