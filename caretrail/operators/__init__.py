"""DataFrame -> DataFrame steps: cleaning, masking, deduplication, KPIs and reports."""
