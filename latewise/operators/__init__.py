"""Reports, diagnostics, enrichment and cleaning steps (DataFrame -> DataFrame)."""
