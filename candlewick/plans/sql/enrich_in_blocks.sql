$enrich_by_ticker
