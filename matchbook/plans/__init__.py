"""Invoice-reconciliation plans: staging, rates, marts, reports, checks, refresh."""
