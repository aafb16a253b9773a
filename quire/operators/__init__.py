"""DataFrame-to-DataFrame jobs: triage, links, extraction, frontier, merge, catalogue."""
