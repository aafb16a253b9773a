"""quire: a crawler's data work as Spark jobs.

Turns captured web pages of a book site into a keyed catalogue: response
triage, link extraction, frontier upkeep, record extraction, field-level
merge and catalogue reports, in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
