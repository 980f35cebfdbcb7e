"""Boilerplate line deduplication: `index` stores line counts in arrays keyed by a `perfect_hash`; `removal` probes them."""
