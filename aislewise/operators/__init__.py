"""Reusable DataFrame operators: de-duplication, lookups, row editing,
facets, profiling, sampling, sketches, itemsets and graph iteration."""
