"""Registry of the predefined queries, keyed by name."""

import inspect

from gridspread.plans import grid, ingest, models, signals, spreads, streams, zones

QUERIES = {
    name: query
    for module in (ingest, signals, zones, spreads, grid, models, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
